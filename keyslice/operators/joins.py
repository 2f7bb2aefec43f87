"""Joins against a lookup table whose size is not known in advance."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from keyslice.functions.literals import nested_literal
from keyslice.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on the ``on`` columns, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {name: f"__right_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """A lookup table that is evaluated once and chooses a join strategy based on its size.

    Without join keys it must have exactly one row, which is inlined as a literal if it is small.

    Attributes:
        table: The underlying DataFrame.
        measures: The results of the named aggregates, computed along with the size estimate.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **measures: Column) -> None:
        self._on = list(on)
        row_json = to_json(struct("*"))
        if on:
            self.table = materialize(table)
            size_bytes = coalesce(F.sum(octet_length(row_json)), lit(0))
            self._bytes, *values = self.table.agg(
                size_bytes, *measures.values()
            ).first()
        else:
            self.table = table
            self._only_row, *values = table.agg(
                first(row_json), *measures.values()
            ).first()
            self._bytes = len(self._only_row)
        self.measures = dict(zip(measures, values))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self._bytes <= MAX_BROADCAST_BYTES

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the table's non-key columns to ``df`` with a null-safe ``inner`` or ``left`` join.

        A large table uses a shuffle join, salting the hot join keys of ``df``. Key frequencies
        cannot be computed up front for a stream, so its micro-batches are shuffled unsalted.
        """
        if not self._on and not self.is_small:
            constant_key_lookup = Lookup(
                self.table.withColumn("__all", lit(0)), ["__all"]
            )
            return constant_key_lookup.attach(df.withColumn("__all", lit(0)), how).drop(
                "__all"
            )
        if not self._on:
            # A plain literal would be copied into every expression that uses it.
            values = nested_literal(
                [json.loads(self._only_row)], ArrayType(self.table.schema)
            )
            return df.select("*", inline(values))
        if self.is_small or df.isStreaming:
            return null_safe_join(df, self._side(), self._on, how)
        return self._salted_join(df, how)

    def semi_join(self, df: DataFrame) -> DataFrame:
        """Keep the rows of ``df`` that have a match. Its join keys must not be skewed."""
        return df.join(self._side(), self._on, "left_semi")

    def anti_join(self, df: DataFrame) -> DataFrame:
        """Keep the rows of ``df`` that have no match. Its join keys must not be skewed."""
        return df.join(self._side(), self._on, "left_anti")

    def full_join(self, df: DataFrame) -> DataFrame:
        """Full outer join with ``df``. The join keys must be unique and non-null."""
        if not self.is_small:
            return df.join(self.table, self._on, "full")
        # Spark cannot broadcast in a full outer join, and would shuffle all the rows.
        unmatched_df = self.table.join(self.semi_join(df), self._on, "left_anti")
        joined_df = df.join(self._side(), self._on, "left")
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _side(self) -> DataFrame:
        return broadcast(self.table) if self.is_small else self.table.hint("merge")

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_counts = materialize(df.groupBy(*self._on).agg(count("*").alias("__rows")))
        total = key_counts.agg(F.sum("__rows")).first()[0] or 1
        # One salt per average-sized partition a key would fill, so under `num_partitions` are hot.
        num_salts = ceil(col("__rows") * num_partitions / total).alias("__salts")
        hot_keys = broadcast(
            key_counts.select(*self._on, num_salts).where("__salts > 1")
        )

        def with_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
            side_df = null_safe_join(side_df, hot_keys, self._on, "left")
            return side_df.withColumn("__salt", expr(salt_sql)).drop("__salts")

        # Salting by input partition ID spreads even duplicate rows and is stable across retries.
        left = with_salt(df, "spark_partition_id() % coalesce(__salts, 1)")
        right = with_salt(self.table, "explode(sequence(0, coalesce(__salts, 1) - 1))")
        return null_safe_join(
            left, right.hint("merge"), [*self._on, "__salt"], how
        ).drop("__salt")
