"""A partition plan with one partition per integer, for numeric string keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keyslice.functions.keys import Key, parse_plain_integer, resolve_string_key

INT_RANGE = range(-(2**31), 2**31)

# Up to this many slots are filtered with an IN list, which can be pushed down to the source.
_MAX_LISTED_SLOTS = 1000


@dataclass(frozen=True)
class Slots:
    """Integer partitioning where partition ``i`` contains the rows with key ``str(lowest + i)``.

    Both bounds are inclusive, and a reversed interval has no slots. Slots never depend on the data.
    Non-canonical forms such as ``'03'`` or ``'+3'`` are distinct keys and match no slot.
    """

    lowest: int
    highest: int

    def __post_init__(self) -> None:
        for bound in (self.lowest, self.highest):
            if type(bound) is not int or bound not in INT_RANGE:
                raise ValueError(
                    f"a slot number must be a 32-bit integer, not {bound!r}"
                )

    @property
    def count(self) -> int:
        """The number of slots."""
        return max(0, self.highest - self.lowest + 1)

    def key_value(self, partition_id: int) -> str:
        """Return the key value of a slot."""
        return str(self.lowest + partition_id)

    def bounds(self, partition_id: int) -> tuple[str, str]:
        """Return the half-open range ``(lo, hi)`` that contains only the slot's key."""
        return self.key_value(partition_id), self.key_value(partition_id) + "\0"

    def holds(self, key: Column, partition_id: int) -> Column:
        """Return the predicate that selects one slot."""
        return key == self.key_value(partition_id)

    def covers(self, key: Column) -> Column:
        """Return the predicate that selects rows in any slot."""
        if self.count <= _MAX_LISTED_SLOTS:
            return key.isin([self.key_value(slot) for slot in range(self.count)])
        return parse_plain_integer(key).between(self.lowest, self.highest)

    def label(self, df: DataFrame, key: Key) -> DataFrame:
        """Add ``partition_id``, which is null for rows that match no slot."""
        key_col = resolve_string_key(df, key)
        return df.withColumn(
            "partition_id", when(self.covers(key_col), self._slot_of(key_col))
        )

    def select(self, df: DataFrame, key: Key) -> DataFrame:
        """Filter to the rows that match a slot and add their ``partition_id``."""
        key_col = resolve_string_key(df, key)
        return df.where(self.covers(key_col)).withColumn(
            "partition_id", self._slot_of(key_col)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot: ``partition_id`` and ``key_value``."""
        key_col = col("id")
        return spark.range(self.lowest, self.lowest + self.count).select(
            self._slot_of(key_col).alias("partition_id"),
            key_col.cast("string").alias("key_value"),
        )

    def _slot_of(self, key_col: Column) -> Column:
        id_type = "int" if self.count in INT_RANGE else "bigint"
        return (key_col.try_cast("bigint") - self.lowest).try_cast(id_type)
