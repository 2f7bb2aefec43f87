"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from keyslice.workspace import ScratchDirectory, default_settings, scratch_folder

MAX_BROADCAST_BYTES = 16 * 2**20

# Per-row overhead of a hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and the metrics collected while writing it.

    Attributes:
        n_bytes: The estimated in-memory size of its rows in a hash table.
        measures: The values of the requested aggregates, by name.
    """

    df: DataFrame
    path: str
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]

    @property
    def side(self) -> DataFrame:
        """The table as the right side of a join: broadcast if it is small, otherwise shuffled.

        Because it is read directly from files, adaptive query execution can split skewed join keys.
        """
        return broadcast(self.df) if self.n_bytes <= MAX_BROADCAST_BYTES else self.df


class ScratchSpace:
    """Stores a job's intermediate tables in a new directory, removed when the context exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._purpose = spark, purpose
        self._folder = ScratchDirectory(spark, f"{purpose}-steps")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(
        self,
        df: DataFrame,
        replacing: MaterializedTable | None = None,
        **metrics: Column,
    ) -> MaterializedTable:
        """Materialize an intermediate table, then release the table it replaces, if any."""
        table = _write(df, self._folder.new_path(), metrics)
        if replacing:
            self.release(replacing)
        return table

    def release(self, *tables: MaterializedTable) -> None:
        """Release intermediate tables that this job stored and that will not be read again."""
        for table in tables:
            self._folder.release(table.path)

    def keep(self, df: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize a table that outlives the context because the job's result reads from it."""
        return _write(df, scratch_folder(self._spark, self._purpose), metrics)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {conf_key: "true"})


def _write(df: DataFrame, path: str, metrics: dict[str, Column]) -> MaterializedTable:
    row_bytes = sum(_bytes(col(field.name), field.dataType) for field in df.schema)
    size_metrics = {
        "n_rows": count("*"),
        "n_bytes": F.sum(row_bytes + _ROW_OVERHEAD_BYTES),
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *(m.alias(name) for name, m in (size_metrics | metrics).items())
    )
    with eager_shuffle_cleanup(df.sparkSession):
        observed_df.write.parquet(path, compression="zstd")
    values = observation.get
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return MaterializedTable(
        stored_df, path, values.pop("n_rows"), values.pop("n_bytes") or 0, values
    )


def _bytes(value: Column, kind: DataType) -> Column:
    base_size = lit(8).cast("long")
    match kind:
        case StringType() | BinaryType():
            return coalesce(base_size + octet_length(value), base_size)
        case StructType():
            return sum(
                (_bytes(value[field.name], field.dataType) for field in kind), base_size
            )
        case ArrayType(elementType=element_type):
            total = aggregate(
                value, base_size, lambda acc, x: acc + _bytes(x, element_type)
            )
            return coalesce(total, base_size)
        case _:
            return base_size
