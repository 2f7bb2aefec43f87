"""Result tables for publishing streaming micro-batches exactly once.

Each batch is written to a new folder and committed by a journal entry that maps the batch id to
that folder. If Spark retries a batch after a failure, the first commit is kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from keyslice.files import Journal
from keyslice.functions.literals import create_empty_df

# Running totals are compacted into a single folder once they reach this many folders.
MAX_FOLDERS = 32
# Key counts are compacted whenever this many folders each cover the same number of batches.
FOLDERS_PER_TIER = 8


class SnapshotTable:
    """A versioned table where each batch publishes a full snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._journal = Journal(spark, f"{path}/published")

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, unless it has already been published."""
        if self._journal.has(batch_id):
            # Spark saves a batch's state only if all of its rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._journal.publish(batch_id, self._store(df, batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of ``batch_id`` (default: latest). It is empty before batch 0."""
        return self._read_folders(self._folders(batch_id))

    def added(self, batch_id: int) -> DataFrame:
        """Read only the rows written by the given batch."""
        return self._read_folders(self._folders(batch_id)[-1:])

    def _folders(self, batch_id: int | None) -> list[str]:
        version = self._journal.last_number() if batch_id is None else batch_id
        return self._journal.read(version) if version >= 0 else []

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders))

    def _store(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch and return the folders that make up the new table version."""
        folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{folder}")
        return [folder]


class RunningTotals(SnapshotTable):
    """Running sums per group, where each batch publishes only its deltas.

    Groups whose sums are all zero are omitted.

    Args:
        groups: The grouping columns, as DDL.
        sums: The names of the integer columns to sum.
    """

    def __init__(
        self, spark: SparkSession, path: str, groups: str, sums: Sequence[str]
    ) -> None:
        self._groups = StructType.fromDDL(groups)
        self._sums = sums
        fields = [*self._groups, *(StructField(name, LongType()) for name in sums)]
        super().__init__(spark, path, StructType(fields))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the totals as of ``batch_id`` (default: latest)."""
        return self._add_up(self.parts(batch_id))

    def parts(self, batch_id: int | None = None) -> DataFrame:
        """Read the partial aggregates, avoiding a shuffle when final totals are not needed."""
        return super().read(batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._sums)
        is_not_zero = " OR ".join(f"{name} != 0" for name in self._sums)
        return df.groupBy(*self._groups.names).agg(*sums).where(is_not_zero)

    def _store(self, df: DataFrame, batch_id: int) -> list[str]:
        previous_folders = self._folders(batch_id - 1)
        if len(previous_folders) >= MAX_FOLDERS:
            previous_folders = super()._store(self.read(batch_id - 1), batch_id - 1)
        return previous_folders + super()._store(self._add_up(df), batch_id)


class KeyCounts(SnapshotTable):
    """Row counts (``n_rows``) per ``key``, stored as folders of partial counts sorted by key.

    Each input batch has one row per key occurrence. Tiered compaction keeps both write
    amplification and the number of folders logarithmic in the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "key string, n_rows long")

    def _store(self, df: DataFrame, batch_id: int) -> list[str]:
        folders = self._folders(batch_id - 1)
        full_tiers = 0
        while batch_id and batch_id % FOLDERS_PER_TIER ** (full_tiers + 1) == 0:
            full_tiers += 1
        if full_tiers:
            to_compact = slice(-1 - full_tiers * (FOLDERS_PER_TIER - 1), None)
            folders[to_compact] = self._store_sums(
                self._read_folders(folders[to_compact]), batch_id - 1
            )
        return folders + self._store_sums(df.withColumn("n_rows", lit(1)), batch_id)

    def _store_sums(self, counts: DataFrame, batch_id: int) -> list[str]:
        sums = counts.groupBy("key").agg(F.sum("n_rows").alias("n_rows"))
        return super()._store(sums.orderBy("key"), batch_id)
