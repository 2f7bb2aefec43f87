"""Streaming jobs that maintain partitioned copies of a change feed or of its collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from keyslice.operators.changes import get_latest_changes
from keyslice.operators.range_sets import RangeSet
from keyslice.sinks.export import Export
from keyslice.sinks.maintenance import merge_changes
from keyslice.streaming.feed import ChangeFeedJob, deduplicate_changes


class ChangeRouter(ChangeFeedJob):
    """Writes every change exactly once to ``changes/range=<id>`` or ``changes/range=remainder``.

    A change in several ranges goes to the one with the smallest id.

    Args:
        schema: The columns of the feed, as DDL.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, ranges: RangeSet, schema: str
    ) -> None:
        super().__init__(spark, path)
        self._key = key
        self._ranges = ranges
        self._schema = schema

    def result(self) -> DataFrame:
        """Return the routed changes with their ``range_id``, which is null if no range matched."""
        reader = self.spark.read.schema(f"{self._schema}, range string")
        routed = reader.parquet(f"{self.path}/changes")
        return routed.selectExpr(
            "* EXCEPT (range)", "bigint(nullif(range, 'remainder')) range_id"
        )

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        partition_col = expr("coalesce(string(range_id), 'remainder')")
        routed = self._ranges.cover(deduplicate_changes(changes), self._key)
        # Rows stay partitioned by change id, so writes to a hot range are spread across all tasks.
        writer = routed.select(
            *changes.columns, partition_col.alias("range")
        ).writeStream
        return (
            writer.format("parquet")
            .partitionBy("range")
            .option("path", f"{self.path}/changes")
        )


class ExportUpdater(ChangeFeedJob):
    """Applies upserts and deletes to an export, handling out-of-order changes.

    The stream keeps each document's latest change in state, including deletes, and merges only that
    change. A stale change therefore never restores a deleted document, and replaying a batch is
    idempotent.
    """

    def __init__(
        self, export: Export, path: str, row_id: str, columns: Sequence[str]
    ) -> None:
        super().__init__(export.spark, path)
        self._export = export
        self._row_id = row_id
        self._columns = columns

    def result(self) -> DataFrame:
        """Return the stored documents with their ``partition_id``."""
        return self._export.read().drop("run_no")

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        latest_changes = get_latest_changes(changes, self._row_id, self._columns)
        return latest_changes.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        merge_changes(self._export, batch_df, self._row_id, self._columns)
