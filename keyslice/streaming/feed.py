"""Streaming reads of a change feed, and the base class for jobs that consume one."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from keyslice.workspace import default_settings, settings

# State grows with the feed, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ChangeFeedJob(ABC):
    """A streaming job that stores its checkpoint and its results under one shared ``path``.

    A new instance with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def start(
        self, changes: DataFrame, *, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start consuming a stream of changes. The ``trigger`` defaults to ``availableNow``.

        Args:
            state_partitions: The number of state store partitions, each of which commits on every
                micro-batch. Defaults to the session's shuffle partitions. It cannot be changed
                after the first start, so size it for the feed's expected growth.
        """
        writer = self._writer(changes).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with default_settings(self.spark, _STATE_STORE_DEFAULTS), settings(
            self.spark, conf
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has published so far."""

    @abstractmethod
    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        """Define the streaming query and its sink."""


def read_feed(
    spark: SparkSession, input_dir: str, schema: str | StructType
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory."""
    return spark.readStream.schema(schema).parquet(input_dir)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``. Uses no watermark, as changes may arrive arbitrarily late."""
    return changes.dropDuplicates(["change_id"])


def replay_feed(
    archive: DataFrame,
    schema: str | StructType,
    input_dir: str,
    job_factory: Callable[[], ChangeFeedJob],
    n_batches: int = 3,
    state_partitions: int | None = None,
) -> DataFrame:
    """Backfill a job from an archived feed, and return its result.

    The archive is written to ``input_dir`` in batches covering equal ``published_at`` intervals.
    For each batch, a new job instance resumes from the checkpoint and runs to completion, as it
    would under a scheduler.
    """
    spark = archive.sparkSession
    epoch_secs = expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', published_at)")
    min_ts, max_ts = (
        value or 0
        for value in archive.agg(F.min(epoch_secs), F.max(epoch_secs)).first()
    )
    batch_id_col = floor((epoch_secs - min_ts) * n_batches / (max_ts - min_ts + 1))
    for batch_id in range(n_batches):
        archive.where(batch_id_col == batch_id).write.mode("append").parquet(input_dir)
        job = job_factory()
        changes = read_feed(spark, input_dir, schema)
        job.start(changes, state_partitions=state_partitions).awaitTermination()
    return job.result()
