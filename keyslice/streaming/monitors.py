"""Streaming aggregates of write distribution. Late changes update previously published results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from keyslice.functions.keys import resolve_string_key
from keyslice.operators.range_sets import RangeSet
from keyslice.operators.slots import fill_empty_slots
from keyslice.plans import Budget, Slots
from keyslice.streaming.feed import ChangeFeedJob, deduplicate_changes
from keyslice.streaming.results import RunningTotals, SnapshotTable


class SlotCountMonitor(ChangeFeedJob):
    """Counts changes and inserts per numeric slot."""

    def __init__(self, spark: SparkSession, path: str, key: str, slots: Slots) -> None:
        super().__init__(spark, path)
        self._key, self._slots = key, slots
        self._counts = RunningTotals(
            spark, f"{path}/counts", "partition_id int", ["n_changes", "n_inserts"]
        )

    def result(self) -> DataFrame:
        """Return ``partition_id``, ``key_value``, ``n_changes`` and ``n_inserts`` for all slots."""
        return fill_empty_slots(self._counts.read(), self._slots)

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        increments = deduplicate_changes(
            self._slots.select(changes, self._key)
        ).selectExpr(
            "partition_id", "1 AS n_changes", "int(change_type = 'insert') AS n_inserts"
        )
        return increments.writeStream.foreachBatch(self._counts.publish)


class RangeLoadMonitor(ChangeFeedJob):
    """Counts changes per hour and key range to identify insert hotspots.

    A change that matches multiple ranges is assigned to the one with the smallest id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        ranges: RangeSet,
        late_after: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, path)
        self._key = key
        self._ranges = ranges
        self._late_after = late_after
        self._load = RunningTotals(
            spark,
            f"{path}/load",
            "hour_start timestamp_ntz, range_id bigint",
            ["n_changes", "net_rows", "n_late"],
        )

    def result(self) -> DataFrame:
        """Return ``hour_start``, ``range_id``, ``n_changes``, ``net_rows`` and ``n_late``."""
        return self._load.read()

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        # Avoid date_trunc: it converts through the session time zone, which may have DST gaps.
        hour_expr = (
            "timestampadd(HOUR, hour(changed_at), to_timestamp_ntz(date(changed_at)))"
        )
        is_late = col("published_at") > col("changed_at") + lit(self._late_after)
        matched_changes = self._ranges.cover(
            deduplicate_changes(changes), self._key
        ).where("n_ranges > 0")
        increments = matched_changes.select(
            expr(hour_expr).alias("hour_start"),
            col("range_id").cast("bigint"),
            lit(1).alias("n_changes"),
            expr(
                "int(change_type = 'insert') - int(change_type = 'delete') AS net_rows"
            ),
            is_late.cast("int").alias("n_late"),
        )
        return increments.writeStream.foreachBatch(self._load.publish)


class DailyHotKeyMonitor(ChangeFeedJob):
    """Detects hot keys, whose daily change count exceeds one task's share of that day's total."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, budget: Budget = Budget()
    ) -> None:
        super().__init__(spark, path)
        self._key, self._budget = key, budget
        group_schema = "change_day date, key_value string"
        self._counts = RunningTotals(
            spark, f"{path}/counts", group_schema, ["n_changes"]
        )
        self._hot = SnapshotTable(
            spark, f"{path}/hot", f"{group_schema}, n_changes bigint, target bigint"
        )

    def result(self) -> DataFrame:
        """Return ``change_day``, ``key_value``, ``n_changes`` and the day's ``target``."""
        return self._hot.read()

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        key = resolve_string_key(changes, self._key)
        increments = deduplicate_changes(changes.where(key.isNotNull())).select(
            to_date("changed_at").alias("change_day"),
            key.alias("key_value"),
            lit(1).alias("n_changes"),
        )
        return increments.writeStream.foreachBatch(self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute hot keys for the days in this batch and keep the results for all other days."""
        self._counts.publish(batch_df, batch_id)
        # The collect and broadcast below are small: one row per calendar day.
        affected_days = (
            self._counts.added(batch_id).select("change_day").distinct().collect()
        )
        is_affected = col("change_day").isin([day for (day,) in affected_days])
        counts = self._counts.read(batch_id).where(is_affected)
        target = self._budget.target_column(F.sum("n_changes")).alias("target")
        daily_targets = broadcast(counts.groupBy("change_day").agg(target))
        hot_keys = counts.join(daily_targets, "change_day").where("n_changes > target")
        self._hot.publish(
            hot_keys.union(self._hot.read(batch_id - 1).where(~is_affected)), batch_id
        )
