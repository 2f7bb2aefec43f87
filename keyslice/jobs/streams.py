"""Streaming jobs, backfilled from the archived receipts change feed.

Each job replays the archive in three batches, restarting the stream between them, and returns the
final published output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyslice.jobs import sql
from keyslice.jobs.shop import (
    CHANGED_COLUMNS,
    SCHEMAS,
    STORE_SLOTS,
    load_table,
    saved_ranges,
)
from keyslice.operators.range_sets import RangeSet
from keyslice.plans import Slots
from keyslice.sinks.export import Export
from keyslice.sinks.writers import export_ranges, export_slots
from keyslice.streaming.copies import ChangeRouter, ExportUpdater
from keyslice.streaming.feed import ChangeFeedJob, replay_feed
from keyslice.streaming.monitors import (
    DailyHotKeyMonitor,
    RangeLoadMonitor,
    SlotCountMonitor,
)
from keyslice.streaming.planning import PlanAuditor, Replanner
from keyslice.workspace import scratch_folder

CHANGE_SCHEMA = SCHEMAS["receipt_changes"]
MIN_STORES = 4
CHANGES_PER_STORE = 1_000_000

_CHANGES_CTE = "changes AS (SELECT DISTINCT * FROM receipt_changes)"
_ROUTED_CTE = f"""routed AS (
    SELECT changes.*, min(range_id) AS range_id
    FROM changes LEFT JOIN {sql.saved("coarse")} ON {sql.holds("_id")} GROUP BY ALL)"""


def _backfill(
    spark: SparkSession, data_dir: str, job_factory: Callable[[str], ChangeFeedJob]
) -> DataFrame:
    archive = load_table(spark, data_dir, "receipt_changes")
    path = scratch_folder(spark, "stream")
    # The input is bounded, so the number of state stores can be derived from the archive size.
    n_state_stores = MIN_STORES + archive.count() // CHANGES_PER_STORE
    create_job = partial(job_factory, f"{path}/job")
    return replay_feed(
        archive,
        CHANGE_SCHEMA,
        f"{path}/inbox",
        create_job,
        state_partitions=n_state_stores,
    )


def stream_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of changes and inserts per store."""
    return _backfill(
        spark,
        data_dir,
        lambda path: SlotCountMonitor(spark, path, "store_id", STORE_SLOTS),
    )


STREAM_SLOT_COUNTS_SQL = f"""
WITH {_CHANGES_CTE}
SELECT partition_id, key_value, count(change_id) AS n_changes,
    count(*) FILTER (change_type = 'insert') AS n_inserts
FROM {sql.slots(1, 200)} LEFT JOIN changes ON store_id = key_value GROUP BY ALL
"""


def stream_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each change exactly once, partitioned by its range in the saved set 'coarse'."""
    ranges = RangeSet(saved_ranges(spark, data_dir, "coarse"))
    routed_df = _backfill(
        spark,
        data_dir,
        lambda path: ChangeRouter(spark, path, "_id", ranges, CHANGE_SCHEMA),
    )
    return routed_df.select("change_id", "_id", "change_type", "range_id")


STREAM_ROUTE_CHANGES_SQL = f"""
WITH {_CHANGES_CTE}, {_ROUTED_CTE} SELECT change_id, _id, change_type, range_id FROM routed
"""


def stream_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly writes to each range of the saved set 'coarse'."""
    ranges = RangeSet(saved_ranges(spark, data_dir, "coarse"))
    return _backfill(
        spark, data_dir, lambda path: RangeLoadMonitor(spark, path, "_id", ranges)
    )


STREAM_RANGE_LOAD_SQL = f"""
WITH {_CHANGES_CTE}, {_ROUTED_CTE}
SELECT date_trunc('hour', changed_at) AS hour_start, range_id, count(*) AS n_changes,
    count(*) FILTER (change_type = 'insert') - count(*) FILTER (change_type = 'delete') AS net_rows,
    count(*) FILTER (published_at > changed_at + INTERVAL 10 MINUTES) AS n_late
FROM routed WHERE range_id IS NOT NULL GROUP BY ALL
"""


def stream_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose daily change count exceeds the per-task target."""
    return _backfill(
        spark, data_dir, lambda path: DailyHotKeyMonitor(spark, path, "store_id")
    )


STREAM_HOT_KEYS_SQL = f"""
WITH {_CHANGES_CTE}
SELECT changed_at::DATE AS change_day, store_id AS key_value, count(*) AS n_changes,
    greatest(1, sum(n_changes) OVER (PARTITION BY change_day) // 20)::BIGINT AS target
FROM changes WHERE store_id IS NOT NULL GROUP BY change_day, key_value QUALIFY n_changes > target
"""


def stream_upsert_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into an export of stores 1 to 5, moving receipts whose store changes."""
    receipts = load_table(spark, data_dir, "receipts").select("_id", *CHANGED_COLUMNS)
    export_path = scratch_folder(spark, "stores")
    export_slots(
        receipts,
        "store_id",
        Slots(1, 5),
        export_path,
        keep_remainder=False,
        row_id="_id",
    )
    return _backfill(
        spark,
        data_dir,
        lambda path: ExportUpdater(
            Export(spark, export_path), path, "_id", CHANGED_COLUMNS
        ),
    )


STREAM_UPSERT_SLOTS_SQL = f"""
WITH {sql.CURRENT_RECEIPTS_CTE}
SELECT current_receipts.*, partition_id
FROM current_receipts JOIN {sql.slots(1, 5)} ON store_id = key_value
"""


def stream_audit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how receipt partition sizes drift from the plan as inserts and deletes arrive."""
    baseline_path = scratch_folder(spark, "receipt-ids")
    export_ranges(
        load_table(spark, data_dir, "receipts").select("_id"), "_id", baseline_path
    )
    return _backfill(
        spark, data_dir, lambda path: PlanAuditor(Export(spark, baseline_path), path)
    )


STREAM_AUDIT_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id")}, {sql.CURRENT_RECEIPTS_CTE}
SELECT partition_id, n_rows AS expected, count(_id) AS actual, expected = actual AS is_equal,
    actual > target AS oversized
FROM plan LEFT JOIN current_receipts ON {sql.holds("_id")} GROUP BY partition_id, n_rows, target
"""


def stream_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a partition plan on receipt ID, balanced by writes rather than document count."""
    return _backfill(spark, data_dir, lambda path: Replanner(spark, path, "_id"))


STREAM_REPLAN_SQL = f"""
WITH RECURSIVE {_CHANGES_CTE}, {sql.plan_ctes("changes", "_id")}
SELECT partition_id, min_key, max_key, n_rows, oversized FROM plan
"""
