"""Jobs that persist collections for later use, as co-partitioned tables or as a backup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, max_by

from keyslice.jobs import sql
from keyslice.jobs.shop import load_table
from keyslice.operators.balance import balanced_plan
from keyslice.sinks.backup import back_up
from keyslice.sinks.range_table import RangeTable
from keyslice.workspace import scratch_folder

FEED_FIRST_HALF_FILTER = "published_at < '2026-01-15'"
BACKUP_COLLECTIONS = ("receipts", "assets", "members")


def stored_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write receipts and their changes as co-partitioned tables, and summarize changed receipts."""
    receipts, changes = (
        load_table(spark, folder, n) for n in ("receipts", "receipt_changes")
    )
    path = scratch_folder(spark, "tables")
    plan = balanced_plan(receipts, "_id")
    RangeTable.create(receipts, "_id", plan, f"{path}/receipts").append(receipts)
    RangeTable.create(changes, "_id", plan, f"{path}/changes")
    for batch_filter in (FEED_FIRST_HALF_FILTER, f"NOT {FEED_FIRST_HALF_FILTER}"):
        RangeTable(spark, f"{path}/changes").append(
            changes.where(batch_filter), batch=batch_filter
        )
    return summarize_changed_receipts(
        *(RangeTable(spark, f"{path}/{n}") for n in ("receipts", "changes"))
    )


def summarize_changed_receipts(receipts: RangeTable, changes: RangeTable) -> DataFrame:
    """Compare each changed receipt's stored amount with its latest amount, without a shuffle."""
    change_summary = changes.read().per_key(
        count_distinct("change_id").alias("n_changes"),
        max_by("amount", "change_id").alias("last_amount"),
    )
    stored_receipts = receipts.read().select(
        expr("true AS is_stored"), expr("amount AS old_amount")
    )
    columns = ("is_stored IS NULL AS is_new", "old_amount", "n_changes", "last_amount")
    return (
        change_summary.join(stored_receipts, "left")
        .rows()
        .selectExpr("_id", "partition_id", *columns)
    )


STORED_LAYOUT_JOB_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id")},
history AS (
    SELECT _id, count(DISTINCT change_id) AS n_changes,
        first(amount ORDER BY change_id DESC) AS last_amount
    FROM receipt_changes GROUP BY _id)
SELECT history._id, coalesce(partition_id, 0) AS partition_id, receipts._id IS NULL AS is_new,
    amount AS old_amount, n_changes, last_amount
FROM history LEFT JOIN receipts ON receipts._id = history._id
    LEFT JOIN plan ON {sql.holds("history._id")}
"""


def backup_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """Back up three collections with a shared budget, verify by restoring, and return the rows."""
    sources = {name: load_table(spark, folder, name) for name in BACKUP_COLLECTIONS}
    backup = back_up(sources, scratch_folder(spark, "backup"), gzip=True)
    backup.prove(sources)
    columns = ("key AS _id", "partition_id", "body")
    backup_dfs = (
        backup.documents(n).selectExpr(f"'{n}' collection_name", *columns)
        for n in BACKUP_COLLECTIONS
    )
    return reduce(DataFrame.union, backup_dfs)


# Expected backup partition of each document. The body is omitted: its serialization is unspecified.
BACKUP_PARTITIONS_SQL = f"""
WITH RECURSIVE documents AS (
    {" UNION ALL ".join(f"SELECT '{name}' AS name, _id FROM {name}" for name in BACKUP_COLLECTIONS)}),
{sql.plan_ctes("documents", "_id", group="name", target="(SELECT count(*) // 20 FROM documents)")}
SELECT name AS collection_name, _id, partition_id
FROM documents JOIN plan ON g = name AND {sql.holds("_id")}
"""
