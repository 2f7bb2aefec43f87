"""Jobs that export collections to the shared directory, and query and maintain the exports."""

from __future__ import annotations

from collections import Counter
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from keyslice.functions.literals import create_literal_df
from keyslice.jobs import sql
from keyslice.jobs.shop import CHANGED_COLUMNS, STORE_SLOTS, load_table, total_amount
from keyslice.sinks import maintenance, reshaping, writers
from keyslice.sinks.export import Export
from keyslice.workspace import scratch_folder

INCREMENT_END_TIMES = (datetime(2025, 7, 1), datetime(2025, 10, 1), None)
EXPIRED_FILTER = "created_at < '2025-07-01'"

_EXPORT_TARGET_SQL = "(SELECT count(*) // 20 FROM receipts)"


def export_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Export assets in balanced ranges, verify the export, and summarize each partition."""
    assets = load_table(spark, folder, "assets")
    export = writers.export_ranges(assets, "_id", scratch_folder(spark, "assets"))
    export.verify()
    return (
        export.read()
        .groupBy("partition_id")
        .agg(
            expr("min(_id) AS min_key"),
            expr("max(_id) AS max_key"),
            expr("count(*) AS n_rows"),
            expr("sum(greatest(size_bytes, 0)) AS total_bytes"),
        )
    )


EXPORT_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("assets", "_id")}
SELECT partition_id, min_key, max_key, n_rows,
    coalesce(sum(size_bytes) FILTER (size_bytes > 0), 0)::BIGINT AS total_bytes
FROM assets JOIN plan ON {sql.holds("_id")} GROUP BY ALL
"""


def export_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Export receipts to one partition per store plus one for unmatched rows; summarize each."""
    receipts = load_table(spark, folder, "receipts")
    export = writers.export_slots(
        receipts, "store_id", STORE_SLOTS, scratch_folder(spark, "stores")
    )
    return (
        export.read()
        .groupBy("partition_id")
        .agg(
            expr("count(*) n_rows"),
            expr("count(DISTINCT store_id) n_keys"),
            total_amount(),
        )
    )


EXPORT_SLOTS_SQL = f"""
SELECT coalesce(slots.partition_id, -1) AS partition_id, count(*) AS n_rows,
    count(DISTINCT store_id) AS n_keys, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM receipts LEFT JOIN {sql.slots(1, 200)} ON store_id = key_value GROUP BY ALL
"""


def incremental_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export receipts to one table in three increments: before July, before October, the rest."""
    receipts = load_table(spark, folder, "receipts")
    path = scratch_folder(spark, "increments")
    for end_time in INCREMENT_END_TIMES:
        export = writers.export_increment(receipts, "_id", path, "created_at", end_time)
    return (
        export.read()
        .groupBy("run_no", "partition_id")
        .agg(
            expr("min(_id) min_key"), expr("max(_id) max_key"), expr("count(*) n_rows")
        )
    )


INCREMENTAL_EXPORT_SQL = f"""
WITH RECURSIVE runs AS (
    SELECT _id, CASE
        WHEN created_at >= '2025-10-01' THEN 3 WHEN created_at >= '2025-07-01' THEN 2 ELSE 1
    END AS run_no
    FROM receipts),
{sql.plan_ctes("runs", "_id", group="run_no")}
SELECT g AS run_no, partition_id, min_key, max_key, n_rows FROM plan
"""


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Export the receipts by range, merge the change feed into the export, and read it back."""
    receipts = load_table(spark, folder, "receipts")
    export = writers.export_ranges(receipts, "_id", scratch_folder(spark, "receipts"))
    changes = load_table(spark, folder, "receipt_changes")
    maintenance.merge_changes(export, changes, "_id", CHANGED_COLUMNS)
    return export.read().select("_id", *CHANGED_COLUMNS, "partition_id")


MERGE_CHANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id")}, {sql.CURRENT_RECEIPTS_CTE}
SELECT current_receipts.*, coalesce(partition_id, 0) AS partition_id
FROM current_receipts LEFT JOIN plan ON {sql.holds("_id")}
"""


def pruned_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """Export receipts, then aggregate those with ids in ['68a8', '6916') with partition pruning."""
    receipts = load_table(spark, folder, "receipts")
    key_range = ("68a8", "6916")
    export = writers.export_ranges(receipts, "_id", scratch_folder(spark, "receipts"))
    rows = (
        {"partition_id": partition.partition_id, "n_rows": partition.n_rows}
        for partition in export.folders_for(*key_range)
    )
    scanned_partitions = create_literal_df(
        spark, rows, "partition_id int, n_rows bigint"
    )
    grouped = export.read_range(*key_range).groupBy("partition_id")
    return (
        scanned_partitions.withColumnRenamed("n_rows", "n_stored")
        .join(
            grouped.agg(count("*").alias("n_rows"), total_amount()),
            "partition_id",
            "left",
        )
        .fillna(0)
    )


PRUNED_RANGE_READ_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id")}
SELECT partition_id, n_rows AS n_stored, count(_id) AS n_rows,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM plan LEFT JOIN receipts ON {sql.holds("_id")} AND _id >= '68a8' AND _id < '6916'
WHERE min_key < '6916' AND max_key >= '68a8' GROUP BY ALL
"""


def rebalance_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export receipts, merge the change feed, and split any oversized partitions."""
    receipts = load_table(spark, folder, "receipts")
    export = writers.export_ranges(receipts, "_id", scratch_folder(spark, "receipts"))
    changes = load_table(spark, folder, "receipt_changes")
    maintenance.merge_changes(export, changes, "_id", CHANGED_COLUMNS)
    return _summarize_partitions(export, reshaping.rebalance(export)).selectExpr(
        "first AS folder_id",
        "piece",
        "lo",
        "n_rows",
        "total_amount",
        "is_new AS was_split",
    )


REBALANCE_EXPORT_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id")}, {sql.CURRENT_RECEIPTS_CTE},
folders AS (
    SELECT partition_id AS folder_id, lo, hi FROM plan
    UNION ALL SELECT 0, NULL, NULL WHERE NOT EXISTS (FROM receipts)),
merged AS (SELECT folder_id, _id, amount FROM current_receipts JOIN folders ON {sql.holds("_id")}),
{sql.plan_ctes("merged", "_id", target=_EXPORT_TARGET_SQL, group="folder_id", name="pieces")}
SELECT folders.folder_id, coalesce(partition_id, 0) AS piece, coalesce(pieces.lo, folders.lo) AS lo,
    count(_id) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    count(*) OVER (PARTITION BY folders.folder_id) > 1 AS was_split
FROM folders LEFT JOIN pieces ON g = folder_id LEFT JOIN merged ON _id BETWEEN min_key AND max_key
GROUP BY 1, 2, 3
"""


def expire_and_compact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export receipts, delete those created before July, and compact small partitions."""
    receipts = load_table(spark, folder, "receipts")
    export = writers.export_ranges(receipts, "_id", scratch_folder(spark, "receipts"))
    expired_counts = maintenance.expire(export, EXPIRED_FILTER)
    lineages = reshaping.compact(export) if export.plan.count else []
    return _summarize_partitions(export, lineages, expired_counts).selectExpr(
        "first AS first_folder",
        "last AS last_folder",
        "lo",
        "n_rows",
        "n_expired",
        "total_amount",
    )


EXPIRE_AND_COMPACT_EXPORT_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id")},
folders AS MATERIALIZED (
    SELECT partition_id, lo, target, count(*) FILTER ({EXPIRED_FILTER}) AS n_expired,
        count(*) - n_expired AS n_left,
        sum(amount) FILTER (({EXPIRED_FILTER}) IS NOT TRUE) AS amount_left
    FROM plan JOIN receipts ON {sql.holds("_id")} GROUP BY 1, 2, 3),
walk(partition_id, first_folder, fill) AS (
    SELECT 0, 0, n_left FROM folders WHERE partition_id = 0
    UNION ALL
    SELECT folders.partition_id, if(fill + n_left <= target, first_folder, folders.partition_id),
        if(fill + n_left <= target, fill + n_left, n_left)
    FROM walk JOIN folders ON folders.partition_id = walk.partition_id + 1)
SELECT first_folder, max(partition_id) AS last_folder, first(lo ORDER BY partition_id) AS lo,
    sum(n_left)::BIGINT AS n_rows, sum(n_expired)::BIGINT AS n_expired,
    coalesce(sum(amount_left), 0)::DECIMAL(22, 2) AS total_amount
FROM walk JOIN folders USING (partition_id) GROUP BY first_folder
"""


def _summarize_partitions(
    export: Export,
    lineages: list[reshaping.PartitionLineage],
    expired_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Return the lineage, row counts and total amount for each partition of a reshaped export."""
    expired_by_old_id = Counter(expired_counts)
    expired_by_new_id = [
        sum(expired_by_old_id[old_id] for old_id in lineage.old_ids)
        for lineage in lineages
    ]
    rows = (
        asdict(lineage)
        | {"partition_id": new_id, "n_expired": expired_by_new_id[new_id]}
        for new_id, lineage in enumerate(lineages)
    )
    schema = (
        "partition_id int, first int, last int, piece int, lo string, is_new boolean"
    )
    totals = (
        export.read()
        .groupBy("partition_id")
        .agg(count("*").alias("n_rows"), total_amount())
    )
    lineage_df = create_literal_df(export.spark, rows, f"{schema}, n_expired long")
    return lineage_df.join(totals, "partition_id", "left").fillna(0)
