"""Jobs that push work down to the source: partition pruning and statistics-based planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyslice.functions.literals import create_literal_df
from keyslice.jobs import audits, profiles, sql, stores
from keyslice.jobs.shop import load_table, saved_ranges
from keyslice.operators.balance import balanced_plan
from keyslice.plans import Budget
from keyslice.sinks.ordered import store_in_key_order
from keyslice.sources.blocks import record_blocks
from keyslice.sources.costs import ReadCosts
from keyslice.sources.parquet import ParquetSource, TimeFolders
from keyslice.sources.pushed import scan_pushed
from keyslice.sources.statistics import SourceStatistics
from keyslice.workspace import scratch_folder

SEASON_SALES_FILTER = """
    created_at >= '2025-03-15' AND created_at < '2025-10-01' AND status IN ('paid', 'refunded')
    AND (amount >= 49.99 OR ship.area = 'north' OR array_contains(tags, 'gift'))"""
SECOND_HALF_FILTER = "created_at >= '2025-07-01'"

SORT_KEYS = {"receipts": "member_id", "assets": "_id"}
# A partition has about ten prefix-tree leaves, so at this count most blocks fall within one leaf.
BLOCKS_PER_TASK = 50


def _rows_per_block(df: DataFrame) -> int:
    return Budget.of_tasks(Budget().tasks * BLOCKS_PER_TASK).target(df.count())


def _write_sorted_source(
    spark: SparkSession, data_dir: str, table_name: str, key: str
) -> ParquetSource:
    df = load_table(spark, data_dir, table_name)
    path = scratch_folder(spark, f"{table_name}-in-order")
    return store_in_key_order(df, key, "_id", path, rows_per_block=_rows_per_block(df))


def partitioned_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition receipts by month, then read a season's filtered sales with one task per ID range.

    The filter uses ``created_at`` rather than the partition column; the source derives which
    monthly partitions to prune.
    """
    receipts = load_table(spark, data_dir, "receipts")
    path = scratch_folder(spark, "months")
    month_partitioning = TimeFolders("created_month", "created_at")
    source = store_in_key_order(
        receipts, "_id", "_id", path, time_folders=month_partitioning
    )
    plan = balanced_plan(source.rows(SEASON_SALES_FILTER), "_id")
    return scan_pushed(source, "_id", plan, SEASON_SALES_FILTER).select(
        "_id",
        "status",
        "amount",
        "created_at",
        "ship",
        "tags",
        "created_month",
        "partition_id",
    )


PARTITIONED_SOURCE_JOB_SQL = f"""
WITH RECURSIVE sales AS (FROM receipts WHERE {SEASON_SALES_FILTER}), {sql.plan_ctes("sales", "_id")}
SELECT _id, status, amount, created_at, ship, tags, strftime(created_at, '%Y-%m') AS created_month,
    partition_id
FROM sales JOIN plan ON {sql.holds("_id")}
"""


def plan_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by member and assets by ID, then plan both from block statistics.

    Prints the number of blocks read for each plan.
    """

    def plan_table(table_name: str, key: str) -> DataFrame:
        source = _write_sorted_source(spark, data_dir, table_name, key)
        statistics = SourceStatistics(source, key, f"{key} IS NOT NULL")
        ranges = statistics.plan_ranges()
        total_rows = statistics.count()
        print(f"planning {table_name} {statistics.effort}")
        return ranges.selectExpr(
            f"'{table_name}' AS collection_name",
            *("partition_id", "lo", "hi", "min_key", "max_key", "n_rows", "oversized"),
            f"{total_rows}L AS total_rows",
        )

    return DataFrame.union(
        *(plan_table(table_name, key) for table_name, key in SORT_KEYS.items())
    )


PLAN_FROM_SOURCE_STATS_SQL = f"""
WITH RECURSIVE keyed AS (
    SELECT 'receipts' AS name, member_id AS key FROM receipts WHERE member_id IS NOT NULL
    UNION ALL SELECT 'assets', _id FROM assets),
{sql.plan_ctes("keyed", "key", group="name")}
SELECT g AS collection_name, partition_id, lo, hi, min_key, max_key, n_rows, oversized,
    (sum(n_rows) OVER (PARTITION BY g))::BIGINT AS total_rows
FROM plan
"""


def profile_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by ID, then get row count and key bounds since July from statistics.

    Most IDs have a timestamp prefix, so the min/max of ``created_at`` is enough to include or
    skip most blocks without reading them.
    """
    source = _write_sorted_source(spark, data_dir, "receipts", "_id")
    statistics = SourceStatistics(source, "_id", SECOND_HALF_FILTER)
    values = (
        statistics.count(),
        *statistics.key_bounds(),
        *statistics.key_bounds("68a8", "6916"),
    )
    schema = "n_rows bigint, min_key string, max_key string, range_min string, range_max string"
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_literal_df(spark, [dict(zip(column_names, values))], schema)


PROFILE_FROM_SOURCE_STATS_SQL = f"""
SELECT count(*) AS n_rows, min(_id) AS min_key, max(_id) AS max_key,
    min(_id) FILTER (_id >= '68a8' AND _id < '6916') AS range_min,
    max(_id) FILTER (_id >= '68a8' AND _id < '6916') AS range_max
FROM receipts WHERE {SECOND_HALF_FILTER}
"""


def range_counts_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by ID, then count each 'edited' range, reading only boundary blocks."""
    statistics = SourceStatistics(
        _write_sorted_source(spark, data_dir, "receipts", "_id"), "_id"
    )
    return statistics.range_counts(saved_ranges(spark, data_dir, "edited"))


RANGE_COUNTS_FROM_SOURCE_STATS_SQL = f"""
SELECT range_id, lo, hi, count(_id) AS n_rows
FROM {sql.saved("edited")} LEFT JOIN receipts ON {sql.holds("_id")} GROUP BY ALL
"""


def audit_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the first three quarters of receipts, append the fourth, and audit the plan's counts.

    Both steps use the table's persisted block index, so each Parquet footer is read only once.
    """
    receipts = load_table(spark, data_dir, "receipts")
    path = scratch_folder(spark, "growing")
    rows_per_block = _rows_per_block(receipts)

    def append_and_index(predicate: str) -> SourceStatistics:
        df = receipts.where(predicate)
        source = store_in_key_order(
            df, "_id", "_id", path, rows_per_block=rows_per_block, append=True
        )
        record_blocks(source, ["_id"])
        return SourceStatistics(source, "_id")

    baseline_plan = append_and_index(audits.BEFORE_OCTOBER_FILTER).balanced_plan()
    return append_and_index(f"NOT ({audits.BEFORE_OCTOBER_FILTER})").audit_ranges(
        baseline_plan
    )


AUDIT_FROM_SOURCE_STATS_SQL = audits.AUDIT_RANGES_SQL


def slots_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by store, then count each slot, reading only boundary blocks."""
    source = _write_sorted_source(spark, data_dir, "receipts", "store_id")
    return SourceStatistics(source, "store_id").number_slots(stores.COUNTED_SLOTS)


SLOTS_FROM_SOURCE_STATS_SQL = stores.NUMBER_SLOTS_SQL


def hot_keys_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by store, then use statistics to find stores exceeding a partition."""
    source = _write_sorted_source(spark, data_dir, "receipts", "store_id")
    return SourceStatistics(source, "store_id").hot_keys()


HOT_KEYS_FROM_SOURCE_STATS_SQL = profiles.HOT_KEYS_SQL


def histogram_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write assets sorted by path, then build a prefix histogram, reading only boundary blocks."""
    source = _write_sorted_source(spark, data_dir, "assets", "_id")
    return SourceStatistics(source, "_id").prefix_histogram(dense=True)


HISTOGRAM_FROM_SOURCE_STATS_SQL = profiles.PREFIX_HISTOGRAM_SQL


def cuts_from_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by SKU, then find 64 equi-depth buckets, reading one block per cut."""
    source = _write_sorted_source(spark, data_dir, "receipts", "sku")
    return SourceStatistics(source, "sku").equal_depth_cuts(64)


CUTS_FROM_SOURCE_STATS_SQL = profiles.EQUAL_DEPTH_CUTS_SQL


def pushed_read_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts sorted by ID, then estimate per-task read cost when sliced by ID or store."""
    source = _write_sorted_source(spark, data_dir, "receipts", "_id")
    plans = {
        "_id": balanced_plan(source.rows(), "_id"),
        "store_id": stores.COUNTED_SLOTS,
    }

    def estimate_slice_costs(key: str) -> DataFrame:
        costs = ReadCosts(source, key, plans[key])
        beats_shuffle = lit(costs.beats_a_shuffle).alias("beats_a_shuffle")
        return costs.per_slice().select(lit(key).alias("key_name"), "*", beats_shuffle)

    return DataFrame.union(*map(estimate_slice_costs, plans))
