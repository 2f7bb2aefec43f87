"""Jobs that plan balanced range partitions for different key distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from keyslice.jobs import sql
from keyslice.jobs.shop import PAID, load_table, saved_ranges
from keyslice.operators import balance, reshape
from keyslice.plans import Budget


def refine_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split ranges of long, deeply nested asset paths until every leaf fits the target size."""
    return balance.refine_ranges(load_table(spark, folder, "assets"), "_id")


REFINE_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("assets", "_id")}
SELECT min_key, max_key, n_rows FROM plan_leaves
"""


def plan_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Plan receipt ranges by member id, a skewed key with duplicates and ids that prefix others."""
    receipts = load_table(spark, folder, "receipts").where("member_id IS NOT NULL")
    return balance.plan_ranges(receipts, "member_id").drop("weight", "target")


PLAN_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts WHERE member_id IS NOT NULL", "member_id")}
SELECT partition_id, lo, hi, min_key, max_key, n_rows, oversized FROM plan
"""


def plan_ranges_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Plan name ranges for silver members, for readers that require both bounds on every range."""
    members = load_table(spark, folder, "members")
    silver_members = members.where("tier = 'silver' AND display_name IS NOT NULL")
    plan = balance.plan_ranges(silver_members, "display_name", bounded=True)
    return plan.select("partition_id", "lo", "hi", "max_key", "n_rows", "oversized")


PLAN_RANGES_BOUNDED_SQL = f"""
WITH RECURSIVE
{sql.plan_ctes("members WHERE tier = 'silver' AND display_name IS NOT NULL", "display_name")}
SELECT partition_id, min_key AS lo, coalesce(hi, {sql.key_upper_bound("max_key")}) AS hi,
    max_key, n_rows, oversized
FROM plan
"""


def plan_ranges_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Plan asset ranges for all tenants at once, with a separate target size per tenant."""
    assets = load_table(spark, folder, "assets").where("tenant IS NOT NULL")
    plan = balance.plan_ranges(assets, "_id", by=["tenant"])
    return plan.select(
        "tenant", "partition_id", "min_key", "max_key", "n_rows", "target"
    )


PLAN_RANGES_PER_TENANT_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("assets WHERE tenant IS NOT NULL", "_id", group="tenant")}
SELECT g AS tenant, partition_id, min_key, max_key, n_rows, target FROM plan
"""


def plan_ranges_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Plan asset ranges balanced by size in bytes. Files with zero or null size get weight 1."""
    weight = greatest("size_bytes", lit(1))
    plan = balance.plan_ranges(
        load_table(spark, folder, "assets"), "_id", weight=weight
    )
    return plan.select(
        "partition_id", "min_key", "max_key", "n_rows", "weight", "oversized"
    )


PLAN_RANGES_BY_BYTES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("assets", "_id", weight="greatest(coalesce(size_bytes, 1), 1)")}
SELECT partition_id, min_key, max_key, n_rows, weight, oversized FROM plan
"""


def plan_nested_key(spark: SparkSession, folder: str) -> DataFrame:
    """Plan receipt ranges by postal code for 64 tasks. Null postal codes go to partition -1."""
    receipts = load_table(spark, folder, "receipts")
    return reshape.plan_nullable_key(receipts, "ship.postal", Budget.of_tasks(64))


PLAN_NESTED_KEY_SQL = f"""
WITH RECURSIVE
{sql.plan_ctes("receipts WHERE ship.postal IS NOT NULL", "ship.postal", target="sum(w) // 64")}
SELECT partition_id, min_key, max_key, n_rows, oversized FROM plan
UNION ALL
SELECT -1, NULL, NULL, count(*) - count(ship.postal) AS n, n > greatest(1, count(ship.postal) // 64)
FROM receipts HAVING n > 0
"""


def label_large_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a partition id to every receipt id using a budget of 2000 tasks."""
    ids = load_table(spark, folder, "receipts").select("_id")
    return balance.balanced_plan(ids, "_id", Budget(rows_per_second=100_000)).label(
        ids, "_id"
    )


LABEL_LARGE_BUDGET_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts", "_id", target="sum(w) // 2000")}
SELECT _id, partition_id FROM receipts ASOF JOIN plan ON _id >= min_key
"""


def split_overgrown_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split oversized ranges in the saved 'coarse' set, preserving all existing boundaries."""
    boundaries = saved_ranges(spark, folder, "coarse").select("lo")
    return reshape.split_oversized_ranges(
        load_table(spark, folder, "receipts"), "_id", boundaries
    )


SPLIT_OVERGROWN_RANGES_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT _id, coalesce('>' || max(lo), '') AS cell
    FROM receipts LEFT JOIN {sql.saved("coarse")} ON lo <= _id GROUP BY _id),
{sql.plan_ctes("cells", "_id", group="cell", target="(SELECT count(*) // 20 FROM receipts)")}
SELECT row_number() OVER (ORDER BY min_key)::INT - 1 AS partition_id,
    if(g = '', NULL, g[2:]) AS cell_lo, min_key, max_key, n_rows,
    count(*) OVER (PARTITION BY g) > 1 AS was_split
FROM plan
"""


def shortest_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Plan asset ranges using the shortest boundary keys that separate adjacent partitions."""
    assets = load_table(spark, folder, "assets")
    return reshape.shortest_separators(balance.plan_ranges(assets, "_id"))


SHORTEST_SEPARATORS_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("assets", "_id")},
shortened AS (
    SELECT partition_id, n_rows, min(left(min_key, len)) FILTER (left(min_key, len) > before) AS lo
    FROM (
        SELECT *, unnest(range(length(min_key) + 1)) AS len
        FROM (SELECT *, lag(max_key) OVER (ORDER BY partition_id) AS before FROM plan))
    GROUP BY ALL)
SELECT partition_id, lo, lead(lo) OVER (ORDER BY partition_id) AS hi, n_rows FROM shortened
"""


def read_batch_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last id of each planned read batch of paid receipts."""
    paid_receipts = load_table(spark, folder, "receipts").where(PAID)
    budget = Budget()
    plan = balance.balanced_plan(paid_receipts, "_id", budget)
    return reshape.read_batch_bounds(paid_receipts, "_id", plan, budget.batch_size)


READ_BATCH_BOUNDS_SQL = f"""
WITH RECURSIVE {sql.plan_ctes(f"receipts WHERE {PAID}", "_id")}
SELECT partition_id, batch_no, min(_id) AS first_key, max(_id) AS last_key, count(*) AS n_rows
FROM (
    SELECT partition_id, _id,
        (row_number() OVER (PARTITION BY partition_id ORDER BY _id) - 1) // 50 AS batch_no
    FROM receipts JOIN plan ON {sql.holds("_id")} WHERE {PAID})
GROUP BY ALL
"""
