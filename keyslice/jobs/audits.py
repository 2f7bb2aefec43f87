"""Jobs that audit partition plans for drift and compare budgets and strategies for a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyslice.jobs import sql
from keyslice.jobs.shop import CHANGED_COLUMNS, PAID, STORE_SLOTS, load_table
from keyslice.operators import evaluate
from keyslice.operators.balance import balanced_plan
from keyslice.operators.changes import ChangeSet
from keyslice.operators.report import PlanReport
from keyslice.plans import Budget

BEFORE_OCTOBER_FILTER = "created_at IS NULL OR created_at < '2025-10-01'"
SWEEP_READ_RATES = [500, 1000, 3200, 10_000, 50_000]


def audit_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the end-of-September plan's row counts with actual counts over all receipts."""
    receipts = load_table(spark, folder, "receipts")
    old_plan = balanced_plan(receipts.where(BEFORE_OCTOBER_FILTER), "_id")
    return evaluate.audit_ranges(receipts, "_id", old_plan)


AUDIT_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes(f"receipts WHERE {BEFORE_OCTOBER_FILTER}", "_id")}
SELECT partition_id, lo, hi, n_rows AS expected, count(_id) AS actual,
    expected = actual AS is_equal, sum(actual) OVER ()::BIGINT AS total_actual
FROM plan LEFT JOIN receipts ON {sql.holds("_id")} GROUP BY partition_id, lo, hi, n_rows
"""


def plan_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a read of paid receipts, then recount each leaf and range after applying changes."""
    receipts = load_table(spark, folder, "receipts").select("_id", *CHANGED_COLUMNS)
    changes = ChangeSet(
        load_table(spark, folder, "receipt_changes"), "_id", CHANGED_COLUMNS
    )
    return PlanReport(receipts, match=PAID).table(now=changes.apply(receipts))


PLAN_REPORT_JOB_SQL = f"""
WITH RECURSIVE {sql.plan_ctes(f"receipts WHERE {PAID}", "_id")}, {sql.CURRENT_RECEIPTS_CTE},
entries AS (
    SELECT 'leaf' AS section, (leaf_no - 1)::INT AS entry_no, if(leaf_no > 1, min_key, NULL) AS lo,
        lead(min_key) OVER (ORDER BY leaf_no) AS hi, n_rows AS expected
    FROM plan_leaves
    UNION ALL SELECT 'partition', partition_id, lo, hi, n_rows FROM plan)
SELECT entries.*, count(_id) AS actual, expected = actual AS is_equal,
    sum(expected) OVER (PARTITION BY section)::BIGINT AS total_expected,
    sum(actual) OVER (PARTITION BY section)::BIGINT AS total_actual
FROM entries LEFT JOIN current_receipts ON {sql.holds("_id")} AND {PAID}
GROUP BY section, entry_no, lo, hi, expected
"""


def replan_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipts per (old, new) partition pair when September's plan is recomputed."""
    receipts = load_table(spark, folder, "receipts")
    old_plan = balanced_plan(receipts.where(BEFORE_OCTOBER_FILTER), "_id")
    new_plan = balanced_plan(receipts, "_id")
    return evaluate.replan_movement(receipts, "_id", old_plan, new_plan)


REPLAN_MOVEMENT_SQL = f"""
WITH RECURSIVE {sql.plan_ctes(f"receipts WHERE {BEFORE_OCTOBER_FILTER}", "_id", name="earlier")},
{sql.plan_ctes("receipts", "_id", name="fresh")}
SELECT coalesce(earlier.partition_id, 0) AS old_id, fresh.partition_id AS new_id,
    count(*) AS n_rows, min(_id) AS min_key, max(_id) AS max_key
FROM receipts
JOIN fresh ON {sql.holds("_id", "fresh.lo", "fresh.hi")}
LEFT JOIN earlier ON {sql.holds("_id", "earlier.lo", "earlier.hi")}
GROUP BY ALL
"""


def budget_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Plan receipt partitions by SKU at five read rates to find where more tasks stop helping."""
    receipts = load_table(spark, folder, "receipts").where("sku IS NOT NULL")
    return evaluate.budget_sweep(
        receipts, "sku", [Budget(rate) for rate in SWEEP_READ_RATES]
    )


BUDGET_SWEEP_SQL = f"""
WITH RECURSIVE rates AS (SELECT unnest({SWEEP_READ_RATES}) AS rate, rate // 50 AS tasks),
{sql.plan_ctes("receipts, rates WHERE sku IS NOT NULL", "sku", group="tasks", target="sum(w) // g")}
SELECT rate AS rows_per_second, tasks,
    greatest(1, (SELECT count(sku) FROM receipts) // tasks) AS target,
    count(g)::INT AS n_partitions, count(g) FILTER (oversized)::INT AS n_oversized,
    coalesce(min(n_rows), 0) AS smallest, coalesce(max(n_rows), 0) AS largest
FROM rates LEFT JOIN plan ON g = tasks GROUP BY rate, tasks
"""


def compare_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare range partitioning of receipts by store id with one slot per store."""
    return evaluate.compare_strategies(
        load_table(spark, folder, "receipts"), "store_id", STORE_SLOTS
    )


COMPARE_STRATEGIES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts WHERE store_id IS NOT NULL", "store_id")},
sizes AS (
    SELECT 'ranges' AS strategy, n_rows AS n FROM plan
    UNION ALL
    SELECT 'numbers', count(_id)
    FROM {sql.slots(1, 200)} LEFT JOIN receipts ON store_id = key_value GROUP BY key_value)
SELECT strategy, count(n)::INT AS n_partitions, count(n) FILTER (n = 0)::INT AS n_empty,
    coalesce(sum(n), 0)::BIGINT AS rows_read,
    (SELECT count(*) FROM receipts) - rows_read AS rows_skipped, coalesce(max(n), 0) AS largest,
    largest * n_partitions / nullif(rows_read, 0) AS imbalance
FROM (VALUES ('ranges'), ('numbers')) names(strategy) LEFT JOIN sizes USING (strategy)
GROUP BY strategy
"""
