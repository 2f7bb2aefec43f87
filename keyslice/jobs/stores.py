"""Jobs that partition receipts into numeric slots by store ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyslice.jobs import sql
from keyslice.jobs.shop import STORE_SLOTS, load_table
from keyslice.operators import slots
from keyslice.plans import Slots

COUNTED_SLOTS = Slots(-2, 210)


def number_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts for each store ID from -2 to 210, including unused IDs."""
    return slots.number_slots(
        load_table(spark, data_dir, "receipts"), "store_id", COUNTED_SLOTS
    )


NUMBER_SLOTS_SQL = f"""
SELECT partition_id, key_value, count(_id) AS n_rows
FROM {sql.slots(-2, 210)} LEFT JOIN receipts ON store_id = key_value GROUP BY ALL
"""


def pack_number_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce small adjacent store slots into partitions of roughly the target size."""
    return slots.pack_number_slots(
        load_table(spark, data_dir, "receipts"), "store_id", STORE_SLOTS
    )


PACK_NUMBER_SLOTS_SQL = f"""
WITH RECURSIVE sizes AS MATERIALIZED (
    SELECT key_value::INT AS number, count(_id) AS n, greatest(1, sum(n) OVER () // 20) AS target
    FROM {sql.slots(1, 200)} LEFT JOIN receipts ON store_id = key_value GROUP BY key_value),
packed AS (
    SELECT *, 0 AS partition_id, n AS fill FROM sizes WHERE number = 1
    UNION ALL
    SELECT s.*, partition_id + (fill + s.n > s.target)::INT,
        s.n + if(fill + s.n > s.target, 0, fill)
    FROM packed JOIN sizes s ON s.number = packed.number + 1)
SELECT partition_id, min(number) AS lowest, max(number) AS highest, sum(n)::BIGINT AS n_rows,
    sum(n) > max(target) AS oversized
FROM packed GROUP BY partition_id
"""


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many receipts a read of stores 1 to 200 silently skips, grouped by reason."""
    return slots.slot_coverage(
        load_table(spark, data_dir, "receipts"), "store_id", STORE_SLOTS
    )


SLOT_COVERAGE_SQL = f"""
SELECT CASE
        WHEN store_id IS NULL THEN 'null'
        WHEN key_value IS NOT NULL THEN 'read'
        WHEN regexp_full_match(store_id, '0|-?[1-9][0-9]*') THEN 'outside'
        WHEN regexp_full_match(trim(store_id, ' '), '[+-]?[0-9]+') THEN 'misspelt'
        ELSE 'other'
    END AS reason, count(*) AS n_rows, count(DISTINCT store_id) AS n_keys
FROM receipts LEFT JOIN {sql.slots(1, 200)} ON store_id = key_value GROUP BY reason
"""


def infer_slot_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous intervals of store IDs in use, to help choose read bounds."""
    return slots.infer_slot_intervals(
        load_table(spark, data_dir, "receipts"), "store_id"
    )


INFER_SLOT_INTERVALS_SQL = """
SELECT min(number) AS lowest, max(number) AS highest, sum(n)::BIGINT AS n_rows,
    max(n) AS largest_slot
FROM (
    SELECT try_cast(store_id AS INT) AS number, count(*) AS n,
        number - row_number() OVER (ORDER BY number) AS run
    FROM receipts WHERE number::VARCHAR = store_id GROUP BY number)
GROUP BY run
"""


def forecast_slot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast receipts per store three months past 2025 to find slots that will outgrow a task."""
    receipts = load_table(spark, data_dir, "receipts").where(
        "created_at >= TIMESTAMP_NTZ '2025-01-01' AND created_at < TIMESTAMP_NTZ '2026-01-01'"
    )
    month = F.month("created_at")
    return slots.forecast_slot_growth(
        receipts, "store_id", STORE_SLOTS, month, periods=12, ahead=3
    )


FORECAST_SLOT_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT partition_id, m, count(_id) AS n
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM {sql.slots(1, 200)})
    LEFT JOIN receipts ON store_id = key_value AND year(created_at) = 2025 AND month(created_at) = m
    GROUP BY ALL),
lines AS (
    SELECT partition_id, sum(n)::BIGINT AS n_rows, regr_intercept(n, m) AS a, regr_slope(n, m) AS b
    FROM monthly GROUP BY partition_id HAVING n_rows > 0)
SELECT partition_id, n_rows,
    n_rows + greatest(a + 13 * b, 0) + greatest(a + 14 * b, 0) + greatest(a + 15 * b, 0)
        AS projected_rows,
    20 * projected_rows / sum(projected_rows) OVER () AS task_load
FROM lines
"""
