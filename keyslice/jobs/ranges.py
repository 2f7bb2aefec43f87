"""Jobs that use user-saved range sets or externally computed range statistics."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from keyslice.jobs import sql
from keyslice.jobs.shop import PAID, load_table, saved_ranges
from keyslice.operators import range_sets, range_tables


def assign_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Join each receipt to the ranges in the large saved 'fine' set that contain its id."""
    receipts = load_table(spark, folder, "receipts")
    assigned = range_sets.assign_ranges(
        receipts, "_id", saved_ranges(spark, folder, "fine")
    )
    return assigned.select("_id", "range_id", "store_id")


ASSIGN_RANGES_SQL = f"""
SELECT _id, range_id, store_id FROM receipts JOIN {sql.saved("fine")} ON {sql.holds("_id")}
"""


def range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count paid receipts per range in the manually edited set, whose ranges may overlap."""
    paid_receipts = load_table(spark, folder, "receipts").where(PAID)
    return range_sets.range_counts(
        paid_receipts, "_id", saved_ranges(spark, folder, "edited")
    )


RANGE_COUNTS_SQL = f"""
SELECT range_id, lo, hi, count(_id) AS n_rows
FROM {sql.saved("edited")} LEFT JOIN receipts ON {sql.holds("_id")} AND {PAID} GROUP BY ALL
"""


def range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number the ranges in the 'fine' set in key order, with per-range and total receipt counts."""
    receipts = load_table(spark, folder, "receipts")
    return range_sets.range_report(receipts, "_id", saved_ranges(spark, folder, "fine"))


RANGE_REPORT_SQL = f"""
SELECT range_id, row_number() OVER (ORDER BY lo NULLS FIRST, range_id)::INT - 1 AS range_no,
    lo, hi, count(_id) AS n_rows, sum(n_rows) OVER ()::BIGINT AS total_rows
FROM {sql.saved("fine")} LEFT JOIN receipts ON {sql.holds("_id")} GROUP BY range_id, lo, hi
"""


def range_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find receipts that match no range or multiple ranges in the manually edited set."""
    ids = load_table(spark, folder, "receipts").select("_id")
    return range_sets.find_coverage_violations(
        ids, "_id", saved_ranges(spark, folder, "edited")
    )


RANGE_COVERAGE_SQL = f"""
SELECT _id, count(range_id) AS n_ranges
FROM receipts LEFT JOIN {sql.saved("edited")} ON {sql.holds("_id")}
GROUP BY _id HAVING n_ranges <> 1
"""


def collation_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count members lost or gained per name range when ignoring ASCII case and trailing spaces."""
    members = load_table(spark, folder, "members")
    return range_sets.compare_collations(
        members, "display_name", saved_ranges(spark, folder, "names")
    )


_CASE_FOLD_TEMPLATE = f"rtrim(translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), ' ')"

COLLATION_SHIFT_SQL = f"""
SELECT range_id, count(*) FILTER (exactly) AS n_exact, count(*) FILTER (loosely) AS n_loose,
    count(*) FILTER (exactly AND NOT loosely) AS n_lost,
    count(*) FILTER (loosely AND NOT exactly) AS n_gained
FROM (
    SELECT range_id, {sql.holds("display_name")} AS exactly,
        {sql.holds(*map(_CASE_FOLD_TEMPLATE.format, ("display_name", "lo", "hi")))} AS loosely
    FROM {sql.saved("names")} LEFT JOIN members ON display_name IS NOT NULL)
GROUP BY range_id
"""


def close_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Make each collection's ranges in `range_stats` contiguous."""
    return range_tables.close_gaps(
        load_table(spark, folder, "range_stats"), by=["collection_name"]
    )


CLOSE_GAPS_SQL = f"""
SELECT collection_name, lo AS old_lo, coalesce(lag(hi) OVER in_order, lo) AS lo,
    if(lead(lo) OVER in_order IS NULL, {sql.key_upper_bound("hi")}, hi) AS hi
FROM range_stats WINDOW in_order AS (PARTITION BY collection_name ORDER BY range_stats.lo)
"""


def pack_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each collection's adjacent ranges into partitions targeting 5% of its rows."""
    range_stats = load_table(spark, folder, "range_stats")
    return range_tables.pack_ranges(range_stats, by=["collection_name"])


PACK_RANGES_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY collection_name ORDER BY lo) AS place,
        greatest(1, sum(n_rows) OVER (PARTITION BY collection_name) // 20) AS target
    FROM range_stats),
packed AS (
    SELECT *, 0 AS partition_id, n_rows AS fill FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, p.partition_id + (p.fill + n.n_rows > n.target)::INT,
        n.n_rows + if(p.fill + n.n_rows > n.target, 0, p.fill)
    FROM packed p JOIN numbered n
        ON n.collection_name = p.collection_name AND n.place = p.place + 1)
SELECT collection_name, partition_id, min(lo) AS lo, arg_max(hi, place) AS hi,
    count(*) AS n_ranges, sum(n_rows)::BIGINT AS n_rows, sum(n_rows) > max(target) AS oversized
FROM packed GROUP BY ALL
"""


def check_range_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps, overlaps, and empty or inverted ranges in `range_stats`."""
    range_stats = load_table(spark, folder, "range_stats")
    return range_tables.check_range_sets(range_stats, by=["collection_name"])


CHECK_RANGE_SETS_SQL = """
SELECT collection_name, lo, hi, if(lo = hi, 'empty', 'inverted') AS fault, NULL::VARCHAR AS reach
FROM range_stats WHERE hi <= lo
UNION ALL
SELECT collection_name, lo, hi, if(lo > reach, 'gap', 'overlap'), reach
FROM (
    SELECT *, max(hi) OVER (
        PARTITION BY collection_name ORDER BY lo
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM range_stats WHERE lo < hi)
WHERE lo <> reach
"""
