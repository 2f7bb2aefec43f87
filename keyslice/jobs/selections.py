"""Jobs that filter and count documents by predicate, key range or exact key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyslice.jobs.shop import PAID, load_table
from keyslice.operators import filters, profile


def filter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select paid or open receipts of at least 50.00 that ship north or are tagged as gifts."""
    predicate = """status IN ('paid', 'open') AND amount >= 50.00
        AND (ship.area = 'north' OR array_contains(tags, 'gift'))"""
    matched_df = filters.filter_match(
        load_table(spark, data_dir, "receipts"), predicate
    )
    return matched_df.select("_id", "store_id", "status", "amount")


FILTER_MATCH_SQL = """
SELECT _id, store_id, status, amount FROM receipts
WHERE status IN ('paid', 'open') AND amount >= 50.00
    AND (ship.area = 'north' OR list_contains(tags, 'gift'))
"""


def filter_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select members whose display name is in the half-open range ['Guest', 'k')."""
    members = load_table(spark, data_dir, "members").select("_id", "display_name")
    return filters.filter_key_range(members, "display_name", "Guest", "k")


FILTER_KEY_RANGE_SQL = """
SELECT _id, display_name FROM members WHERE display_name >= 'Guest' AND display_name < 'k'
"""


def filter_key_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select receipts for store 3, excluding non-canonical forms of the ID such as '03'."""
    receipts = load_table(spark, data_dir, "receipts").select(
        "_id", "store_id", "status", "amount"
    )
    return filters.filter_key_equals(receipts, "store_id", 3)


FILTER_KEY_EQUALS_SQL = (
    "SELECT _id, store_id, status, amount FROM receipts WHERE store_id = '3'"
)


def count_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid receipts created on or after 2025-07-01."""
    predicate = f"{PAID} AND created_at >= TIMESTAMP_NTZ '2025-07-01'"
    return profile.count_matched(load_table(spark, data_dir, "receipts"), predicate)


COUNT_MATCHED_SQL = f"""
SELECT count(*) AS n_rows FROM receipts WHERE {PAID} AND created_at >= TIMESTAMP '2025-07-01'
"""


def size_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task count and partition size for paid receipts under the default budget."""
    return profile.size_partitions(load_table(spark, data_dir, "receipts"), match=PAID)


SIZE_PARTITIONS_SQL = f"""
SELECT count(*) AS total_rows, 20 AS tasks, greatest(1, count(*) // 20) AS target
FROM receipts WHERE {PAID}
"""
