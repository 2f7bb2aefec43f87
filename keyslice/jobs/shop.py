"""Schemas, constants and loaders for the shop dataset, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from keyslice.plans import Slots

SCHEMAS = {
    "receipts": """
        _id string, store_id string, member_id string, sku string, status string,
        amount decimal(12, 2), created_at timestamp_ntz, ship struct<area: string, postal: string>,
        tags array<string>, note string""",
    "receipt_changes": """
        change_id bigint, _id string, change_type string, changed_at timestamp_ntz,
        published_at timestamp_ntz, store_id string, status string, amount decimal(12, 2)""",
    "receipt_dump": "line_id bigint, body string",
    "assets": """
        _id string, tenant string, media string, size_bytes bigint, modified_at timestamp_ntz""",
    "members": "_id string, display_name string, home_store string, tier string, points bigint",
    "member_replica": """
        _id string, display_name string, tier string, points bigint, copied_at timestamp_ntz""",
    "range_stats": "collection_name string, lo string, hi string, n_rows bigint",
    "saved_ranges": "range_id bigint, set_name string, lo string, hi string",
    "read_options": "option_id bigint, job_name string, option_name string, option_value string",
}

STORE_SLOTS = Slots(1, 200)
PAID = "status = 'paid'"

# Receipt columns that a change event overwrites.
CHANGED_COLUMNS = ("store_id", "status", "amount")


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a shop table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def saved_ranges(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read a user-defined range set by name."""
    return load_table(spark, data_dir, "saved_ranges").where(
        col("set_name") == set_name
    )


def total_amount() -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return expr("coalesce(sum(amount), 0) AS total_amount")
