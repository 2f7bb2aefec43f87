"""Low-cost approximate statistics on receipt keys, tested against error bounds instead of SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyslice.jobs.shop import PAID, STORE_SLOTS, load_table, saved_ranges
from keyslice.operators import approx
from keyslice.operators.distribution import KeyDistribution
from keyslice.workspace import scratch_folder


def approx_plan_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split the receipt ids into exactly 20 ranges of similar size, with exact row counts."""
    return (
        KeyDistribution.fit(load_table(spark, folder, "receipts"), "_id")
        .plan(20)
        .table(spark)
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find SKUs that appear on more than 0.5% of receipts, to within 0.1 percentage points."""
    receipts = load_table(spark, folder, "receipts")
    return approx.approx_hot_keys(receipts, "sku", share=1 / 200, error=1 / 1000)


def approx_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the paid receipt count for each range in the 'coarse' set from a 10% sample."""
    paid_receipts = load_table(spark, folder, "receipts").where(PAID)
    return approx.approx_range_counts(
        paid_receipts, "_id", saved_ranges(spark, folder, "coarse")
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate member and SKU cardinality per store to help choose a secondary partition key."""
    receipts = load_table(spark, folder, "receipts")
    secondary_keys = {"est_members": "member_id", "est_skus": "sku"}
    return approx.approx_distinct_keys(
        receipts, "store_id", STORE_SLOTS, secondary_keys
    )


def learned_key_position(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a receipt id distribution model, then use it to route ids to 20 partitions."""
    ids = load_table(spark, folder, "receipts").select("_id")
    path = f"{scratch_folder(spark, 'key-model')}/model.json"
    KeyDistribution.fit(ids, "_id").save(spark, path)
    return KeyDistribution.load(spark, path).route(ids, "_id", partitions=20)
