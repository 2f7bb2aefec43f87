"""Approximate statistics from sketches and samples, for when an exact pass is too expensive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.operators.range_sets import range_counts
from keyslice.plans import Slots

# A frequent-items sketch with M counters has a maximum error of this factor times n_rows / M.
_FREQUENT_ITEMS_ERROR = 3.5
# Number of intermediate tasks that merge per-partition sketches before the final merge.
_SKETCH_MERGE_TASKS = 64
# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_HLL_REGISTER_BITS = 14


def approx_hot_keys(df: DataFrame, key: Key, share: float, error: float) -> DataFrame:
    """Find keys that account for more than ``share`` of the rows, using a frequent-items sketch.

    Rows with a null key are ignored. There are no false negatives. ``est_rows`` is accurate to
    within ``error`` times the row count, so keys less than that below the share may also be reported.

    Returns:
        ``key_value`` and ``est_rows``.
    """
    if not 0 < error < share <= 1:
        raise ValueError("error and share must satisfy 0 < error < share <= 1")
    n_counters = int(2 * _FREQUENT_ITEMS_ERROR / error) + 1
    threshold = share - error / 2
    sketches = (
        df.select(resolve_string_key(df, key).alias("key"))
        .dropna()
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(key, {n_counters}) sketch"),
            expr("count(*) total"),
        )
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters}) sketch"),
            expr("sum(total) total"),
        )
    )
    # Upper bound on the number of keys whose estimate can exceed the threshold.
    max_hot_keys = min(int(1 / (share - error)) + 1, n_counters)
    return (
        sketches.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {max_hot_keys}))"
        )
        .where(col("count") > col("total") * threshold)
        .selectExpr("item AS key_value", "count AS est_rows")
    )


def approx_range_counts(
    df: DataFrame,
    key: Key,
    ranges: DataFrame,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate ``range_counts`` from a sample, adding ``n_sampled`` and ``est_rows`` to the ranges."""
    sample_df = df.select(resolve_string_key(df, key).alias("key")).sample(
        1 / downsample_factor, seed
    )
    return (
        range_counts(sample_df, "key", ranges)
        .withColumnRenamed("n_rows", "n_sampled")
        .withColumn("est_rows", col("n_sampled") * downsample_factor)
    )


def approx_distinct_keys(
    df: DataFrame, key: Key, slots: Slots, secondary_keys: Mapping[str, Key]
) -> DataFrame:
    """Estimate the cardinality of each secondary key per slot, to help choose one to split on.

    Returns:
        ``partition_id``, the exact ``n_rows``, and one estimate per name in ``secondary_keys``.
    """
    estimates = []
    for name, secondary_key in secondary_keys.items():
        value = resolve_string_key(df, secondary_key)
        # Hash the value first because the sketch ignores empty strings.
        hashed = when(value.isNotNull(), xxhash64(value))
        sketch = hll_sketch_agg(hashed, _HLL_REGISTER_BITS)
        estimates.append(hll_sketch_estimate(sketch).alias(name))
    slot_rows_df = slots.select(df, key)
    return slot_rows_df.groupBy("partition_id").agg(
        count("*").alias("n_rows"), *estimates
    )
