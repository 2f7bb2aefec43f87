"""Adapt range plans to nullable keys, existing layouts, long keys and paginated reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
)

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.functions.text import longest_common_prefix
from keyslice.operators.balance import plan_ranges, plan_window
from keyslice.operators.cells import build_cell_index
from keyslice.operators.ordered import with_running_aggregates
from keyslice.plans import Budget, RangePlan


def plan_nullable_key(df: DataFrame, key: Key, budget: Budget = Budget()) -> DataFrame:
    """Plan ranges for non-null keys and assign null keys to an extra partition with ID -1.

    Returns:
        ``partition_id``, ``min_key``, ``max_key``, ``n_rows`` and ``oversized``.
    """
    keys = df.select(resolve_string_key(df, key).alias("key"))
    n_null = count_if(isnull("key"))
    null_partition = keys.agg(
        lit(-1).alias("partition_id"),
        n_null.alias("n_rows"),
        (n_null > budget.target_column(count("key"))).alias("oversized"),
    )
    return (
        plan_ranges(keys.dropna(), "key", budget)
        .select("partition_id", "min_key", "max_key", "n_rows", "oversized")
        .unionByName(null_partition.where("n_rows > 0"), allowMissingColumns=True)
    )


def split_oversized_ranges(
    df: DataFrame, key: Key, boundaries: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Rebalance a layout by splitting only the cells that exceed the target size.

    Args:
        boundaries: A single-column DataFrame of existing boundaries, all of which are preserved.

    Returns:
        One row per non-empty subrange: a global ``partition_id``, ``cell_lo``, ``min_key``,
        ``max_key``, ``n_rows``, and ``was_split`` (whether its cell has multiple subranges).
    """
    cell_index = build_cell_index(boundaries)
    keys = cell_index.locate(
        df.select(resolve_string_key(df, key).alias("key")), col("key"), "cell"
    )
    subranges = plan_ranges(keys, "key", budget, by=["cell"], shared_target=True)
    # Two adjacent subranges of a cell together exceed the target; total rows < 2 * tasks * target.
    max_subranges = cell_index.count + 4 * budget.tasks
    return (
        with_running_aggregates(
            subranges, ["min_key"], sums={"place": lit(1)}, at_most=max_subranges
        )
        .join(cell_index.table(), "cell", "left")
        .selectExpr(
            "int(place) AS partition_id",
            "cut AS cell_lo",
            "min_key",
            "max_key",
            "n_rows",
            "lo IS NOT NULL OR hi IS NOT NULL AS was_split",
        )
    )


def shortest_separators(plan_df: DataFrame) -> DataFrame:
    """Truncate ``plan_ranges`` bounds to the shortest prefixes that still separate the partitions.

    Returns:
        ``partition_id``, ``lo``, ``hi`` and ``n_rows``.
    """
    window = plan_window().orderBy("partition_id")
    prefix_length = length(longest_common_prefix("previous", "min_key"))
    return (
        plan_df.withColumn("previous", lag("max_key").over(window))
        .withColumn("lo", left("min_key", prefix_length + 1))
        .select("partition_id", "lo", lead("lo").over(window).alias("hi"), "n_rows")
    )


def read_batch_bounds(
    df: DataFrame, key: Key, plan: RangePlan, batch_size: int
) -> DataFrame:
    """Return the key bounds of each partition's read batches, for keyset pagination and retries.

    Returns:
        ``partition_id``, ``batch_no``, ``first_key``, ``last_key`` and ``n_rows``.
    """
    keys = plan.label(
        df.select(resolve_string_key(df, key).alias("key")).dropna(), "key"
    )
    ranked_df = with_running_aggregates(
        keys, ["key"], ["partition_id"], sums={"place": lit(1)}, at_most=sum(plan.sizes)
    )
    return ranked_df.groupBy(
        "partition_id", expr(f"place div {batch_size} AS batch_no")
    ).agg(
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        count("*").alias("n_rows"),
    )
