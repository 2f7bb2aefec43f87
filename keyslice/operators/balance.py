"""Exact, deterministic, balanced range partitioning on a string key.

A key's *leaf* is its shortest prefix whose rows fit the target, or the key itself if there is none.
Leaves are packed into partitions in key order. As a result, equal keys share a partition, only a
single hot key can push a partition over the target, and the plan is independent of input layout.

Only ``compute_key_buckets`` reads the rows. This module works on its summary, whose size per group
depends on the budget. A large budget is therefore planned in blocks of the key space, using the
leaves of a smaller budget as the blocks. No leaf spans two blocks, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    struct,
    to_json,
    when,
)

from keyslice.functions.keys import Key, compound_key
from keyslice.functions.literals import LOSSLESS_JSON_OPTIONS
from keyslice.functions.text import key_upper_bound, longest_common_prefix
from keyslice.operators.buckets import (
    WeightedKeys,
    compute_key_buckets,
    compute_key_weights,
)
from keyslice.operators.cells import build_cell_index
from keyslice.operators.joins import null_safe_join
from keyslice.operators.ordered import BLOCK
from keyslice.operators.packing import pack_blocks, pack_small_groups, sum_of_items
from keyslice.plans import Budget, RangePlan
from keyslice.workspace import materialize

# Plans with more tasks than this are computed in blocks of at most TASKS_PER_BLOCK tasks each.
TASKS_IN_ONE_PIECE = 5_000
TASKS_PER_BLOCK = 1_000


def refine_ranges(
    df: DataFrame, key: Key, budget: Budget = Budget(), *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the leaves of a key, with columns ``by``, ``min_key``, ``max_key`` and ``n_rows``."""
    return compute_key_leaves(df, key, budget, by=by).select(
        *by, "min_key", "max_key", "n_rows"
    )


def plan_ranges(
    df: DataFrame,
    key: Key,
    budget: Budget = Budget(),
    *,
    by: Sequence[str] = (),
    weight: Column | None = None,
    shared_target: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Compute a table of balanced, contiguous ranges for a key.

    Args:
        by: Grouping columns. Each group is planned independently.
        weight: A positive integer per row, such as its size in bytes, to balance instead of row counts.
        shared_target: Use the whole table's target for every group instead of per-group targets.
        bounded: Set the first ``lo`` and last ``hi`` instead of leaving them null (unbounded).

    Returns:
        One row per partition: ``by``, ``partition_id``, the half-open ``lo`` and ``hi``, the
        observed ``min_key`` and ``max_key``, ``n_rows``, ``weight``, ``target`` and ``oversized``.

    Raises:
        TypeError: if the key is not a string.
        NullKeyError: if any row has a null key.
    """
    leaves = compute_key_leaves(
        df, key, budget, by=by, weight=weight, shared_target=shared_target
    )
    return pack_leaves_into_ranges(leaves, by, bounded=bounded)


def pack_leaves_into_ranges(
    leaves: DataFrame, by: Sequence[str] = (), *, bounded: bool = False
) -> DataFrame:
    """Pack the output of ``compute_key_leaves`` into the range table returned by ``plan_ranges``."""
    partitions = pack_leaves(leaves, by)
    lo = col("min_key")
    if BLOCK in leaves.columns:
        previous_id = expr("partition_id - 1 AS partition_id")
        next_keys = partitions.select(*by, previous_id, lo.alias("next_key"))
        partitions = null_safe_join(
            partitions, next_keys, [*by, "partition_id"], "left"
        )
        hi = col("next_key")
    else:
        hi = lead("min_key").over(plan_window(by).orderBy("partition_id"))
    if bounded:
        hi = coalesce(hi, key_upper_bound(col("max_key")))
    else:
        lo = when(col("partition_id") > 0, lo)
    stats_columns = ("min_key", "max_key", "n_rows", "weight", "target", "oversized")
    return partitions.select(
        *by, "partition_id", lo.alias("lo"), hi.alias("hi"), *stats_columns
    )


def balanced_plan(
    df: DataFrame,
    key: Key,
    budget: Budget = Budget(),
    *,
    weight: Column | None = None,
    total: int | None = None,
) -> RangePlan:
    """Plan ranges like ``plan_ranges``, returning a ``RangePlan`` that can label rows and be saved.

    Args:
        total: The row count, or the total ``weight``, if known. Passing it avoids a scan.
    """
    leaves = compute_key_leaves(df, key, budget, weight=weight, total=total)
    return RangePlan.from_table(pack_leaves(leaves))


def compute_key_leaves(
    df: DataFrame,
    key: Key,
    budget: Budget,
    *,
    by: Sequence[str] = (),
    weight: Column | None = None,
    shared_target: bool = False,
    total: int | None = None,
) -> DataFrame:
    """Compute the leaves for ``pack_leaves``. Large plans also include a ``BLOCK`` column."""
    return _leaves(
        compute_key_weights(
            df,
            key,
            budget,
            by=by,
            weight=weight,
            shared_target=shared_target,
            total=total,
        )
    )


def leaves_from_counts(counts: DataFrame, budget: Budget) -> DataFrame:
    """Compute leaves like ``compute_key_leaves``, from pre-aggregated ``key`` and ``n_rows``."""
    leaves = compute_key_leaves(counts, "key", budget, weight=col("n_rows"))
    return leaves.withColumn("n_rows", col("weight"))


def spans_to_endpoint_counts(spans: DataFrame) -> DataFrame:
    """Convert spans (``min_key``, ``max_key``, ``n_rows``) to key counts for their two endpoints.

    If each span lies within one leaf, these counts produce the same leaves as the original keys.
    """
    return spans.selectExpr("stack(2, min_key, n_rows, max_key, 0L) AS (key, n_rows)")


def _leaves(keys: WeightedKeys) -> DataFrame:
    by = keys.by
    if keys.most_tasks <= TASKS_IN_ONE_PIECE:
        return merge_into_leaves(compute_key_buckets(keys), by)

    def build_sort_key(key: str) -> Column:
        return (
            compound_key(to_json(struct(*by), LOSSLESS_JSON_OPTIONS), key)
            if by
            else col(key)
        )

    # A group's first leaf needs no split point, so groups that fit in one block add no boundaries.
    boundaries = materialize(
        _leaves(keys.coarser(TASKS_PER_BLOCK)).where("seam IS NOT NULL")
    )
    cell_index = build_cell_index(boundaries.select(build_sort_key("min_key")))
    block_keys = replace(
        keys,
        table=cell_index.locate(keys.table, build_sort_key("key"), BLOCK),
        by=(*by, BLOCK),
    )
    leaves = merge_into_leaves(compute_key_buckets(block_keys), block_keys.by)
    boundary_prefixes = boundaries.select(
        *by, "min_key", struct("seam", "seam_weight").alias("outer")
    )
    return (
        null_safe_join(leaves, boundary_prefixes, [*by, "min_key"], "left")
        .withColumns(
            {name: coalesce(f"outer.{name}", name) for name in ("seam", "seam_weight")}
        )
        .drop("outer")
    )


def plan_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over the summary rows of one plan, partitioned by group and target."""
    return Window.partitionBy(*by, "target")


def merge_into_leaves(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge adjacent buckets unless the weight of their common prefix exceeds the target.

    Each leaf also gets ``seam``, its longest common prefix with the previous leaf, and
    ``seam_weight``, the total weight of the keys with that prefix.
    """
    key_window = plan_window(by).orderBy("min_key")
    lagged_df = buckets.withColumn("previous", lag("max_key").over(key_window))
    boundaries = lagged_df.withColumn(
        "seam", longest_common_prefix("previous", "min_key")
    )
    leaf_id = count_if(expr("seam_weight > target")).over(key_window)
    return (
        _with_boundary_prefix_weights(boundaries, by)
        .withColumn("leaf_no", leaf_id)
        .groupBy(*by, "target", "leaf_no")
        .agg(
            *_key_range_aggregates(),
            expr("min_by(seam, min_key) AS seam"),
            expr("min_by(seam_weight, min_key) AS seam_weight"),
        )
        .drop("leaf_no")
    )


def pack_leaves(leaves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pack leaves into partitions, each with its key bounds, size and ``oversized`` flag."""
    has_blocks = BLOCK in leaves.columns
    items = leaves.drop("seam", "seam_weight")
    packed = (pack_blocks if has_blocks else pack_small_groups)(items, "min_key", by)
    partitions = packed.select(
        *by,
        "target",
        "partition_id",
        expr("items[0].min_key AS min_key"),
        expr("element_at(items, -1).max_key AS max_key"),
        sum_of_items("item.n_rows").alias("n_rows"),
        sum_of_items("item.weight").alias("weight"),
    )
    if has_blocks:
        partitions = materialize(
            partitions.groupBy(*by, "target", "partition_id").agg(
                *_key_range_aggregates()
            )
        )
    return partitions.selectExpr("*", "weight > target AS oversized")


def _key_range_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge adjacent key ranges into one."""
    bounds = ["min(min_key) AS min_key", "max(max_key) AS max_key"]
    return [
        expr(sql) for sql in (*bounds, "sum(n_rows) AS n_rows", "sum(weight) AS weight")
    ]


def _with_boundary_prefix_weights(
    boundaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``seam_weight``: the cumulative weight at the end of the prefix's range minus at its start."""
    # Byte 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key with that prefix.
    events = boundaries.selectExpr(
        "*",
        """stack(3,
            binary(seam), -1, 0L,
            binary(min_key), 0, weight,
            binary(seam) || X'FF', 1, 0L
        ) AS (place, sign, step)""",
    )
    cumulative_weight = F.sum("step").over(plan_window(by).orderBy("place", "sign"))
    return (
        events.withColumn("running", cumulative_weight)
        .groupBy(*by, "target", "min_key", "max_key", "n_rows", "weight", "seam")
        .agg(expr("sum(sign * running) AS seam_weight"))
    )
