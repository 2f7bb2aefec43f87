"""Running aggregates over groups that may be far too large for a single task.

A window function processes each group in one task. Here, large groups are first split into
contiguous blocks. Each block is scanned independently, then offset by the aggregates of the
preceding blocks.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    struct,
)

from keyslice.functions.search import with_rank_in_cuts
from keyslice.operators.joins import null_safe_join

BLOCK = "__block"

# Maximum number of rows from one group that a single task should sort.
ROWS_PER_TASK = 2_000_000
# Tables known to have at most this many rows are not worth splitting into blocks.
FEW_ROWS = 100_000

_MAX_TASKS = 25_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_QUANTILE = 8


def sample_quantiles(df: DataFrame, value: Column, parts: int, total: int) -> list[Any]:
    """Return ``parts - 1`` ascending quantiles that split the ``total`` rows about evenly.

    They are estimated from a sample of a few rows per part. Structs are returned as dictionaries.
    """
    fraction = min(1.0, parts * _SAMPLES_PER_QUANTILE / max(total, 1))
    sample_df = (
        df.select(value.alias("value"))
        .sample(fraction, seed=0)
        .agg(expr("sort_array(collect_list(value)) AS drawn"))
    )
    quantiles_sql = f"transform(sequence(1L, {parts}), n -> get(drawn, int(n * size(drawn) div {parts})))"
    return json.loads(
        sample_df.selectExpr(f"to_json(array_compact({quantiles_sql}))").first()[0]
    )


def split_large_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    rows_per_task: int,
    *,
    min_tasks: int = 1,
    total: int | None = None,
) -> DataFrame | None:
    """Add a ``BLOCK`` number that increases with ``order``, or return None if no group is large.

    A group is large if it has more than about ``rows_per_task`` rows, or more than
    ``total / min_tasks`` rows. ``total`` defaults to ``df.count()``. Only large groups span
    multiple blocks.
    """
    total = df.count() if total is None else total
    num_tasks = min(max(min_tasks, math.ceil(total / rows_per_task)), _MAX_TASKS)
    if num_tasks == 1:
        return None
    sort_key = struct(*by, *order)
    quantiles = sample_quantiles(df, sort_key, num_tasks * _BLOCKS_PER_TASK, total)
    group_keys = [
        json.dumps([quantile.get(name) for name in by]) for quantile in quantiles
    ]
    quantile_counts = Counter(group_keys)
    cuts = [
        cut
        for cut, group_key in zip(quantiles, group_keys)
        if quantile_counts[group_key] >= _BLOCKS_PER_TASK
    ]
    return with_rank_in_cuts(df, BLOCK, sort_key, cuts) if cuts else None


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, and an ``is_last`` flag.

    ``df`` is read up to four times but shuffled once, so materialize it if it is expensive.

    Args:
        order: The columns to sort by within each group.
        sums: Output column names and the expressions to sum. They are 0 in a group's first row.
        maxima: Output column names and the expressions to take the max of. Null in the first row.
        at_most: A tight upper bound on the row count. Skips the count, and block splitting too if
            it is small.
    """
    sums, maxima = sums or {}, maxima or {}
    blocks = None
    if at_most is None or at_most > FEW_ROWS:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        blocks = split_large_groups(
            df, by, order, ROWS_PER_TASK, min_tasks=parallelism, total=at_most
        )
    if blocks is None:
        return df.withColumns(
            _preceding_row_aggregates(
                Window.partitionBy(*by).orderBy(*order), sums, maxima
            )
        )

    block_window = Window.partitionBy(*by, BLOCK).orderBy(*order)
    local_aggregates = blocks.withColumns(
        _preceding_row_aggregates(block_window, sums, maxima)
    )
    block_offsets = broadcast(_compute_block_offsets(blocks, by, sums, maxima))
    offset = col("__carry")
    return (
        null_safe_join(local_aggregates, block_offsets, [*by, BLOCK], "left")
        .withColumns(
            {name: col(name) + coalesce(offset[name], lit(0)) for name in sums}
            | {name: greatest(name, offset[name]) for name in maxima}
            | {"is_last": col("is_last") & coalesce(offset["is_last"], lit(True))}
        )
        .drop(BLOCK, "__carry")
    )


def _preceding_row_aggregates(
    window: WindowSpec, sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        {
            name: coalesce(F.sum(value).over(preceding_rows), lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(preceding_rows) for name, value in maxima.items()}
        | {"is_last": lead(lit(False), default=True).over(window)}
    )


def _compute_block_offsets(
    blocks: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the blocks preceding each block of a split group (at most two rows per cut)."""
    block_totals = blocks.groupBy(*by, BLOCK).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    group_window = Window.partitionBy(*by).orderBy(BLOCK)
    offset_cols = _preceding_row_aggregates(
        group_window,
        {name: col(name) for name in sums},
        {name: col(name) for name in maxima},
    )
    return (
        block_totals.withColumns(
            offset_cols | {"__place": row_number().over(group_window)}
        )
        .where("__place > 1 OR NOT is_last")
        .select(*by, BLOCK, struct(*offset_cols).alias("__carry"))
    )
