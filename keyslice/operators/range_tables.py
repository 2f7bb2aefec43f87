"""Validate, repair and merge the ranges of multiple collections without scanning their rows.

The input has one row per range: the ``by`` columns, the bounds ``lo`` and ``hi``, and ``n_rows``.
``lo`` must be unique within each group. Group sizes may be arbitrarily skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from keyslice.functions.text import key_upper_bound
from keyslice.operators.ordered import with_running_aggregates
from keyslice.operators.packing import pack_groups
from keyslice.plans import Budget


def close_gaps(ranges: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Start each range at the previous range's upper bound, and extend the last upper bound.

    Returns:
        ``by``, the original lower bound ``old_lo``, and the new ``lo`` and ``hi``.
    """
    lagged_df = with_running_aggregates(
        ranges, ["lo"], by, maxima={"previous": struct("lo", "hi")}
    )
    return lagged_df.select(
        *by,
        col("lo").alias("old_lo"),
        coalesce("previous.hi", "lo").alias("lo"),
        when(col("is_last"), key_upper_bound(col("hi")))
        .otherwise(col("hi"))
        .alias("hi"),
    )


def pack_ranges(
    ranges: DataFrame, budget: Budget = Budget(), *, by: Sequence[str] = ()
) -> DataFrame:
    """Merge adjacent ranges while their combined row count fits the group's target size.

    Returns:
        ``by``, ``partition_id``, ``lo``, ``hi``, ``n_ranges``, ``n_rows`` and ``oversized``.
    """
    weighted_ranges = ranges.select(
        *by, "lo", "hi", col("n_rows").cast("long").alias("weight")
    )
    return pack_groups(weighted_ranges, "lo", budget, by).select(
        *by,
        "partition_id",
        "first.lo",
        "last.hi",
        col("n_items").alias("n_ranges"),
        col("weight").alias("n_rows"),
        "oversized",
    )


def check_range_sets(ranges: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Return invalid ranges with a ``fault`` of ``empty``, ``inverted``, ``gap`` or ``overlap``.

    Gaps and overlaps are detected by comparing ``lo`` with ``reach``, the maximum ``hi`` of the
    preceding ranges that are neither empty nor inverted.
    """
    has_valid_bounds = col("lo") < col("hi")
    running_max_df = with_running_aggregates(
        ranges, ["lo"], by, maxima={"reach": when(has_valid_bounds, col("hi"))}
    )
    fault_sql = """CASE
        WHEN hi = lo THEN 'empty'
        WHEN hi < lo THEN 'inverted'
        WHEN lo > reach THEN 'gap'
        WHEN lo < reach THEN 'overlap'
    END AS fault"""
    max_previous_hi = when(has_valid_bounds, col("reach")).alias("reach")
    return running_max_df.select(
        *by, "lo", "hi", expr(fault_sql), max_previous_hi
    ).dropna(subset="fault")
