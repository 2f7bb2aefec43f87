"""Detect key skew and split hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.operators.balance import compute_key_leaves
from keyslice.operators.joins import Lookup
from keyslice.operators.ordered import BLOCK, with_running_aggregates
from keyslice.plans import Budget
from keyslice.workspace import materialize


def key_counts(df: DataFrame, key: Key) -> DataFrame:
    """Return ``key_value`` and ``n_rows`` for every non-null key."""
    keys = df.select(resolve_string_key(df, key).alias("key_value")).dropna()
    return keys.groupBy("key_value").agg(count("*").alias("n_rows"))


def hot_keys(df: DataFrame, key: Key, budget: Budget = Budget()) -> DataFrame:
    """Return keys whose row count exceeds the target size, which range partitioning cannot balance.

    The columns are ``key_value`` and ``n_rows``. Null keys are included when computing the target.
    """
    return key_counts(df, key).where(col("n_rows") > budget.target(df.count()))


def split_hot_keys(
    df: DataFrame, key: Key, row_id: Key, budget: Budget = Budget()
) -> DataFrame:
    """Split each hot key by a unique ``row_id`` into the fewest even subranges that fit the target.

    Returns:
        One row per subrange: ``key_value``, ``piece``, ``min_id``, ``max_id`` and ``n_rows``.
    """
    target = budget.target(df.count())
    hot_key_lookup = Lookup(
        key_counts(df, key).where(col("n_rows") > target), ["key_value"]
    )
    keyed_df = df.select(
        resolve_string_key(df, key).alias("key_value"),
        resolve_string_key(df, row_id).alias("id"),
    )
    ranked_df = with_running_aggregates(
        hot_key_lookup.attach(keyed_df), ["id"], ["key_value"], sums={"place": lit(1)}
    )
    subrange_id = expr(
        f"int(place * ((n_rows + {target - 1}) div {target}) div n_rows) AS piece"
    )
    return ranked_df.groupBy("key_value", subrange_id).agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count("*").alias("n_rows"),
    )


def equal_depth_cuts(df: DataFrame, key: Key, n_buckets: int) -> DataFrame:
    """Compute the exact quantile boundaries that split the sorted rows into equal-depth buckets.

    Returns:
        One row per boundary: a one-based ``cut_no``, ``cut_key``, and the counts ``rows_below``
        and ``rows_equal``, which show how far duplicate keys shift it from the ideal rank.
    """
    return cuts_from_counts(key_counts(df, key), n_buckets)


def cuts_from_counts(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Compute ``equal_depth_cuts`` from the output of ``key_counts``."""
    counts = materialize(counts)
    total_rows = counts.agg(F.sum("n_rows")).first()[0] or 1
    ranked_df = with_running_aggregates(
        counts, ["key_value"], sums={"rows_below": col("n_rows")}
    )
    return (
        ranked_df.withColumns(
            cuts_in_rank_range(
                "rows_below", "rows_below + n_rows", n_buckets, total_rows
            )
        )
        .where("first_cut <= last_cut")
        .selectExpr(
            "explode(sequence(first_cut, last_cut)) AS cut_no",
            "key_value AS cut_key",
            "rows_below",
            "n_rows AS rows_equal",
        )
    )


def cuts_in_rank_range(
    start_rank: str, end_rank: str, n_buckets: int, total_rows: int
) -> dict[str, Column]:
    """Return expressions for the ``first_cut`` and ``last_cut`` in ``(start_rank, end_rank]``."""
    return {
        "first_cut": expr(f"int(({start_rank}) * {n_buckets} div {total_rows}) + 1"),
        "last_cut": expr(
            f"least(int(({end_rank}) * {n_buckets} div {total_rows}), {n_buckets - 1})"
        ),
    }


def heavy_prefixes(df: DataFrame, key: Key, budget: Budget = Budget()) -> DataFrame:
    """Return the tree of branching key prefixes whose row counts exceed the target size.

    Returns:
        One row per ``prefix``: its ``n_rows``, its ``depth`` in the tree, and ``own_rows``, the
        number of its rows not covered by a longer prefix in the tree.
    """
    leaves = compute_key_leaves(df, key, budget)
    # Leaves computed without splitting into blocks are few enough to fit in a single window.
    n_leaves = (leaves := materialize(leaves)).count() if BLOCK in leaves.columns else 0
    leaf = struct("min_key", "n_rows", "seam")
    # Split points are hot keys and the common prefixes of adjacent leaves (the seam column).
    # Each leaf is assigned to its longest adjacent split point.
    split_points = (
        with_running_aggregates(
            leaves, ["min_key"], ["target"], maxima={"prior": leaf}, at_most=n_leaves
        )
        .selectExpr(
            "target",
            """stack(3,
                seam, seam_weight, 0L,
                if(prior.n_rows > target, prior.min_key, greatest(prior.seam, seam)),
                    prior.n_rows, prior.n_rows,
                if(is_last, if(n_rows > target, min_key, seam), NULL), n_rows, n_rows
            ) AS (prefix, n_rows, own_rows)""",
        )
        .dropna(subset="prefix")
        .groupBy("target", "prefix")
        .agg(F.max("n_rows").alias("n_rows"), F.sum("own_rows").alias("own_rows"))
    )
    # Each interval starts at the prefix and ends at prefix + 0xFF, which sorts after all its keys.
    events = split_points.selectExpr(
        "*", "stack(2, binary(prefix), 1, binary(prefix) || X'FF', -1) AS (place, step)"
    )
    depth_sum = {"depth": col("step")}
    depth_df = with_running_aggregates(
        events, ["place"], ["target"], sums=depth_sum, at_most=4 * n_leaves
    )
    return depth_df.where("step = 1").selectExpr(
        "prefix", "n_rows", "int(depth) depth", "own_rows"
    )
