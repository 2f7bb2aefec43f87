"""Evaluate plans against current data, against each other, and across budgets and strategies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.functions.literals import nested_literal, create_literal_df
from keyslice.operators.balance import (
    compute_key_leaves,
    leaves_from_counts,
    merge_into_leaves,
    pack_leaves,
    plan_ranges,
    spans_to_endpoint_counts,
)
from keyslice.operators.ordered import BLOCK
from keyslice.operators.slots import number_slots
from keyslice.plans import Budget, FixedTarget, RangePlan, Slots
from keyslice.workspace import materialize


def audit_ranges(df: DataFrame, key: Key, plan: RangePlan) -> DataFrame:
    """Reconcile a plan's row counts with the data. Mismatches are reported, not raised.

    Returns:
        One row per partition: ``partition_id``, ``lo``, ``hi``, the ``expected`` and ``actual``
        row counts, ``is_equal`` and ``total_actual``.
    """
    labelled_df = plan.label(df, key).where("partition_id IS NOT NULL")
    return audit_counts(
        labelled_df.groupBy("partition_id").agg(count("*").alias("actual")), plan
    )


def audit_counts(counts: DataFrame, plan: RangePlan) -> DataFrame:
    """Build the ``audit_ranges`` report from the ``actual`` row count of each ``partition_id``."""
    total = counts.agg(expr("coalesce(sum(actual), 0)")).scalar()
    return (
        plan.table(counts.sparkSession)
        .withColumnRenamed("n_rows", "expected")
        .join(counts, "partition_id", "left")
        .fillna({"actual": 0})
        .withColumns({"is_equal": expr("expected = actual"), "total_actual": total})
    )


def replan_movement(
    df: DataFrame, key: Key, old_plan: RangePlan, new_plan: RangePlan
) -> DataFrame:
    """Count the rows that move from each old partition to each new partition.

    Returns:
        ``old_id``, ``new_id``, ``n_rows``, and the ``min_key`` and ``max_key`` of those rows.
    """
    keys = df.select(resolve_string_key(df, key).alias("key")).dropna()
    keys = old_plan.label(keys, "key").withColumnRenamed("partition_id", "old_id")
    keys = new_plan.label(keys, "key").withColumnRenamed("partition_id", "new_id")
    return keys.groupBy("old_id", "new_id").agg(
        count("*").alias("n_rows"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )


def budget_sweep(df: DataFrame, key: Key, budgets: Sequence[Budget]) -> DataFrame:
    """Plan ranges under several budgets to show where adding tasks stops helping.

    The data is read only for the largest budget; its leaves are merged for the smaller budgets.

    Returns:
        One row per budget: ``rows_per_second``, ``tasks``, ``target``, ``n_partitions``,
        ``n_oversized``, and the row counts of the ``smallest`` and ``largest`` partitions.
    """
    finest_leaves = materialize(
        compute_key_leaves(df, key, max(budgets, key=lambda budget: budget.tasks))
    )
    total = finest_leaves.agg(F.sum("weight")).first()[0] or 0
    settings = [
        {
            "rows_per_second": b.rows_per_second,
            "tasks": b.tasks,
            "target": b.target(total),
        }
        for b in budgets
    ]
    leaf_dfs = _coarsen_leaves(
        finest_leaves, sorted({setting["target"] for setting in settings})
    )
    partition_stats = (
        reduce(DataFrame.unionByName, map(pack_leaves, leaf_dfs))
        .groupBy("target")
        .agg(
            expr("int(count(*)) AS n_partitions"),
            expr("int(count_if(oversized)) AS n_oversized"),
            expr("min(n_rows) AS smallest"),
            expr("max(n_rows) AS largest"),
        )
    )
    settings_df = create_literal_df(
        df.sparkSession, settings, "rows_per_second int, tasks int, target long"
    )
    results = settings_df.join(partition_stats, "target", "left").fillna(0)
    return results.select("rows_per_second", "tasks", *partition_stats.columns)


def compare_strategies(
    df: DataFrame, key: Key, slots: Slots, budget: Budget = Budget()
) -> DataFrame:
    """Compare the balanced ``ranges`` and slot-based ``numbers`` strategies on the same key.

    Returns:
        One row per ``strategy``: ``n_partitions``, ``n_empty``, ``rows_read``, ``rows_skipped``,
        the ``largest`` partition size, and ``imbalance``, the ratio of that size to the mean.
    """
    total = df.count()

    def summarize(strategy: str, partitions: DataFrame) -> DataFrame:
        return partitions.selectExpr(
            f"'{strategy}' AS strategy",
            "int(count(*)) AS n_partitions",
            "int(count_if(n_rows = 0)) AS n_empty",
            "coalesce(sum(n_rows), 0) AS rows_read",
            f"{total} - coalesce(sum(n_rows), 0) AS rows_skipped",
            "coalesce(max(n_rows), 0) AS largest",
            "try_divide(max(n_rows) * count(*), sum(n_rows)) AS imbalance",
        )

    ranges = plan_ranges(df.where(resolve_string_key(df, key).isNotNull()), key, budget)
    return summarize("ranges", ranges).union(
        summarize("numbers", number_slots(df, key, slots))
    )


def _coarsen_leaves(leaves: DataFrame, targets: list[int]) -> Iterator[DataFrame]:
    """Yield leaf DataFrames covering all the ascending targets, given the leaves for the first."""
    while BLOCK in leaves.columns:
        yield leaves
        if not (targets := targets[1:]):
            return
        leaves = materialize(
            leaves_from_counts(
                spans_to_endpoint_counts(leaves), FixedTarget(size=targets[0])
            )
        )
    target_col = explode(nested_literal(targets, "array<bigint>")).alias("target")
    yield merge_into_leaves(
        leaves.select(target_col, "min_key", "max_key", "n_rows", "weight")
    )
