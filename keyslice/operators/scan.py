"""Physically repartition rows according to a plan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from keyslice.functions.keys import Key
from keyslice.operators.balance import balanced_plan
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.operators.report import PlanReport
from keyslice.plans import Budget, Plan, RangePlan, Slots

# The maximum number of shuffle partitions that Spark can address.
MAX_PARTITIONS = 2**24


class LayoutError(ValueError):
    """Raised when a plan exceeds Spark's partition limit."""


def validate_layout(plan: Plan) -> None:
    """Raise ``LayoutError`` if the plan needs more than ``MAX_PARTITIONS`` partitions."""
    if plan.count > MAX_PARTITIONS:
        raise LayoutError(
            f"{plan.count} slices exceed Spark's {MAX_PARTITIONS} partitions"
        )


def repartition_by_plan(labelled_df: DataFrame, plan: Plan) -> DataFrame:
    """Shuffle each row to the physical partition given by its ``partition_id``."""
    validate_layout(plan)
    return (
        labelled_df.repartitionById(plan.count, "partition_id")
        if plan.count
        else labelled_df.limit(0)
    )


def scan_string_ranges(
    df: DataFrame,
    key: Key = "_id",
    budget: Budget = Budget(),
    match: MatchCondition = None,
    *,
    report: Callable[[PlanReport], None] | None = PlanReport.log,
) -> DataFrame:
    """Repartition matching rows into balanced, disjoint key ranges and add ``partition_id``.

    Args:
        report: A callback that receives the ``PlanReport``. The default logs the leaves and audit,
            which costs an extra scan of the key column. Pass None to skip reporting.

    Raises:
        TypeError: if the key is not a string.
        NullKeyError: if any matching row has a null key.
    """
    filtered_df = filter_match(df, match)
    if report:
        plan_report = PlanReport(df, key, budget, match)
        report(plan_report)
        plan = plan_report.plan
    else:
        plan = balanced_plan(filtered_df, key, budget)
    return repartition_by_plan(plan.label(filtered_df, key), plan)


def scan_string_numbers(
    df: DataFrame, key: Key, slots: Slots, match: MatchCondition = None
) -> DataFrame:
    """Return matching rows covered by ``slots``, one partition per slot, including empty slots."""
    return repartition_by_plan(slots.select(filter_match(df, match), key), slots)


def copartitioned_join(
    left: DataFrame, right: DataFrame, key: str, plan: RangePlan
) -> DataFrame:
    """Co-partition two DataFrames by ``plan`` and inner join them on ``key``.

    The join itself needs no additional shuffle. A key cannot span partitions, so pre-aggregate
    any side that has hot keys.
    """

    def repartition_side(df: DataFrame) -> DataFrame:
        return repartition_by_plan(plan.label(df.dropna(subset=key), key), plan)

    return repartition_side(left).join(
        repartition_side(right).hint("merge"), ["partition_id", key]
    )
