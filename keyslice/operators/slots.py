"""Size, infer and validate numeric slots for keys that store integers as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from keyslice.functions.keys import (
    PLAIN_INTEGER_PATTERN,
    Key,
    parse_plain_integer,
    resolve_string_key,
)
from keyslice.operators.ordered import with_running_aggregates
from keyslice.operators.packing import pack_groups
from keyslice.operators.skew import key_counts
from keyslice.plans import Budget, Slots
from keyslice.workspace import materialize


def fill_empty_slots(totals: DataFrame, slots: Slots) -> DataFrame:
    """Join totals to all slots by ``partition_id``, adding ``key_value`` and zero-filling gaps."""
    return (
        slots.table(totals.sparkSession).join(totals, "partition_id", "left").fillna(0)
    )


def number_slots(df: DataFrame, key: Key, slots: Slots) -> DataFrame:
    """Return ``partition_id``, ``key_value`` and ``n_rows`` for each slot, including empty ones."""
    counts = (
        slots.select(df, key).groupBy("partition_id").agg(count("*").alias("n_rows"))
    )
    return fill_empty_slots(counts, slots)


def pack_number_slots(
    df: DataFrame, key: Key, slots: Slots, budget: Budget = Budget()
) -> DataFrame:
    """Merge adjacent slots up to the target size to avoid many small read tasks.

    Returns:
        ``partition_id``, its ``lowest`` and ``highest`` number, ``n_rows`` and ``oversized``.
    """
    slot_sizes = number_slots(df, key, slots).selectExpr(
        "int(key_value) AS number", "n_rows AS weight"
    )
    return pack_groups(materialize(slot_sizes), "number", budget).selectExpr(
        "partition_id",
        "first.number AS lowest",
        "last.number AS highest",
        "weight AS n_rows",
        "oversized",
    )


def slot_coverage(df: DataFrame, key: Key, slots: Slots) -> DataFrame:
    """Return the ``n_rows`` and ``n_keys`` that a slot scan reads or skips, grouped by ``reason``.

    The reasons are ``read``, ``outside`` (out of range), ``misspelt`` (a non-canonical integer),
    ``null`` and ``other``.
    """
    counts = df.groupBy(resolve_string_key(df, key).alias("key")).count()
    key_col = col("key")
    reason = (
        when(key_col.isNull(), "null")
        .when(slots.covers(key_col), "read")
        .when(key_col.rlike(PLAIN_INTEGER_PATTERN), "outside")
        .when(key_col.rlike(r"\A *[+-]?[0-9]+ *\z"), "misspelt")
        .otherwise("other")
    )
    return counts.groupBy(reason.alias("reason")).agg(
        F.sum("count").alias("n_rows"), count("key").alias("n_keys")
    )


def infer_slot_intervals(df: DataFrame, key: Key) -> DataFrame:
    """Find runs of consecutive integer keys, separating outliers from the bulk of the data.

    Returns:
        One row per run: ``lowest``, ``highest``, ``n_rows`` and ``largest_slot``.
    """
    counts = key_counts(df, key).select(
        parse_plain_integer(col("key_value")).alias("number"), "n_rows"
    )
    ranked_df = with_running_aggregates(
        materialize(counts.dropna()), ["number"], sums={"place": lit(1)}
    )
    return (
        ranked_df.groupBy(expr("number - place AS run"))
        .agg(
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.sum("n_rows").alias("n_rows"),
            F.max("n_rows").alias("largest_slot"),
        )
        .drop("run")
    )


def forecast_slot_growth(
    df: DataFrame,
    key: Key,
    slots: Slots,
    period: Column,
    *,
    periods: int,
    ahead: int,
    budget: Budget = Budget(),
) -> DataFrame:
    """Forecast each slot's size using a linear least squares fit of its row count per period.

    Args:
        period: Each row's period, from 1 to ``periods``. Rows outside that range are excluded.
        ahead: The number of future periods to forecast. Negative growth per period is clamped to 0.

    Returns:
        One row per non-empty slot: ``partition_id``, ``n_rows``, ``projected_rows``, and
        ``task_load``, the projected rows as a multiple of the average per task.
    """
    if periods < 2:
        raise ValueError("a line needs at least two periods")
    mean_period = (periods + 1) / 2
    sum_of_squares = periods * (periods**2 - 1) / 12
    # Empty periods contribute nothing to either sum, so one aggregation per slot fits the trend.
    trends = (
        slots.select(df.where(period.between(1, periods)), key)
        .groupBy("partition_id")
        .agg(
            count("*").alias("n_rows"),
            (F.sum(period - mean_period) / sum_of_squares).alias("slope"),
        )
    )
    period_forecasts = (
        greatest(
            col("n_rows") / periods + col("slope") * (future_period - mean_period),
            lit(0.0),
        )
        for future_period in range(periods + 1, periods + ahead + 1)
    )
    projected_rows = sum(period_forecasts, col("n_rows").cast("double")).alias(
        "projected_rows"
    )
    forecast_df = trends.select("partition_id", "n_rows", projected_rows)
    rows_per_task = forecast_df.agg(F.sum("projected_rows") / budget.tasks).scalar()
    return forecast_df.withColumn("task_load", col("projected_rows") / rows_per_task)
