"""Reconcile a replica with its source. Source keys must be unique; replica keys may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from keyslice.functions.keys import resolve_string_key
from keyslice.operators.ordered import with_running_aggregates
from keyslice.plans import RangePlan
from keyslice.workspace import materialize


def reconcile(
    source: DataFrame,
    replica: DataFrame,
    key: str,
    columns: Sequence[str],
    plan: RangePlan,
) -> DataFrame:
    """Count the differences in each partition of a plan, comparing values rather than hashes.

    Returns:
        ``partition_id``; the row counts ``n_source`` and ``n_replica``; the key counts
        ``n_missing``, ``n_extra``, ``n_repeated`` and ``n_changed`` (keys whose ``columns``
        differ); and ``is_equal``.
    """

    def select_key_and_row(df: DataFrame) -> DataFrame:
        return df.select(
            resolve_string_key(df, key).alias("key"), struct(*columns).alias("row")
        )

    # All replica rows for a key match the source row if both their minimum and maximum do.
    replica_by_key = select_key_and_row(replica).groupBy("key")
    replica_by_key = replica_by_key.agg(
        expr("count(*) n"), expr("min(row) low"), expr("max(row) high")
    )
    diff_counts = (
        plan.label(
            select_key_and_row(source).join(replica_by_key, "key", "full"), "key"
        )
        .groupBy("partition_id")
        .agg(
            expr("count(row) AS n_source"),
            expr("sum(n) AS n_replica"),
            expr("count_if(n IS NULL) AS n_missing"),
            expr("count_if(row IS NULL) AS n_extra"),
            expr("count_if(n > 1) AS n_repeated"),
            expr("count_if(low != row OR high != row) AS n_changed"),
        )
    )
    return (
        plan.table(source.sparkSession)
        .select("partition_id")
        .join(diff_counts, "partition_id", "left")
        .fillna(0)
        .withColumn(
            "is_equal", expr("n_missing + n_extra + n_repeated + n_changed = 0")
        )
    )


def missing_key_runs(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return runs of consecutive source keys missing from the replica, as ranges to backfill.

    Returns:
        One row per run: its first key ``lo``, its last key ``max_key``, the next source key
        ``hi`` (null if there is none) and ``n_rows``.
    """
    source_keys, replica_keys = (
        df.select(resolve_string_key(df, key).alias("key")) for df in (source, replica)
    )
    flagged_keys = source_keys.join(
        replica_keys.distinct().withColumn("kept", lit(1)), "key", "left"
    )
    # The count of preceding replicated keys groups each run with the replicated key that ends it.
    keys_with_runs = with_running_aggregates(
        materialize(flagged_keys.fillna({"kept": 0})),
        ["key"],
        sums={"run": col("kept")},
        maxima={"previous": struct("key", "kept")},
    )
    return (
        keys_with_runs.where("kept = 0 OR previous.kept = 0")
        .groupBy("run")
        .agg(
            expr("min(key) AS lo"),
            expr("max(key) FILTER (WHERE kept = 0) AS max_key"),
            expr("max(key) FILTER (WHERE kept = 1) AS hi"),
            expr("count_if(kept = 0) AS n_rows"),
        )
        .drop("run")
    )
