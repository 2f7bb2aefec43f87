"""Statistics for profiling a collection and its keys before partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    substring,
    when,
)

from keyslice.functions.keys import Key, in_range, resolve_string_key
from keyslice.functions.literals import create_literal_df
from keyslice.functions.text import (
    FIRST_SURROGATE,
    LAST_SURROGATE,
    key_upper_bound,
    from_code_point,
    longest_common_prefix,
)
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.plans import Budget
from keyslice.workspace import materialize


def count_matched(df: DataFrame, match: MatchCondition = None) -> DataFrame:
    """Return one row with ``n_rows``, the number of rows that match the condition."""
    return filter_match(df, match).agg(count("*").alias("n_rows"))


def size_partitions(
    df: DataFrame, budget: Budget = Budget(), match: MatchCondition = None
) -> DataFrame:
    """Return one row with the matching ``total_rows``, ``tasks`` and ``target`` partition size."""
    return count_matched(df, match).select(
        col("n_rows").alias("total_rows"),
        lit(budget.tasks).alias("tasks"),
        budget.target_column(col("n_rows")).alias("target"),
    )


def key_bounds(
    df: DataFrame,
    key: Key,
    *,
    by: Sequence[str] = (),
    within: tuple[str | None, str | None] | None = None,
) -> DataFrame:
    """Return each group's ``min_key`` and ``max_key``.

    With ``within=(lo, hi)``, the same scan also computes ``range_min`` and ``range_max``, the
    minimum and maximum keys in that half-open range.
    """
    key_col = resolve_string_key(df, key)
    bounds = [F.min(key_col).alias("min_key"), F.max(key_col).alias("max_key")]
    if within is not None:
        key_in_range = when(in_range(key_col, *within), key_col)
        bounds += [
            F.min(key_in_range).alias("range_min"),
            F.max(key_in_range).alias("range_max"),
        ]
    return df.groupBy(*by).agg(*bounds)


def common_prefix(df: DataFrame, key: Key, *, by: Sequence[str] = ()) -> DataFrame:
    """Return the longest common ``prefix`` of each group's keys and its length, ``lcp``.

    Only the minimum and maximum keys are compared, since all keys between them share their prefix.
    """
    prefix = longest_common_prefix("min_key", "max_key").alias("prefix")
    return (
        key_bounds(df, key, by=by)
        .select(*by, prefix)
        .withColumn("lcp", length("prefix"))
    )


def covering_range(df: DataFrame, key: Key, *, by: Sequence[str] = ()) -> DataFrame:
    """Return a half-open range ``[lo, hi)`` covering the keys of each group with non-null keys."""
    non_null_df = df.where(resolve_string_key(df, key).isNotNull())
    return key_bounds(non_null_df, key, by=by).select(
        *by, col("min_key").alias("lo"), key_upper_bound(col("max_key")).alias("hi")
    )


def prefix_histogram(df: DataFrame, key: Key, *, dense: bool = False) -> DataFrame:
    """Bucket keys by their first differing character and return ``prefix`` and ``n_rows``.

    ``dense`` adds empty buckets for unused characters between the first and last buckets.
    """
    keys = df.select(resolve_string_key(df, key).alias("key")).dropna()
    shared_prefix = common_prefix(keys, "key").first().prefix or ""
    bucket = substring("key", 1, len(shared_prefix) + 1).alias("prefix")
    counts = keys.groupBy(bucket).agg(count("*").alias("n_rows"))
    return fill_missing_prefixes(counts, shared_prefix) if dense else counts


def fill_missing_prefixes(counts: DataFrame, shared_prefix: str) -> DataFrame:
    """Zero-fill a histogram whose buckets extend ``shared_prefix`` by at most one character."""
    counts = materialize(counts)
    code_point = F.ascii(substring("prefix", -1, 1))
    zero_counts = (
        counts.where(col("prefix") != shared_prefix)
        .agg(sequence(F.min(code_point), F.max(code_point)).alias("span"))
        .select(explode("span").alias("code_point"))
        .where(~col("code_point").between(FIRST_SURROGATE, LAST_SURROGATE))
        .select(concat(lit(shared_prefix), from_code_point(col("code_point"))), lit(0))
    )
    return (
        counts.union(zero_counts).groupBy("prefix").agg(F.sum("n_rows").alias("n_rows"))
    )


def rank_candidate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile several string columns in one scan and rank them as partition keys.

    A key's most frequent value sets a lower bound on the largest partition, so ``key_rank``
    increases with ``largest_group``, which treats all nulls as one value. The other columns are
    ``key_name``, ``n_null``, ``n_empty``, ``n_distinct`` and ``max_length``.
    """
    key_cols = [resolve_string_key(df, name).alias(name) for name in keys]
    counts = (
        df.unpivot([], key_cols, "key_name", "value")
        .groupBy("key_name", "value")
        .count()
    )
    # Add a zero count per candidate so that it appears in the result even if the input is empty.
    zero_counts = create_literal_df(
        df.sparkSession,
        ({"key_name": name, "count": 0} for name in keys),
        "key_name string, value string, count bigint",
    )
    profiles = (
        counts.unionByName(zero_counts)
        .groupBy("key_name")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            expr("sum(if(value = '', count, 0)) AS n_empty"),
            expr("count(value) AS n_distinct"),
            expr("coalesce(max(length(value)), 0) AS max_length"),
            expr("max(count) AS largest_group"),
        )
    )
    ranking_sql = (
        "sort_array(collect_list(struct(largest_group, struct(*) AS profile)))"
    )
    return (
        profiles.selectExpr(f"{ranking_sql}.profile AS ranking")
        .selectExpr("posexplode(ranking) AS (place, profile)")
        .selectExpr("profile.*", "place + 1 AS key_rank")
    )
