"""Reducing a key column to an exact summary that is fine enough to plan ranges from.

A prefix is *heavy* if the rows that start with it weigh more than the target. Descending one
character per scan would take as many scans as the keys are deep. Instead:

1. a count gives the total, and with it the target;
2. one scan draws a sample, whose frequent prefixes are the candidates for being heavy;
3. one scan cuts every key one character past the longest candidate prefix that it shares, and
   aggregates these buckets on the map side.

The sample only decides how fine the buckets are. Their counts are exact, and they are checked: if
a heavy prefix was missed, the last two steps are repeated with a denser sample. The number of
buckets depends on the budget, the alphabet and the length of the keys, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.functions.search import with_binary_search, with_rank_in_array
from keyslice.functions.text import MAX_CODE_POINT, common_prefix_length_sql
from keyslice.operators.joins import Lookup
from keyslice.plans import Budget
from keyslice.workspace import materialize

# Keys drawn per target's worth of rows, and the run of drawn keys that makes a prefix a candidate.
# A heavy prefix is expected to be drawn three times as often; about one in ten million is missed.
SAMPLE_DENSITY = 48
CANDIDATE_RUN_LENGTH = 16
# Looking at every fourth drawn key is enough to notice each run.
_STRIDE = 4


class NullKeyError(ValueError):
    """Ranges were to be planned over rows without a key, which no range could hold."""


@dataclass(frozen=True)
class WeightedKeys:
    """The keys to plan, with what a count has told about their groups.

    Attributes:
        table: A row per input row: ``by``, ``key``, ``weight`` and the group's ``target``.
        least_target: The smallest of the targets.
        most_tasks: How many targets' worth the heaviest group has, at most.
    """

    table: DataFrame
    by: tuple[str, ...]
    least_target: int
    most_tasks: int

    def coarser(self, factor: int) -> WeightedKeys:
        """Return the same keys with every target multiplied."""
        table = self.table.withColumn("target", col("target") * factor)
        return WeightedKeys(
            table, self.by, self.least_target * factor, self.most_tasks // factor
        )


def compute_key_weights(
    df: DataFrame,
    key: Key,
    budget: Budget,
    *,
    by: Sequence[str] = (),
    weight: Column | None = None,
    shared_target: bool = False,
    total: int | None = None,
) -> WeightedKeys:
    """Count the groups, and give each its target.

    The arguments are those of ``plan_ranges``, and the ``total`` of ``balanced_plan``.
    """
    row_weight = lit(1) if weight is None else weight
    keys = df.select(
        *by,
        resolve_string_key(df, key).alias("key"),
        row_weight.cast("long").alias("weight"),
    )
    if shared_target or not by:
        if total is None:
            total = keys.agg(F.sum("weight")).first()[0] or 0
        target = budget.target(total)
        table = keys.selectExpr("*", f"{target}L AS target")
        return WeightedKeys(table, tuple(by), target, total // target)
    totals = keys.groupBy(*by).agg(F.sum("weight").alias("__total"))
    own = totals.withColumn("target", budget.target_column(col("__total")))
    targets = Lookup(
        own, by, least=F.min("target"), most=expr("max(__total div target)")
    )
    least = targets.measures["least"] or 1
    most = targets.measures["most"] or 0
    return WeightedKeys(targets.attach(keys).drop("__total"), tuple(by), least, most)


def compute_key_buckets(weighed: WeightedKeys) -> DataFrame:
    """Summarize the keys as disjoint buckets, none of which spans two leaves.

    Returns:
        A stored table of ``by``, the group's ``target``, and each bucket's ``min_key``,
        ``max_key``, ``n_rows`` and ``weight``.
    """
    keys, by = weighed.table, weighed.by
    density = SAMPLE_DENSITY
    while True:
        grouping = [*by, "bucket_no"]
        if weighed.least_target <= density:
            # A group no larger than its sample would be is not sampled: each key is a bucket.
            grouping.append(expr(f"if(target <= {density}, key, NULL) AS own_bucket"))
        candidates = _candidate_prefixes(_sample_keys(keys, by, density), by)
        bucketed = _with_bucket_no(keys, candidates)
        counted = bucketed.groupBy(*grouping).agg(
            expr("max(target) AS target"),
            expr("min(key) AS min_key"),
            expr("max(key) AS max_key"),
            expr("count(*) AS n_rows"),
            expr("sum(weight) AS weight"),
        )
        buckets = materialize(counted.drop("bucket_no", "own_bucket"))
        if buckets.where("weight > target AND min_key != max_key").isEmpty():
            return buckets
        density *= 4


def _sample_keys(keys: DataFrame, by: Sequence[str], density: int) -> DataFrame:
    """Draw about ``density`` keys per task from each group, by weight, and count its null keys."""
    draws = f"int(least(weight / target * {density} + rand(0), {CANDIDATE_RUN_LENGTH}))"
    in_order = "sort_array(flatten(collect_list(copies)))"
    return (
        keys.selectExpr("*", f"if(target > {density}, {draws}, 0) AS draws")
        .where("draws > 0 OR key IS NULL")
        .selectExpr("*", "if(key IS NULL, NULL, array_repeat(key, draws)) AS copies")
        .groupBy(*by)
        .agg(
            expr(f"filter({in_order}, (copy, i) -> i % {_STRIDE} = 0) AS drawn"),
            expr("count_if(key IS NULL) AS null_keys"),
        )
    )


def _candidate_prefixes(sample: DataFrame, by: Sequence[str]) -> Lookup:
    """List the longest prefixes that runs of drawn keys share, and refuse null keys.

    A key that lies between two of the ``borders`` shares more with the one of the ``candidates``
    between them than with any other.
    """
    shared = common_prefix_length_sql("a", "b")
    runs = _pairwise_transform_sql(
        "drawn", CANDIDATE_RUN_LENGTH // _STRIDE - 1, f"left(a, {shared})"
    )
    unextended = _pairwise_transform_sql("prefixes", 1, "if(startswith(b, a), NULL, a)")
    borders = _pairwise_transform_sql("candidates", 1, f"left(b, {shared} + 1)")
    candidates = Lookup(
        sample.selectExpr("* EXCEPT (drawn)", f"sort_array({runs}) AS prefixes")
        .selectExpr("* EXCEPT (prefixes)", f"{unextended} AS candidates")
        .selectExpr("*", f"{borders} AS borders"),
        by,
        null_keys=F.sum("null_keys"),
        borders=expr("coalesce(max(size(borders)), 0)"),
        longest=expr(
            "coalesce(max(array_max(transform(candidates, c -> length(c)))), 0)"
        ),
    )
    if nulls := candidates.measures["null_keys"]:
        raise NullKeyError(f"{nulls} rows have a null key; filter them out first")
    return candidates


def _pairwise_transform_sql(array: str, distance: int, value: str) -> str:
    """Return SQL for the non-null ``value`` of each element ``a`` and the later element ``b``."""
    later = f"slice({array}, {distance + 1}, size({array}))"
    return f"array_compact(zip_with({array}, {later}, (a, b) -> {value}))"


def _with_bucket_no(keys: DataFrame, candidates: Lookup) -> DataFrame:
    """Number each key's bucket: what it shares with its nearest candidate, and one more letter."""
    borders = candidates.measures["borders"]
    longest = candidates.measures["longest"]
    keys = with_rank_in_array(
        candidates.attach(keys, "left"), "place", "key", "borders", borders
    )
    keys = with_binary_search(
        keys.selectExpr("*", "get(candidates, place) AS nearest"),
        "shared",
        longest,
        lambda length, _: f"startswith(nearest, left(key, {length}))",
    )
    # Taking the least and greatest string needs a sort, and Spark sorts much faster by one number
    # than by text. So a bucket is named by its candidate, its length and its last code point.
    bucket_no = f"""
        (place * {longest + 2}L + length(bucket)) * {MAX_CODE_POINT + 1} + ascii(right(bucket, 1))
    """
    keys = keys.selectExpr("*", "left(key, shared + 1) AS bucket")
    return keys.withColumn("bucket_no", expr(bucket_no))
