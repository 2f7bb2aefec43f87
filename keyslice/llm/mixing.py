"""Mixing sources to target weights by pivotal dependent rounding, in built-in expressions only.

A source that should give 1.4 times its words gives each document once, and once more with
probability 0.4. Independent draws would miss the target. Here two documents duel instead: expected
words pass at random from one to the other until one is surely in or surely out, and the other goes
on with what is left. A duel keeps both probabilities in expectation and their words exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keyslice.llm.rows import ROW_KEY, unwrap_rows, wrap_rows
from keyslice.llm.scratch import ScratchSpace, MaterializedTable
from keyslice.llm.texts import WORD_PATTERN
from keyslice.operators.joins import null_safe_join
from keyslice.operators.ordered import with_running_aggregates

# Either by source, with 0 for those not named, or dealt in turn to the sources in code point order,
# null last.
Weights = Mapping[str | None, float] | Sequence[float]

# About how many documents duel in one node of the reduction tree.
FAN_IN = 128


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_ratio: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document of each ``source``.

    The sources share ``total_ratio`` times all words by weight. No target exceeds ``max_copies``
    times its source; the excess is shared among the others. The words taken from a source miss its
    target by at most half a document, and the result depends on the rows and ``seed`` alone.

    Adds, or replaces, the document's ``size`` in words, its source's ``source_size`` and
    ``target``, its ``copies``, and ``taken``, which is size times copies.

    Null is a source like any other. A text without words, null included, is never taken. Rows with
    the same id, text and source all count, and are decided together like one document. No rows
    give none.

    Raises:
        ValueError: if there are no weights, or a weight or limit is negative.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, total_ratio, max_copies) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, ratio or copies"
        )
    rows = wrap_rows(docs, "source")
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    with ScratchSpace(docs.sparkSession, "mix") as scratch:
        units = scratch.store(
            rows.select(*ROW_KEY, col("row.source").alias("source"), size.alias("size"))
            .groupBy(*ROW_KEY, "source", "size")
            .agg(F.sum("size").alias("words"))
        )
        sources = _compute_source_targets(
            units.df, weights, total_ratio, max_copies, scratch
        )
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        rated = null_safe_join(units.df, sources.side, ["source"]).withColumn(
            "rate", rate
        )
        chosen = _select_rounded_up_keys(
            rated, sources.measures["most_units"] or 0, seed, scratch
        )
        copies = floor("rate") + coalesce("extra", lit(0))
        plan = scratch.keep(
            rated.join(chosen.withColumn("extra", lit(1)), ROW_KEY, "left").select(
                *ROW_KEY,
                "size",
                "source_size",
                "target",
                copies.cast("int").alias("copies"),
            )
        )
    taken = col("size") * col("copies")
    return unwrap_rows(
        rows.join(plan.df, ROW_KEY),
        "size",
        "source_size",
        "target",
        "copies",
        taken=taken,
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return each row, unchanged, as often as ``plan_mix`` takes it under the same options."""
    narrow = wrap_rows(docs).select(
        "row", "doc_id", "text", col("row.source").alias("source")
    )
    repeats = explode(array_repeat(lit(0), col("copies")))
    return unwrap_rows(plan_mix(narrow, weights, **options).select("row", repeats))


def _compute_source_targets(
    units: DataFrame,
    weights: Weights,
    total_ratio: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> MaterializedTable:
    sizes = scratch.store(
        units.groupBy("source").agg(
            F.sum("words").alias("source_size"), count("*").alias("n_units")
        ),
        words=F.sum("source_size"),
    )
    sources = scratch.store(_with_weights(sizes, weights)).df
    budget = total_ratio * (sizes.measures["words"] or 0)
    cap = col("source_size") * max_copies

    # The words per unit of weight rise until no further source reaches its cap.
    level, n_full = 0.0, -1
    while True:
        is_full = col("weight") * level > cap
        now_full, spent, open_weight = sources.agg(
            count_if(is_full),
            F.sum(when(is_full, cap)),
            F.sum(when(~is_full, col("weight"))),
        ).first()
        if now_full <= n_full or not open_weight:
            break
        level = (budget - (spent or 0)) / open_weight
        n_full = now_full
    target = least(col("weight") * level, cap.cast("double"))
    return scratch.store(
        sources.withColumn("target", target), most_units=F.max("n_units")
    )


def _with_weights(sources: MaterializedTable, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(source), float(value))
        return sources.df.withColumn("weight", weight.otherwise(0.0))
    ordered = with_running_aggregates(
        sources.df.withColumn("is_null", col("source").isNull()),
        ["is_null", "source"],
        sums={"place": lit(1)},
        at_most=sources.n_rows,
    )
    weight = lit([float(value) for value in weights])[col("place") % len(weights)]
    return ordered.select(*sources.df.columns, weight.alias("weight"))


def _select_rounded_up_keys(
    rated: DataFrame, most_units: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the keys of the documents whose rate is rounded up.

    Each source has its own tree. A node's documents duel in turn, and the one left undecided moves
    up to the parent, so even the largest source is never gathered in one place.
    """
    contender = struct(
        xxhash64(*ROW_KEY, lit(seed)).alias("luck"),
        struct(*ROW_KEY).alias("key"),
        "words",
        (col("rate") % 1 * col("words")).alias("stake"),
    )
    leaf = pmod(contender["luck"], ceil(col("n_units") / FAN_IN))
    undecided = rated.where(contender["stake"] > 0).select(
        "source", leaf.alias("node"), contender.alias("contender")
    )
    chosen, width = [], most_units
    while width > 1:
        field = sort_array(collect_list("contender"))
        nodes = undecided.groupBy("source", "node").agg(field.alias("field"))
        played = nodes.select(
            "source",
            "node",
            _pivotal_sample(col("field"), len(chosen)).alias("outcome"),
        )
        outcomes = scratch.store(played).df
        chosen.append(outcomes.select(inline("outcome.chosen")))
        parent = floor(col("node") / FAN_IN).alias("node")
        undecided = outcomes.select(
            "source", parent, col("outcome.left").alias("contender")
        )
        width = math.ceil(width / FAN_IN)
    # Nobody is left to duel at the root, where rounding to the nearer side misses the target least.
    nearer_in = undecided.where("2 * contender.stake >= contender.words").select(
        "contender.key.*"
    )
    return reduce(DataFrame.union, chosen, nearer_in)


def _pivotal_sample(field: Column, level: int) -> Column:
    """Fold contenders into the keys of those ``chosen`` and the one that is ``left``."""

    def outcome(chosen: Column, left: Column) -> Column:
        return struct(chosen.alias("chosen"), left.alias("left"))

    def duel(so_far: Column, rival: Column) -> Column:
        holder = so_far["left"]
        pot = holder["stake"] + rival["stake"]

        def transfer(giver: Column, taker: Column) -> Column:
            rest = giver.withField("stake", pot - taker["words"])
            filled = outcome(array_append(so_far["chosen"], taker["key"]), rest)
            emptied = outcome(so_far["chosen"], taker.withField("stake", pot))
            return when(pot >= taker["words"], filled).otherwise(emptied)

        gain = least(holder["words"] - holder["stake"], rival["stake"])
        loss = least(rival["words"] - rival["stake"], holder["stake"])
        draw = shiftrightunsigned(xxhash64(rival["luck"], lit(level)), 11) / 2**53
        # At these odds the holder's expected gain is zero.
        holder_wins = draw * (gain + loss) < loss
        return when(holder_wins, transfer(rival, holder)).otherwise(
            transfer(holder, rival)
        )

    start = outcome(F.slice(field["key"], 1, 0), field[0])
    return aggregate(F.slice(field, 2, F.size(field)), start, duel)
