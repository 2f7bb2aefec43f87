"""Next-fit bin packing: consecutive items share a partition while their weight fits the target.

Each partition boundary depends on the previous one, so partition IDs cannot be derived from a
running sum. Each group is folded sequentially instead. A large group is split into blocks (keyed by
``piece``), which are folded independently once the open partition's weight at the start of each
block is known.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from keyslice.functions.literals import create_literal_df
from keyslice.operators.ordered import BLOCK, split_large_groups
from keyslice.plans import Budget
from keyslice.workspace import materialize

# Maximum number of items that a single fold should hold in memory.
ITEMS_PER_FOLD = 50_000

# Computes the start offset of each partition in the `items` array. `fill` is the current weight of
# the open partition, or null if none is open. Spark copies the accumulator at every step, so the
# items are folded in chunks, each of which accumulates only its own start offsets.
_PARTITION_STARTS_SQL = """
    aggregate(
        sequence(0, size(items) - 1, 512),
        struct(fill AS fill, array(0) AS starts),
        (done, offset) -> aggregate(
            slice(items, offset + 1, 512),
            struct(offset AS seen, done.fill AS fill, array()::ARRAY<INT> AS starts),
            (chunk, item) -> if(
                chunk.fill + item.weight > target,
                struct(
                    chunk.seen + 1 AS seen,
                    item.weight AS fill,
                    chunk.starts || array(chunk.seen) AS starts),
                struct(
                    chunk.seen + 1 AS seen,
                    coalesce(chunk.fill, 0) + item.weight AS fill,
                    chunk.starts AS starts)),
            chunk -> struct(chunk.fill AS fill, done.starts || chunk.starts AS starts)),
        done -> done.starts)
"""
_PARTITION_ITEMS_SQL = """
    transform(starts, (start, i) ->
        slice(items, start + 1, coalesce(get(starts, i + 1), size(items)) - start))
"""
# For each item that could start its block's first new partition: the inclusive cumulative weight,
# and, if it does, the number of partitions the block starts and the weight of the last one.
_BLOCK_OUTCOMES_SQL = """
    transform(
        aggregate(
            items,
            struct(0L AS total, array()::ARRAY<BIGINT> AS reached),
            (seen, item) -> if(
                seen.total > target,
                seen,
                struct(
                    seen.total + item.weight AS total,
                    seen.reached || array(seen.total + item.weight) AS reached)),
            seen -> seen.reached),
        (reached, place) -> aggregate(
            slice(items.weight, place + 1, size(items)),
            struct(0 AS started, target AS fill),
            (state, weight) -> if(
                state.fill + weight > target,
                struct(state.started + 1 AS started, weight AS fill),
                struct(state.started AS started, state.fill + weight AS fill)),
            state -> array(reached, state.started, state.fill)))
"""
_INITIAL_STATE_EXPRS = ("0 AS first_id", "bigint(NULL) AS fill")


def sum_of_items(value: str) -> Column:
    """Sum the SQL expression ``value`` over each ``item`` in the array column ``items``."""
    return expr(f"aggregate(items, 0L, (total, item) -> total + {value})")


def pack_small_groups(
    items: DataFrame, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pack items into partitions using their ``weight`` and their group's ``target``.

    Each group is collected in a single task, so the caller must ensure group sizes are bounded.

    Returns:
        One row per partition: ``by``, ``target``, ``partition_id`` and its sorted ``items``.
    """
    return _split_into_partitions(
        _collect_sorted_items(items, order, [*by, "target"]).selectExpr(
            "*", *_INITIAL_STATE_EXPRS
        )
    )


def pack_blocks(items: DataFrame, order: str, by: Sequence[str] = ()) -> DataFrame:
    """Pack large groups by ``BLOCK``. Items need positive weights and their group's ``target``.

    Each block first precomputes its outcome for every possible start state; there is at most one
    more outcome than there are items in a partition. Chaining the outcomes then gives each block's
    actual start state in a single pass. Nothing is collected to the driver for single-block groups.

    Returns:
        The columns of ``pack_small_groups``, with one row for each block that a partition spans.
    """
    blocks = _collect_sorted_items(items, order, [*by, BLOCK, "target"])
    blocks = materialize(blocks.withColumn("piece", monotonically_increasing_id()))
    group_window = Window.partitionBy(*by, "target")
    group_info = blocks.select(
        "piece", F.min("piece").over(group_window), count("*").over(group_window)
    )
    split_blocks = blocks.join(
        group_info.toDF("piece", "group_no", "n_pieces").where("n_pieces > 1"), "piece"
    )
    outcome_cols = sum_of_items("item.weight"), expr(_BLOCK_OUTCOMES_SQL)
    summaries = sorted(
        split_blocks.select(
            "group_no", BLOCK, "piece", "target", *outcome_cols
        ).collect()
    )
    start_states = [
        state
        for _, group_rows in groupby(summaries, itemgetter(0))
        for state in _propagate_block_states(group_rows)
    ]
    initialized_df = blocks.join(
        _start_state_table(blocks, start_states).drop("target"), "piece", "left"
    )
    return _split_into_partitions(initialized_df.fillna({"first_id": 0})).where(
        "size(items) > 0"
    )


def pack_groups(
    items: DataFrame, order: str, budget: Budget, by: Sequence[str] = ()
) -> DataFrame:
    """Pack groups of any size by ``weight``, deriving each group's target from its total weight.

    Returns:
        One row per partition: ``by``, ``partition_id``, its ``first`` and ``last`` item,
        ``n_items``, ``weight`` and ``oversized``.
    """
    group_target = budget.target_column(sum_of_items("item.weight"))
    split_items = split_large_groups(items, by, [order], ITEMS_PER_FOLD)
    if split_items is None:
        groups = _collect_sorted_items(items, order, by).selectExpr(
            "*", *_INITIAL_STATE_EXPRS
        )
        initialized_df = groups.withColumn("target", group_target)
    else:
        blocks = _collect_sorted_items(split_items, order, [*by, BLOCK])
        blocks = materialize(blocks.withColumn("piece", monotonically_increasing_id()))
        start_states = _start_state_table(
            blocks,
            _compute_start_states(blocks, _collect_split_groups(blocks, by, budget)),
        )
        initialized_df = blocks.join(start_states, "piece", "left").fillna(
            {"first_id": 0}
        )
        initialized_df = initialized_df.withColumn(
            "target", coalesce("target", group_target)
        )
    return (
        _split_into_partitions(initialized_df)
        .withColumn("weight", sum_of_items("item.weight"))
        .selectExpr("*", "get(items, 0) AS first", "try_element_at(items, -1) AS last")
        .groupBy(*by, "partition_id")
        .agg(
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("sum(size(items)) AS n_items"),
            expr("sum(weight) AS weight"),
            expr("sum(weight) > max(target) AS oversized"),
        )
    )


def _collect_sorted_items(items: DataFrame, order: str, by: Sequence[str]) -> DataFrame:
    value_cols = [name for name in items.columns if name != order and name not in by]
    sorted_items = sort_array(collect_list(struct(order, *value_cols)))
    return items.groupBy(*by).agg(sorted_items.alias("items"))


def _split_into_partitions(groups: DataFrame) -> DataFrame:
    """Explode rows of ``items``, ``target``, ``first_id`` and ``fill`` into one per partition."""
    passthrough_cols = [
        name for name in groups.columns if name not in ("items", "first_id", "fill")
    ]
    return (
        groups.withColumn("starts", expr(_PARTITION_STARTS_SQL))
        .select(
            *passthrough_cols,
            "first_id",
            expr(f"posexplode({_PARTITION_ITEMS_SQL}) AS (place, part)"),
        )
        .select(
            *passthrough_cols,
            expr("first_id + place AS partition_id"),
            expr("part AS items"),
        )
    )


class _PackingState(NamedTuple):
    """The ID and accumulated weight of the open partition at the start of a block."""

    piece: int
    target: int
    first_id: int
    fill: int | None


def _propagate_block_states(summaries: Iterable[Row]) -> Iterator[_PackingState]:
    """Yield the start state of each block in a group, which is the previous block's end state."""
    first_id, fill = 0, None
    for *_, block_id, target, weight, outcomes in summaries:
        yield _PackingState(block_id, target, first_id, fill)
        if fill is None:
            first_id, fill = -1, target
        overflow_outcomes = (
            outcome
            for cumulative_weight, *outcome in outcomes
            if fill + cumulative_weight > target
        )
        num_new_partitions, fill = next(overflow_outcomes, (0, fill + weight))
        first_id += num_new_partitions


@dataclass
class _SplitGroup:
    """A group that spans multiple blocks, with its packing state at the start of the next block."""

    pieces: deque[Row]
    target: int
    first_id: int = 0
    fill: int | None = None

    def advance(self) -> Iterator[_PackingState]:
        """Yield start states through the first block in which the open partition may overflow."""
        while self.pieces:
            block = self.pieces.popleft()
            yield _PackingState(block.piece, self.target, self.first_id, self.fill)
            if (self.fill or 0) + block.positive_weight > self.target:
                return
            self.leave_piece(self.first_id, block.weight)

    def leave_piece(self, partition_id: int, weight: int) -> None:
        """Update the state with a block's last partition and the weight the block added to it."""
        previous_fill = (self.fill or 0) if partition_id == self.first_id else 0
        self.first_id, self.fill = partition_id, previous_fill + weight


def _collect_split_groups(
    blocks: DataFrame, by: Sequence[str], budget: Budget
) -> list[_SplitGroup]:
    """Collect the block weights of the split groups to the driver (at most two rows per cut)."""
    group_window = Window.partitionBy(*by)
    block_stats = blocks.select(
        *by,
        BLOCK,
        "piece",
        sum_of_items("item.weight").alias("weight"),
        sum_of_items("greatest(item.weight, 0)").alias("positive_weight"),
    ).withColumns(
        {
            "group_no": F.min("piece").over(group_window),
            "n_pieces": count("*").over(group_window),
        }
    )
    split_blocks = block_stats.where("n_pieces > 1")
    rows = sorted(
        split_blocks.select(
            "group_no", BLOCK, "piece", "weight", "positive_weight"
        ).collect()
    )
    groups = (
        deque(group_rows) for _, group_rows in groupby(rows, lambda row: row.group_no)
    )
    return [
        _SplitGroup(group_rows, budget.target(sum(row.weight for row in group_rows)))
        for group_rows in groups
    ]


def _compute_start_states(
    blocks: DataFrame, groups: list[_SplitGroup]
) -> list[_PackingState]:
    """Compute the start state of every block in the split groups.

    Each pass folds one block per unfinished group, skipping blocks that fit entirely in the open
    partition. The number of passes is therefore bounded by the largest partition count of a group.
    """
    weights = blocks.selectExpr(
        "piece", "transform(items, item -> struct(item.weight)) AS items"
    )
    weights = materialize(weights)
    start_states: list[_PackingState] = []
    while True:
        pending_groups = {}
        for group in groups:
            start_states.extend(group.advance())
            if group.pieces:
                pending_groups[start_states[-1].piece] = group
        if not pending_groups:
            return start_states
        pending_states = _start_state_table(
            blocks, [state for state in start_states if state.piece in pending_groups]
        )
        partitions = _split_into_partitions(weights.join(pending_states, "piece"))
        partition_weights = partitions.withColumn("weight", sum_of_items("item.weight"))
        last_partitions = partition_weights.groupBy("piece").agg(
            F.max(struct("partition_id", "weight"))
        )
        for block_id, (partition_id, weight) in last_partitions.collect():
            pending_groups[block_id].leave_piece(partition_id, weight)


def _start_state_table(blocks: DataFrame, entries: list[_PackingState]) -> DataFrame:
    schema = "piece bigint, target bigint, first_id int, fill bigint"
    return broadcast(
        create_literal_df(
            blocks.sparkSession, map(_PackingState._asdict, entries), schema
        )
    )
