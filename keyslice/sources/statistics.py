"""Exact counts, key bounds, plans and audits, computed mostly from a source's min/max statistics.

The filter is first evaluated against each block's bounds: no rows match, all rows match, or the
result is *inconclusive*. A query then scans only the blocks whose statistics cannot answer it. In a
table sorted by key, those are the few blocks that contain a range or leaf boundary.

Statistics are treated as bounds and never as actual keys, because a writer may silently truncate
them. A block with missing statistics is unbounded. Results are therefore exact for any table; its
sort order only affects how much data is scanned.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    substring,
    when,
)

from keyslice.functions.keys import in_range
from keyslice.functions.text import longest_common_prefix
from keyslice.operators.balance import (
    leaves_from_counts,
    pack_leaves,
    pack_leaves_into_ranges,
    spans_to_endpoint_counts,
)
from keyslice.operators.buckets import NullKeyError
from keyslice.operators.evaluate import audit_counts
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.operators.ordered import with_running_aggregates
from keyslice.operators.profile import fill_missing_prefixes
from keyslice.operators.range_sets import CELL, RangeSet
from keyslice.operators.skew import cuts_from_counts, cuts_in_rank_range
from keyslice.operators.slots import fill_empty_slots
from keyslice.plans import Budget, RangePlan, Slots
from keyslice.sources.blocks import BlockIndex
from keyslice.sources.parquet import ParquetSource
from keyslice.workspace import materialize

log = logging.getLogger(__name__)

# Selects blocks whose number of matching keys cannot be derived from statistics.
_NEEDS_SCAN_CONDITION = "NOT is_sure OR is_mixed"
# Sweep-line events. At the same position, block starts sort before lookups and block ends after.
# The byte FF sorts after every key.
_BOUND_EDGES_EXPR = (
    "stack(2, binary(lower), -1, nvl(binary(upper), X'FF'), 1) AS (place, side)"
)


@dataclass(frozen=True)
class ScanMetrics:
    """The number of block scans, and the total number of blocks in the selected directories."""

    blocks_read: int
    n_blocks: int

    def __str__(self) -> str:
        return f"read {self.blocks_read} of {self.n_blocks} blocks"


class SourceStatistics:
    """Computes key statistics for a source's matching rows.

    Key counts from scanned blocks are materialized in the shared directory, so later queries do not
    rescan those blocks. Only ``count`` materializes nothing, as it needs no shuffle.
    """

    def __init__(
        self, source: ParquetSource, key: str, match: MatchCondition = None
    ) -> None:
        field = source.key_field(key)
        condition = source.condition(match)
        self._key, self._match = field.column, match
        self._columns = {field.path[0], *condition.columns}
        self._index = index = BlockIndex(source, {field, *condition.fields}, match)
        self._blocks_read = self._rows_read = 0
        self._count: int | None = None
        self._n_blocks = index.table.count()

        key_stats = index.bounds(field)
        blocks = index.table.where(
            condition.may_hold(index.bounds) & (col("n_rows") > 0)
        )
        blocks = blocks.withColumns(
            {
                "is_sure": condition.must_hold(index.bounds),
                "is_mixed": key_stats.may_have_nulls & key_stats.may_have_values,
                "lower": when(
                    key_stats.may_have_values, coalesce(key_stats.lower, lit(""))
                ),
                "upper": when(key_stats.may_have_values, key_stats.upper),
            }
        ).drop("bounds")
        # Equal bounds identify a single key (or only null keys), regardless of truncation.
        is_known = expr("is_sure AND NOT is_mixed AND lower <=> upper")
        self._known = blocks.where(is_known).selectExpr("lower AS key", "n_rows")
        self._unread = blocks.where(~is_known)

    @property
    def effort(self) -> ScanMetrics:
        """Cumulative scan metrics for all queries so far."""
        return ScanMetrics(self._blocks_read, self._n_blocks)

    def count(self) -> int:
        """Count the matching rows, including null keys. Only inconclusive blocks are scanned."""
        if self._count is None:
            fully_matching, inconclusive = (
                self._unread.where(cond) for cond in ("is_sure", "NOT is_sure")
            )
            counts = self._known.select("n_rows").union(fully_matching.select("n_rows"))
            if n_inconclusive := inconclusive.count():
                counts = counts.union(
                    self._matching_rows(inconclusive).groupBy().count()
                )
            self._count = counts.agg(F.sum("n_rows")).first()[0] or 0
            self._blocks_read += n_inconclusive
        return self._count

    def key_bounds(
        self, lo: str | None = None, hi: str | None = None
    ) -> tuple[str | None, str | None]:
        """Return the min and max matching key in ``lo <= key < hi``; both None if there is none.

        From each end, blocks are scanned in growing batches until none can improve the result.
        """
        return self._extreme(lo, hi, largest=False), self._extreme(lo, hi, largest=True)

    def common_prefix(self) -> str | None:
        """Return the longest common prefix of all matching keys, or None if there are no keys."""
        bounds = self.key_bounds()
        return None if None in bounds else commonprefix(bounds)

    def prefix_histogram(self, *, dense: bool = False) -> DataFrame:
        """Compute ``keyslice.prefix_histogram`` for the matching rows.

        Scans the blocks at both ends of the key range, and those that span several buckets.
        """
        prefix = self.common_prefix() or ""
        lower_bucket, upper_bucket, key_bucket = (
            substring(k, 1, len(prefix) + 1) for k in ("lower", "upper", "key")
        )
        self._read(expr(_NEEDS_SCAN_CONDITION) | ~lower_bucket.eqNullSafe(upper_bucket))
        counts = self._rows_by(key_bucket.alias("prefix"))
        return fill_missing_prefixes(counts, prefix) if dense else counts

    def equal_depth_cuts(self, n_buckets: int) -> DataFrame:
        """Compute ``keyslice.operators.skew.equal_depth_cuts`` for the matching rows.

        A block's keys rank after all rows known to be smaller and before all rows known to be
        greater. The block is scanned only if a cut falls between these ranks. For a table sorted
        by key, that is about one block per cut, and two for all cuts within a hot key.
        """
        self._read(expr(_NEEDS_SCAN_CONDITION))
        total = self._rows_by().first().n_rows or 1
        blocks = self._with_ranks().withColumns(
            cuts_in_rank_range("after", "up_to", n_buckets, total)
        )
        self._read(expr("first_cut <= last_cut"), blocks)
        return cuts_from_counts(self._rows_by(col("key").alias("key_value")), n_buckets)

    def range_counts(self, ranges: DataFrame) -> DataFrame:
        """Compute ``keyslice.range_counts``, scanning the blocks that span a range boundary."""
        range_set = RangeSet(ranges)
        located = range_set.locate(self._unread, "upper").withColumnRenamed(
            CELL, "last_cell"
        )
        spans_boundary = ~col(CELL).eqNullSafe(col("last_cell"))
        self._read(
            expr(_NEEDS_SCAN_CONDITION) | spans_boundary,
            range_set.locate(located, "lower"),
        )
        return range_set.count(
            range_set.locate(self._weighted_keys(), "key"), weight="n_rows"
        )

    def audit_ranges(self, plan: RangePlan) -> DataFrame:
        """Compute ``keyslice.audit_ranges``, scanning the blocks that span a partition boundary."""
        blocks = plan.label(self._unread, "upper").withColumnRenamed(
            "partition_id", "last_id"
        )
        spans_boundary = "NOT (partition_id <=> last_id)"
        self._read(
            expr(f"{_NEEDS_SCAN_CONDITION} OR {spans_boundary}"),
            plan.label(blocks, "lower"),
        )
        labelled = plan.label(self._weighted_keys().dropna(), "key")
        counts = labelled.groupBy("partition_id").agg(F.sum("n_rows").alias("actual"))
        return audit_counts(counts, plan)

    def number_slots(self, slots: Slots) -> DataFrame:
        """Compute ``keyslice.number_slots`` for the matching rows.

        A block is scanned if a slot's key lies within its bounds, unless that is its only key.
        Numeric and lexicographic order differ, so each slot's key is looked up as its own range.
        """
        slot_keys = slots.table(self._unread.sparkSession)
        range_exprs = (
            "partition_id AS range_id",
            "key_value AS lo",
            "key_value || char(0) AS hi",
        )
        range_set = RangeSet(slot_keys.selectExpr(*range_exprs))
        located = range_set.locate(self._unread, "upper").withColumnRenamed(
            CELL, "last_cell"
        )
        spans_boundary = ~col(CELL).eqNullSafe(col("last_cell"))
        self._read(
            spans_boundary | slots.covers(col("lower")),
            range_set.locate(located, "lower"),
        )
        grouped = slots.select(self._known, "key").groupBy("partition_id")
        return fill_empty_slots(grouped.agg(F.sum("n_rows").alias("n_rows")), slots)

    def hot_keys(self, budget: Budget = Budget()) -> DataFrame:
        """Compute ``keyslice.hot_keys`` for the matching rows.

        A key's row count is at most its known count plus the rows of all unread blocks whose bounds
        contain it. It is a *candidate* if this upper bound exceeds the target, and only blocks that
        may contain a candidate are scanned. For a table sorted by key, those are the first and last
        block of each hot key.
        """
        self._read(expr("NOT is_sure"))
        target = budget.target(self.count())
        self._read(col("n_suspects") > 0, self._with_suspects(target))
        grouped = self._known.dropna().groupBy(col("key").alias("key_value"))
        return grouped.agg(F.sum("n_rows").alias("n_rows")).where(
            col("n_rows") > target
        )

    def refine_ranges(self, budget: Budget = Budget()) -> DataFrame:
        """Compute ``keyslice.refine_ranges`` for the matching rows."""
        return self._leaves(budget).select("min_key", "max_key", "n_rows")

    def plan_ranges(
        self, budget: Budget = Budget(), *, bounded: bool = False
    ) -> DataFrame:
        """Compute ``keyslice.plan_ranges`` for the matching rows."""
        return pack_leaves_into_ranges(self._leaves(budget), bounded=bounded)

    def balanced_plan(self, budget: Budget = Budget()) -> RangePlan:
        """Compute ``keyslice.balanced_plan`` for the matching rows."""
        return RangePlan.from_table(pack_leaves(self._leaves(budget)))

    def _leaves(self, budget: Budget) -> DataFrame:
        """Find the leaves by branch and bound over the blocks' key prefixes.

        A block spans several leaves if the row count under its keys' common prefix exceeds the
        target. The rows known to have a prefix give a lower bound on that count. Blocks whose bound
        exceeds the target are scanned, which tightens the bounds of longer prefixes.

        Only unread blocks that cross a prefix's boundary can add to its count, and such blocks have
        a shorter common prefix. The bound is therefore exact for the shortest prefixes, and once no
        block exceeds the target, each unread block lies within one leaf.
        """
        self._read(expr(_NEEDS_SCAN_CONDITION) | isnull("upper") | self._is_outermost())
        if n_nulls := self._known.where("key IS NULL").agg(F.sum("n_rows")).first()[0]:
            raise NullKeyError(f"{n_nulls} rows have a null key; filter them out first")
        target = budget.target(self.count())
        while self._read(col("at_least") > target, self._with_prefix_weights()):
            pass

        while True:
            spans = self._unread.selectExpr(
                "lower AS min_key", "upper AS max_key", "n_rows"
            )
            leaves = materialize(
                leaves_from_counts(
                    self._known.union(spans_to_endpoint_counts(spans)), budget
                )
            )
            # A leaf endpoint taken from an unread block's bounds may not be an actual key.
            endpoints = leaves.select(explode(array("min_key", "max_key")).alias("key"))
            unverified = endpoints.join(self._known, "key", "left_anti")
            if not self._read(
                col("lower").isin(unverified) | col("upper").isin(unverified)
            ):
                log.info("planning %s", self.effort)
                return leaves

    def _weighted_keys(self) -> DataFrame:
        """Return ``key`` and ``n_rows``, assigning an unread block's rows to its lower bound."""
        return self._known.union(self._unread.select("lower", "n_rows"))

    def _rows_by(self, *group_cols: Column) -> DataFrame:
        """Sum ``n_rows`` per group over the non-null weighted keys."""
        return (
            self._weighted_keys()
            .dropna()
            .groupBy(*group_cols)
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    def _with_ranks(self) -> DataFrame:
        """Add each unread block's rank bounds, ``after`` (exclusive) and ``up_to`` (inclusive)."""
        key_counts = (
            self._known.dropna().groupBy("key").agg(F.sum("n_rows").alias("n_rows"))
        )
        key_counts = key_counts.selectExpr("key AS lower", "key AS upper", "n_rows")
        spans = self._unread.unionByName(key_counts, allowMissingColumns=True)
        running_totals = with_running_aggregates(
            spans.selectExpr("uri", "block_no", "n_rows", _BOUND_EDGES_EXPR),
            ["place", "side"],
            sums={
                "begun": expr("if(side < 0, n_rows, 0)"),
                "ended": expr("if(side > 0, n_rows, 0)"),
            },
            at_most=2 * (self._n_blocks + self._rows_read),
        )
        edges_by_block = running_totals.dropna(subset="uri").groupBy("uri", "block_no")
        ranks = edges_by_block.agg(
            F.min("ended").alias("after"), F.max("begun").alias("up_to")
        )
        return self._unread.join(ranks, ["uri", "block_no"])

    def _with_suspects(self, target: int) -> DataFrame:
        """Add ``n_suspects``, the number of hot key candidates within each unread block's bounds.

        Uses two sweep-line passes. The upper bound on a key's row count increases only at a block's
        start or at a known key, so only those positions are checked.
        """
        edges = self._unread.selectExpr("uri", "block_no", "n_rows", _BOUND_EDGES_EXPR)
        keys = self._known.dropna().union(self._unread.selectExpr("lower", "0L"))
        positions = keys.groupBy(expr("binary(key) AS place")).agg(
            F.sum("n_rows").alias("n_rows")
        )
        max_events = 4 * self._n_blocks + self._rows_read

        def sweep(points: DataFrame, weight_expr: str) -> DataFrame:
            events = edges.unionByName(
                points.withColumn("side", lit(0)), allowMissingColumns=True
            )
            sums = {"before": expr(weight_expr)}
            return with_running_aggregates(
                events, ["place", "side"], sums=sums, at_most=max_events
            )

        candidates = sweep(positions, "-side * n_rows").where(
            f"side = 0 AND before + n_rows > {target}"
        )
        running_totals = sweep(
            materialize(candidates.select("place")), "bigint(side = 0)"
        ).where("side != 0")
        candidate_counts = running_totals.groupBy("uri", "block_no").agg(
            expr("sum(side * before) AS n_suspects")
        )
        return self._unread.join(candidate_counts, ["uri", "block_no"])

    def _is_outermost(self) -> Column:
        min_lower, max_upper = self._unread.agg(F.min("lower"), F.max("upper")).first()
        return col("lower").eqNullSafe(min_lower) | col("upper").eqNullSafe(max_upper)

    def _with_prefix_weights(self) -> DataFrame:
        """Add ``at_least``, a lower bound on the rows under each unread block's common prefix."""
        blocks = self._unread.withColumn(
            "prefix", longest_common_prefix("lower", "upper")
        )
        if blocks.isEmpty():
            return blocks.withColumn("at_least", lit(0))
        weights = self._known.union(blocks.select("prefix", "n_rows"))
        # No UTF-8 text contains the byte FF, so it sorts after every extension of a prefix.
        edges_expr = (
            "stack(2, binary(prefix), -1, binary(prefix) || X'FF', 1) AS (place, sign)"
        )
        events = (
            blocks.select("prefix")
            .distinct()
            .selectExpr("prefix", edges_expr, "0L AS n_rows")
        )
        events = events.union(weights.selectExpr("NULL", "binary(key)", "0", "n_rows"))
        max_events = 3 * self._n_blocks + self._rows_read
        running_totals = with_running_aggregates(
            events,
            ["place", "sign"],
            sums={"before": col("n_rows")},
            at_most=max_events,
        )
        edges_by_prefix = running_totals.where("sign != 0").groupBy("prefix")
        return blocks.join(
            edges_by_prefix.agg(expr("sum(sign * before) AS at_least")), "prefix"
        )

    def _extreme(self, lo: str | None, hi: str | None, largest: bool) -> str | None:
        lower, upper = col("lower"), col("upper")
        overlaps = in_range(lower, None, hi) & (
            upper.isNull() | in_range(upper, lo, None)
        )
        agg_func, order = (
            (F.max, upper.desc_nulls_first()) if largest else (F.min, lower.asc())
        )
        batch_size = 1
        while True:
            best_key = (
                self._known.where(in_range(col("key"), lo, hi))
                .agg(agg_func("key"))
                .first()[0]
            )
            may_improve = upper > lit(best_key) if largest else lower < lit(best_key)
            candidates = self._unread.where(overlaps & coalesce(may_improve, lit(True)))
            batch = candidates.orderBy(order, "uri", "block_no").limit(batch_size)
            next_blocks = batch.selectExpr("uri", "block_no", "true AS is_next")
            flagged = self._unread.join(next_blocks, ["uri", "block_no"], "left")
            if not self._read(col("is_next"), flagged):
                return best_key
            batch_size *= 8

    def _read(self, predicate: Column, unread_blocks: DataFrame | None = None) -> int:
        """Count the keys in blocks matching ``predicate`` and return the number of blocks scanned.

        Args:
            unread_blocks: The unread blocks, with any extra columns that the predicate needs.
        """
        blocks = self._unread if unread_blocks is None else unread_blocks
        flagged = materialize(
            blocks.select(*self._unread.columns, predicate.alias("is_wanted"))
        )
        blocks_to_scan = flagged.where("is_wanted")
        n_blocks, n_rows = blocks_to_scan.agg(F.count("*"), F.sum("n_rows")).first()
        if n_blocks:
            counts = self._matching_rows(blocks_to_scan).groupBy(self._key).count()
            self._known = self._known.union(materialize(counts))
            self._unread = flagged.where("is_wanted IS NOT TRUE").drop("is_wanted")
            self._blocks_read += n_blocks
            self._rows_read += n_rows
        return n_blocks

    def _matching_rows(self, blocks: DataFrame) -> DataFrame:
        return filter_match(self._index.read(blocks, self._columns), self._match)
