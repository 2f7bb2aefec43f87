"""Streaming jobs that monitor a range plan for drift and maintain an up-to-date plan.

Processing is incremental: each batch uses its own rows plus a summary proportional to the plan
size, so its cost scales with the number of changes.
"""

from __future__ import annotations

import math
import operator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from keyslice.functions.keys import resolve_string_key
from keyslice.functions.text import prefix_upper_bound, longest_common_prefix
from keyslice.operators.balance import (
    leaves_from_counts,
    pack_leaves,
    spans_to_endpoint_counts,
)
from keyslice.operators.joins import Lookup
from keyslice.operators.range_sets import RangeSet, assign_ranges
from keyslice.plans import Budget
from keyslice.sinks.export import Export
from keyslice.streaming.feed import ChangeFeedJob, deduplicate_changes
from keyslice.streaming.liveness import stream_liveness_transitions
from keyslice.streaming.results import KeyCounts, SnapshotTable
from keyslice.workspace import materialize

# Maximum number of key range predicates pushed down to the source in a single read.
_MAX_PUSHDOWN_RANGES = 64


class PlanAuditor(ChangeFeedJob):
    """Tracks the number of live keys in each partition of a plan.

    Streaming state identifies the keys that became live or were deleted in a batch, and only these
    deltas are applied to the previous audit. A key is looked up in the baseline only once, when it
    first appears in the feed.

    Args:
        baseline: A range export of the document ids from before the feed started. Provides the plan.
    """

    def __init__(self, baseline: Export, path: str) -> None:
        super().__init__(baseline.spark, path)
        self._baseline = baseline
        schema = "partition_id int, expected long, actual long, is_equal boolean, oversized boolean"
        self._audits = SnapshotTable(self.spark, f"{path}/audit", schema)

    def result(self) -> DataFrame:
        """Return ``partition_id``, ``expected``, ``actual``, ``is_equal`` and ``oversized``."""
        return self._audits.read()

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        return stream_liveness_transitions(
            changes, self._baseline.key
        ).writeStream.foreachBatch(self._audit)

    def _audit(self, batch_df: DataFrame, batch_id: int) -> None:
        transitions = materialize(batch_df)
        baseline = self._baseline
        plan = self._baseline.plan
        first_seen_keys = Lookup(
            transitions.where("is_first").select("key_value"), ["key_value"]
        )
        baseline_df = baseline.read_from(baseline.files_for(first_seen_keys.table))
        # Subtract first-seen keys from the baseline count; the feed determines their state from now on.
        matched_keys = first_seen_keys.semi_join(
            baseline_df.select(col(baseline.key).alias("key_value"))
        )
        deltas = transitions.selectExpr(
            "key_value", "if(is_live, 1, if(is_first, 0, -1)) AS step"
        )
        deltas = deltas.union(matched_keys.withColumn("step", lit(-1)))

        drift = self._audits.read(batch_id - 1).selectExpr(
            "partition_id", "0", "actual - expected"
        )
        audit = (
            plan.table(self.spark)
            .selectExpr("partition_id", "n_rows AS expected", "n_rows AS actual")
            .union(drift)
            .union(
                plan.label(deltas, "key_value").selectExpr("partition_id", "0", "step")
            )
            .groupBy("partition_id")
            .agg(F.sum("expected").alias("expected"), F.sum("actual").alias("actual"))
            .where(col("partition_id") < plan.count)
            .withColumn("is_equal", expr("expected = actual"))
            .withColumn("oversized", col("actual") > plan.target)
        )
        self._audits.publish(audit, batch_id)


class Replanner(ChangeFeedJob):
    """Publishes a range plan after each batch, balanced over all changes seen so far.

    Per-leaf counts are updated incrementally, and leaves are merged by count as the target grows.
    Only leaves that exceed the target are split, which requires rereading their per-key counts.
    These counts are stored sorted by key so that the read can skip all other keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, budget: Budget = Budget()
    ) -> None:
        super().__init__(spark, path)
        self._key, self._budget = key, budget
        self._counts = KeyCounts(spark, f"{path}/counts")
        span_schema = "min_key string, max_key string, n_rows long"
        self._leaves = SnapshotTable(spark, f"{path}/leaves", span_schema)
        plan_schema = f"partition_id int, {span_schema}, oversized boolean"
        self._plans = SnapshotTable(spark, f"{path}/plan", plan_schema)

    def result(self) -> DataFrame:
        """Return ``partition_id``, ``min_key``, ``max_key``, ``n_rows`` and ``oversized``."""
        return self._plans.read()

    def replan(self, keys: DataFrame, batch_id: int) -> None:
        """Apply a batch with one ``key`` per change and publish the plan. Called by the stream."""
        self._counts.publish(keys, batch_id)
        spans = materialize(
            _merge_leaf_counts(
                self._leaves.read(batch_id - 1), self._counts.added(batch_id)
            )
        )
        target = self._budget.target(spans.agg(F.sum("n_rows")).first()[0] or 0)
        needs_split = expr(f"n_rows > {target} AND min_key != max_key")
        counts = spans_to_endpoint_counts(spans.where(~needs_split))
        if (key_counts := self._reopen(spans.where(needs_split), batch_id)) is not None:
            counts = counts.union(key_counts)
        leaves = materialize(leaves_from_counts(counts, self._budget))
        self._leaves.publish(leaves.select("min_key", "max_key", "n_rows"), batch_id)
        self._plans.publish(pack_leaves(leaves).drop("target", "weight"), batch_id)

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        key = resolve_string_key(changes, self._key)
        keys = deduplicate_changes(changes.where(key.isNotNull())).select(
            key.alias("key")
        )
        return keys.writeStream.foreachBatch(self.replan)

    def _reopen(self, spans: DataFrame, batch_id: int) -> DataFrame | None:
        """Read per-key counts within ``spans``. There are fewer spans than tasks in the budget."""
        bounds = sorted(spans.select("min_key", "max_key").collect())
        if not bounds:
            return None
        key = col("key")
        chunks = batched(bounds, math.ceil(len(bounds) / _MAX_PUSHDOWN_RANGES))
        pushdown_filter = reduce(
            operator.or_, (key.between(chunk[0][0], chunk[-1][1]) for chunk in chunks)
        )
        ranges = spans.selectExpr(
            "min_key range_id", "min_key lo", "max_key || char(0) hi"
        )
        matched_counts = assign_ranges(
            self._counts.read(batch_id).where(pushdown_filter), "key", ranges
        )
        return materialize(matched_counts.select("key", "n_rows"))


def _merge_leaf_counts(leaves: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add key counts to the leaves whose common prefix they match. Other keys get their own span."""
    lo = longest_common_prefix("min_key", "max_key")
    hi = when(expr("min_key = max_key"), expr("lo || char(0)"))
    ranges = leaves.select("*", col("min_key").alias("range_id"), lo.alias("lo"))
    ranges = materialize(
        ranges.withColumn("hi", hi.otherwise(prefix_upper_bound(col("lo"))))
    )
    assigned_counts = RangeSet(ranges).cover(new_counts, "key")
    return (
        ranges.select("range_id", "min_key", "max_key", "n_rows")
        .union(
            assigned_counts.selectExpr(
                "coalesce(range_id, key)", "key", "key", "n_rows"
            )
        )
        .groupBy("range_id")
        .agg(F.min("min_key"), F.max("max_key"), F.sum("n_rows"))
        .toDF("range_id", *leaves.columns)
    )
