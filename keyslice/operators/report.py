"""Report on a read plan and audit its expected row counts against the collection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.operators.balance import compute_key_leaves, pack_leaves
from keyslice.operators.cells import build_cell_index
from keyslice.operators.evaluate import audit_ranges
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.plans import Budget, RangePlan
from keyslice.workspace import materialize

log = logging.getLogger(__name__)


class PlanReport:
    """A range plan and the leaves it was built from, which are materialized once.

    Attributes:
        leaves: ``min_key``, ``max_key`` and ``n_rows`` of each leaf.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Key = "_id",
        budget: Budget = Budget(),
        match: MatchCondition = None,
    ) -> None:
        self._df, self._key, self._match = df, key, match
        leaves = materialize(compute_key_leaves(filter_match(df, match), key, budget))
        self.plan = RangePlan.from_table(pack_leaves(leaves))
        self.leaves = leaves.select("min_key", "max_key", "n_rows")

    def audit(self, now: DataFrame | None = None) -> DataFrame:
        """Run ``audit_ranges`` with the plan's filter on ``now`` (default: the original input)."""
        return audit_ranges(self._rows(now), self._key, self.plan)

    def table(self, now: DataFrame | None = None) -> DataFrame:
        """Compare expected and actual row counts like ``audit``, for both leaves and partitions.

        Returns:
            ``section`` (``leaf`` or ``partition``); ``entry_no``, zero-based in key order; the
            contiguous bounds ``lo`` and ``hi``; ``expected``, ``actual`` and ``is_equal``; and the
            section's ``total_expected`` and ``total_actual``.
        """
        leaves = materialize(self._recounted_leaves(self._rows(now)))
        # Each leaf belongs to one partition, so sum the leaf counts to avoid another scan.
        partition_counts = (
            self.plan.label(leaves, "min_key")
            .groupBy("partition_id")
            .agg(F.sum("actual"))
        )
        partitions = self.plan.table(leaves.sparkSession).join(
            partition_counts, "partition_id"
        )
        leaf_entries = leaves.selectExpr(
            "'leaf' section", "entry_no", "lo", "hi", "expected", "actual"
        )
        return leaf_entries.union(
            partitions.selectExpr("'partition'", "*")
        ).withColumns(
            {
                "is_equal": expr("expected = actual"),
                "total_expected": lit(sum(self.plan.sizes)).cast("long"),
                "total_actual": leaves.agg(F.sum("actual")).scalar(),
            }
        )

    def log(self) -> None:
        """Warn on partition row count mismatches. At INFO level, log all leaves and partitions."""
        audit_df = self.audit().drop("total_actual")
        if log.isEnabledFor(logging.INFO):
            for leaf in self.leaves.orderBy("min_key").toLocalIterator():
                log.info("leaf %r to %r: %d rows", *leaf)
            log.info("all leaves: %d rows", sum(self.plan.sizes))
        else:
            audit_df = audit_df.where("NOT is_equal")
        partitions = sorted(audit_df.collect())
        for *values, is_equal in partitions:
            level = logging.INFO if is_equal else logging.WARNING
            log.log(level, "partition %d [%r, %r): expected %d, actual %d", *values)
        log.info("all partitions: %d rows", sum(row.actual for row in partitions))

    def _rows(self, now: DataFrame | None) -> DataFrame:
        return filter_match(self._df if now is None else now, self._match)

    def _recounted_leaves(self, df: DataFrame) -> DataFrame:
        cell_index = build_cell_index(self.leaves.select("min_key"))
        keys = df.select(resolve_string_key(df, self._key).alias("key")).dropna()
        # Keys that sort before the first leaf are assigned to that leaf.
        entry_no = expr("int(greatest(cell - 1, 0)) AS entry_no")
        counts = cell_index.locate(keys, col("key"), "cell").groupBy(entry_no).count()
        lower_bounds = cell_index.table().select(entry_no, col("cut").alias("min_key"))
        upper_bounds = lower_bounds.selectExpr(
            "entry_no - 1 AS entry_no", "min_key AS hi"
        )
        return (
            self.leaves.join(lower_bounds, "min_key")
            .join(upper_bounds, "entry_no", "left")
            .join(counts, "entry_no", "left")
            .selectExpr(
                *("entry_no", "min_key", "if(entry_no > 0, min_key, NULL) AS lo", "hi"),
                *("n_rows AS expected", "coalesce(count, 0) AS actual"),
            )
        )
