"""Cost estimates for a pushdown read, computed from source statistics before any slice is read.

A slice's task reads every block whose key bounds overlap the slice. If the data is sorted by key,
most rows are read once. If unsorted, each row is read once per slice and a shuffle is far cheaper.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from keyslice.functions.literals import create_literal_df
from keyslice.operators.filters import MatchCondition
from keyslice.operators.ordered import with_running_aggregates
from keyslice.plans import Plan
from keyslice.sources.blocks import BlockIndex
from keyslice.sources.parquet import ParquetSource
from keyslice.sources.pushed import get_slice_ids_in_key_order, prune_to_slices

# A shuffled row is read from the source, written, and read again.
SHUFFLE_AMPLIFICATION = 3


class ReadCosts:
    """Estimates the cost of ``scan_pushed`` with the same arguments from the blocks it cannot skip.

    Only the first and last slice of each block are tracked, so the work is O(blocks + slices)
    rather than O(blocks * slices). When blocks are whole files, the costs are upper bounds.
    """

    def __init__(
        self, source: ParquetSource, key: str, plan: Plan, match: MatchCondition = None
    ) -> None:
        key_field = source.key_field(key)
        condition = source.condition(match)
        index = BlockIndex(source, {key_field, *condition.fields}, match)
        key_bounds = index.bounds(key_field)
        blocks_df = index.table.where(
            key_bounds.may_have_values & condition.may_hold(index.bounds)
        )
        bound_cols = coalesce(key_bounds.lower, lit("")).alias(
            "lower"
        ), key_bounds.upper.alias("upper")
        self._plan = plan
        self._blocks = prune_to_slices(blocks_df.select("n_rows", *bound_cols), plan)

    @cached_property
    def amplification(self) -> float:
        """The average number of tasks that read each scanned row, or 1 if no rows are scanned."""
        reads_per_row = expr(
            "try_divide(sum(double(n_rows) * (last - first + 1)), sum(n_rows))"
        )
        return self._blocks.agg(reads_per_row).first()[0] or 1.0

    @property
    def beats_a_shuffle(self) -> bool:
        """Whether the pushdown read costs no more row I/O than a single scan plus a shuffle."""
        return self.amplification <= SHUFFLE_AMPLIFICATION

    def per_slice(self) -> DataFrame:
        """Return the estimated ``n_blocks`` and ``rows_read`` for each ``partition_id``."""
        deltas_df = (
            self._blocks.selectExpr(
                "n_rows", "stack(2, first, 1, last + 1, -1) AS (place, step)"
            )
            .groupBy("place")
            .agg(
                F.sum("step").alias("more_blocks"),
                expr("sum(step * n_rows) AS more_rows"),
            )
        )
        indexed_slice_ids = enumerate(get_slice_ids_in_key_order(self._plan))
        slices_df = create_literal_df(
            deltas_df.sparkSession,
            (
                {"place": index, "partition_id": slice_id}
                for index, slice_id in indexed_slice_ids
            ),
            "place int, partition_id int",
        )
        # Delta rows have a null partition_id, so they sort before the slice at the same position.
        running_totals_df = with_running_aggregates(
            deltas_df.unionByName(slices_df, allowMissingColumns=True),
            ["place", "partition_id"],
            sums={"n_blocks": col("more_blocks"), "rows_read": col("more_rows")},
            at_most=2 * self._plan.count + 1,
        )
        return running_totals_df.select(
            "partition_id", "n_blocks", "rows_read"
        ).dropna()
