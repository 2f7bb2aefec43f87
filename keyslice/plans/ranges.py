"""A partition plan of contiguous key ranges, numbered in key order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from keyslice.functions.keys import Key, in_range, resolve_string_key
from keyslice.functions.literals import create_literal_df
from keyslice.functions.search import with_rank_in_cuts
from keyslice.operators.cells import PagedCellIndex

# Above this total size, cut points are looked up in a DataFrame instead of sent with every task.
MAX_INLINE_CUT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class RangePlan:
    """Range partitioning where partition ``i`` contains ``cuts[i - 1] <= key < cuts[i]``.

    The first and last ranges are open-ended, so keys written after planning still map to exactly
    one partition. A plan built from empty input has no partitions and assigns any later key to 0.

    Attributes:
        cuts: The lower bound of every partition except the first.
        sizes: The row count of each partition at planning time.
        target: The target number of rows per partition.
    """

    cuts: tuple[str, ...] = ()
    sizes: tuple[int, ...] = ()
    target: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "cuts", tuple(self.cuts))
        object.__setattr__(self, "sizes", tuple(self.sizes))
        if len(self.cuts) != max(0, self.count - 1) or list(self.cuts) != sorted(
            self.cuts
        ):
            raise ValueError(
                "a plan needs one cut between every two partitions, in key order"
            )

    @classmethod
    def from_table(cls, table: DataFrame) -> RangePlan:
        """Collect an ungrouped ``plan_ranges`` result (under four rows per task) into a plan."""
        rows = sorted(
            table.select("partition_id", "min_key", "n_rows", "target").collect()
        )
        return cls(
            cuts=tuple(row.min_key for row in rows[1:]),
            sizes=tuple(row.n_rows for row in rows),
            target=rows[0].target if rows else 1,
        )

    @property
    def count(self) -> int:
        """The number of partitions."""
        return len(self.sizes)

    def bounds(self, partition_id: int) -> tuple[str | None, str | None]:
        """Return a partition's ``(lo, hi)``, with ``None`` for an unbounded end."""
        lo = self.cuts[partition_id - 1] if partition_id > 0 else None
        hi = self.cuts[partition_id] if partition_id < len(self.cuts) else None
        return lo, hi

    def holds(self, key: Column, partition_id: int) -> Column:
        """Return the predicate that selects one partition."""
        return in_range(key, *self.bounds(partition_id))

    def label(self, df: DataFrame, key: Key) -> DataFrame:
        """Add ``partition_id``, which is null for null keys. Only very large plans need a join."""
        key_col = resolve_string_key(df, key)
        if sum(len(cut.encode()) + 16 for cut in self.cuts) <= MAX_INLINE_CUT_BYTES:
            ranked_df = with_rank_in_cuts(df, "partition_id", key_col, ("", *self.cuts))
            return ranked_df.withColumn(
                "partition_id", expr("nullif(partition_id, 0) - 1")
            )
        cuts_df = df.sparkSession.createDataFrame(
            enumerate(self.cuts), "place long, cut string"
        )
        located_df = PagedCellIndex(cuts_df).locate(df, key_col, "__partition")
        partition_id = when(key_col.isNotNull(), col("__partition").cast("int"))
        return located_df.withColumn("partition_id", partition_id).drop("__partition")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per partition: ``partition_id``, ``lo``, ``hi`` and ``n_rows``."""
        lower_bounds = (None, *self.cuts)
        upper_bounds = (*self.cuts, None)
        rows = (
            {"partition_id": partition_id, "lo": lo, "hi": hi, "n_rows": size}
            for partition_id, (lo, hi, size) in enumerate(
                zip(lower_bounds, upper_bounds, self.sizes)
            )
        )
        return create_literal_df(
            spark, rows, "partition_id int, lo string, hi string, n_rows bigint"
        )
