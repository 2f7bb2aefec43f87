"""A compact, order-preserving model of a key column's distribution."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from keyslice import files
from keyslice.functions.keys import Key, resolve_string_key
from keyslice.functions.literals import nested_literal
from keyslice.functions.search import with_rank_in_cuts
from keyslice.operators.ordered import sample_quantiles
from keyslice.plans import Budget, RangePlan


@dataclass(frozen=True)
class KeyDistribution:
    """A step function from key to rank, with sampled step boundaries and exact row counts.

    Attributes:
        knots: The lower bound of each step, in ascending order; the first is the empty string.
        ranks: The number of rows below each knot, followed by the total row count.
    """

    knots: list[str]
    ranks: list[int]

    @classmethod
    def fit(cls, df: DataFrame, key: Key, steps: int = 960) -> KeyDistribution:
        """Fit at most ``steps`` steps to the non-null keys, without shuffling the input rows."""
        keys = df.select(resolve_string_key(df, key).alias("key")).dropna()
        knots = sorted({"", *sample_quantiles(keys, col("key"), steps, keys.count())})
        binned_keys = with_rank_in_cuts(keys, "step", col("key"), knots[1:])
        step_counts = dict(binned_keys.groupBy("step").count().collect())
        ranks = accumulate(
            (step_counts.get(step, 0) for step in range(len(knots))), initial=0
        )
        return cls(knots, list(ranks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyDistribution:
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json_atomic(spark, path, asdict(self))

    def route(self, df: DataFrame, key: Key, partitions: int) -> DataFrame:
        """Add ``est_position``, from 0 to 1, and its ``partition_id`` among ``partitions``."""
        key_col = resolve_string_key(df, key)
        total = max(self.ranks[-1], 1)
        midpoints = [
            (lower + upper) / 2 / total for lower, upper in pairwise(self.ranks)
        ]
        position = when(
            key_col.isNotNull(),
            get(nested_literal(midpoints, "array<double>"), "__step"),
        )
        partition_sql = (
            f"if(est_position = 1, {partitions - 1}, int(est_position * {partitions}))"
        )
        return (
            with_rank_in_cuts(df, "__step", key_col, self.knots[1:])
            .withColumn("est_position", position)
            .withColumn("partition_id", expr(partition_sql))
            .drop("__step")
        )

    def plan(self, partitions: int) -> RangePlan:
        """Plan ranges using the knots closest to an even split. Partition sizes are exact."""
        total = self.ranks[-1]
        knot_indices = [
            self._nearest_knot(total * cut / partitions) for cut in range(1, partitions)
        ]
        boundary_ranks = [0, *(self.ranks[i] for i in knot_indices), total]
        return RangePlan(
            cuts=tuple(self.knots[i] for i in knot_indices),
            sizes=tuple(upper - lower for lower, upper in pairwise(boundary_ranks)),
            target=Budget.of_tasks(partitions).target(total),
        )

    def _nearest_knot(self, rank: float) -> int:
        upper_index = bisect_left(self.ranks, rank, hi=len(self.knots) - 1)
        return min(
            max(upper_index - 1, 0),
            upper_index,
            key=lambda i: abs(self.ranks[i] - rank),
        )
