"""Assign keys to the intervals (cells) defined by a table of cut points of any size.

``n`` distinct cuts define cells 0 to ``n``; a key equal to a cut belongs to the cell above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, size, when

from keyslice.functions.literals import create_literal_df
from keyslice.functions.search import with_rank_in_array, with_rank_in_cuts
from keyslice.operators.joins import Lookup
from keyslice.operators.ordered import with_running_aggregates
from keyslice.workspace import materialize

# Cuts are inlined as literals if their count and the size of each cut are within these limits.
MAX_LISTED_CUTS = 20_000
MAX_INLINE_BYTES = 1_000

CUTS_PER_PAGE = 1_000


class InlineCellIndex:
    """Index for a small number of cuts, which each task searches locally."""

    def __init__(self, spark: SparkSession, cuts: list[str]) -> None:
        self._spark, self._cuts = spark, cuts
        self.count = len(cuts) + 1

    def locate(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add the key's cell number as column ``name``. Null keys map to cell 0."""
        return with_rank_in_cuts(df, name, key, self._cuts)

    def table(self) -> DataFrame:
        """Return every ``cell`` except cell 0, with its lower bound as ``cut``."""
        rows = (
            {"cell": cell, "cut": cut} for cell, cut in enumerate(self._cuts, start=1)
        )
        return create_literal_df(self._spark, rows, "cell int, cut string")


class PagedCellIndex:
    """Index for a large number of cuts, stored in a DataFrame as sorted pages.

    A lookup finds the key's page number, joins that page and searches within it.

    Args:
        ranked_cuts: Each ``cut`` with its zero-based rank in key order as ``place``.
    """

    def __init__(self, ranked_cuts: DataFrame) -> None:
        pages = ranked_cuts.groupBy(expr(f"place div {CUTS_PER_PAGE} AS __page")).agg(
            expr("sort_array(collect_list(cut)) AS __cuts")
        )
        self._pages = Lookup(pages, ["__page"], cuts=F.sum(size("__cuts")))
        self._index = build_cell_index(
            self._pages.table.where("__page > 0").selectExpr("__cuts[0]")
        )
        self.count = self._pages.measures["cuts"] + 1

    def locate(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add the key's cell number as column ``name``. Null keys map to cell 0."""
        paged_df = self._pages.attach(self._index.locate(df, key, "__page")).withColumn(
            "__key", key
        )
        return (
            with_rank_in_array(paged_df, "__rank", "__key", "__cuts", CUTS_PER_PAGE)
            .withColumn("__cell", expr(f"__page * {CUTS_PER_PAGE}L + __rank"))
            .drop("__page", "__cuts", "__key", "__rank")
            .withColumnRenamed("__cell", name)
        )

    def table(self) -> DataFrame:
        """Return every ``cell`` except cell 0, with its lower bound as ``cut``."""
        cuts = self._pages.table.selectExpr(
            "__page", "posexplode(__cuts) AS (place, cut)"
        )
        return cuts.selectExpr(f"__page * {CUTS_PER_PAGE} + place + 1 AS cell", "cut")


def build_cell_index(cuts: DataFrame) -> InlineCellIndex | PagedCellIndex:
    """Build an index from a single-column DataFrame of cuts, ignoring nulls and duplicates."""
    cuts = cuts.toDF("cut").dropna()
    inlinable_cut = when(octet_length("cut") <= MAX_INLINE_BYTES, col("cut"))
    collected_cuts = [
        row[0] for row in cuts.select(inlinable_cut).take(MAX_LISTED_CUTS + 1)
    ]
    if len(collected_cuts) > MAX_LISTED_CUTS or None in collected_cuts:
        distinct_cuts = materialize(cuts.distinct())
        return PagedCellIndex(
            with_running_aggregates(distinct_cuts, ["cut"], sums={"place": lit(1)})
        )
    return InlineCellIndex(cuts.sparkSession, sorted(set(collected_cuts)))
