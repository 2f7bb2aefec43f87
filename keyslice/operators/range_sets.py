"""Match rows against user-defined ranges, which may overlap, repeat, be empty or leave gaps.

A range table has a unique ``range_id`` and half-open bounds ``lo`` and ``hi``, where null means
unbounded. The bounds divide the key space into cells, so each range spans whole cells. Rows are
assigned to cells by binary search, which avoids comparing every row with every range.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, expr, lit, when

from keyslice.functions.keys import Key, resolve_string_key
from keyslice.functions.literals import nested_literal
from keyslice.functions.text import fold_case_and_padding
from keyslice.operators.cells import build_cell_index
from keyslice.operators.joins import Lookup
from keyslice.operators.ordered import FEW_ROWS, with_running_aggregates
from keyslice.workspace import materialize

CELL = "__range_cell"


class RangeSet:
    """A range table, indexed once for repeated lookups.

    Attributes:
        table: The ranges: ``range_id``, ``lo`` and ``hi``.
        spans: The ranges with the cells they cover, ``first_cell <= cell < end_cell``.
    """

    def __init__(self, ranges: DataFrame) -> None:
        self.table = ranges.select("range_id", "lo", "hi")
        self._cells = build_cell_index(self.table.select(explode(array("lo", "hi"))))
        spans = self._cells.locate(
            self.table, resolve_string_key(ranges, "lo"), "first_cell"
        )
        spans = self._cells.locate(spans, resolve_string_key(ranges, "hi"), "end_cell")
        end_cell_sql = (
            f"greatest(first_cell, if(hi IS NULL, {self._cells.count}, end_cell))"
        )
        self.spans = spans.withColumn("end_cell", expr(end_cell_sql))

    @cached_property
    def size(self) -> int:
        """The number of ranges."""
        return self.table.count()

    def locate(self, df: DataFrame, key: Key) -> DataFrame:
        """Add the ``CELL`` column, which is null for null keys."""
        key_col = resolve_string_key(df, key)
        located_df = self._cells.locate(df, key_col, CELL)
        return located_df.withColumn(CELL, when(key_col.isNotNull(), col(CELL)))

    def assign(self, located_df: DataFrame) -> DataFrame:
        """Return each row from ``locate`` once per matching range, with its ``range_id``."""
        run_lookup = Lookup(
            self._runs(), ["__width", "__run"], widths=collect_set("__width")
        )
        # Each cell belongs to one run per width. Disjoint ranges only produce runs of width 1.
        widths = explode(
            nested_literal(sorted(run_lookup.measures["widths"]), "array<bigint>")
        )
        probe_df = located_df.withColumn("__width", widths)
        probe_df = probe_df.withColumn("__run", expr(f"{CELL} div __width"))
        return run_lookup.attach(probe_df).drop(CELL, "__width", "__run")

    def cover(self, df: DataFrame, key: Key) -> DataFrame:
        """Add each row's matching range count, ``n_ranges``, and lowest matching ``range_id``."""
        coverage_df = self._coverage.attach(self.locate(df, key), "left")
        return coverage_df.fillna({"n_ranges": 0}).drop(CELL)

    def count(self, located_df: DataFrame, weight: str = "1") -> DataFrame:
        """Return each range with ``n_rows``, the total ``weight`` of its rows in ``located_df``.

        Each total is the difference between the prefix sums at the end and start of the range,
        so overlapping ranges add no extra cost.
        """
        cell_weights = (
            located_df.groupBy(CELL).agg(expr(f"sum({weight}) AS weight")).dropna()
        )
        endpoints = self.spans.select(
            *self.table.columns,
            expr(f"stack(2, first_cell, -1, end_cell, 1) AS ({CELL}, sign)"),
        )
        events = endpoints.unionByName(cell_weights, allowMissingColumns=True)
        max_events = 2 * self.size + self._cells.count
        if max_events > FEW_ROWS:
            # Large event tables are read several times, so materialize to avoid input rescans.
            events = materialize(events)
        # Endpoints have a null weight, so they sort before the weight row of the same cell.
        events = with_running_aggregates(
            events, [CELL, "weight"], sums={"before": col("weight")}, at_most=max_events
        )
        return (
            events.dropna(subset="sign")
            .groupBy(*self.table.columns)
            .agg(expr("sum(sign * before) AS n_rows"))
        )

    def _runs(self) -> DataFrame:
        """Decompose each span into aligned runs of 1, 2, 4, ... cells, at most two per width.

        Enumerating individual cells would be quadratic for heavily overlapping ranges.
        """
        widths = [1 << level for level in range(self._cells.count.bit_length())]
        # Runs a to b - 1 lie within the span. Keep those that cannot be merged into a wider run.
        unpaired_runs_sql = (
            "stack(2, if(a % 2 = 1, a, NULL), if(b % 2 = 1, b - 1, NULL))"
        )
        return (
            self.spans.withColumn(
                "width", explode(nested_literal(widths, "array<bigint>"))
            )
            .selectExpr(
                "*",
                "(first_cell + width - 1) div width AS a",
                "end_cell div width AS b",
            )
            .where("a < b")
            .selectExpr("range_id", "width AS __width", f"{unpaired_runs_sql} AS __run")
            .dropna(subset="__run")
        )

    @cached_property
    def _coverage(self) -> Lookup:
        """A lookup of each cell's range count and lowest range ID, pre-aggregated by run."""
        min_range_id = F.min("range_id").alias("range_id")
        cells = expr("explode(sequence(__run * __width, (__run + 1) * __width - 1))")
        cell_coverage = (
            self._runs()
            .groupBy("__width", "__run")
            .agg(F.count("*").alias("n_ranges"), min_range_id)
            .withColumn(CELL, cells)
            .groupBy(CELL)
            .agg(F.sum("n_ranges").alias("n_ranges"), min_range_id)
        )
        return Lookup(cell_coverage, [CELL])


def assign_ranges(df: DataFrame, key: Key, ranges: DataFrame) -> DataFrame:
    """Return each row once per matching range, with its ``range_id``. Drop unmatched rows."""
    range_set = RangeSet(ranges)
    return range_set.assign(range_set.locate(df, key))


def range_counts(df: DataFrame, key: Key, ranges: DataFrame) -> DataFrame:
    """Return ``range_id``, ``lo``, ``hi`` and ``n_rows`` for every range, including empty ones."""
    range_set = RangeSet(ranges)
    return range_set.count(range_set.locate(df, key))


def range_report(df: DataFrame, key: Key, ranges: DataFrame) -> DataFrame:
    """Return ``range_counts`` with ``range_no`` (the index in key order) and ``total_rows``."""
    range_set = RangeSet(ranges)
    counts = materialize(range_set.count(range_set.locate(df, key)))
    ranked_df = with_running_aggregates(
        counts, ["lo", "range_id"], sums={"range_no": lit(1)}, at_most=range_set.size
    )
    total_rows = counts.agg(F.sum("n_rows")).scalar().alias("total_rows")
    return ranked_df.select(
        "range_id", col("range_no").cast("int"), "lo", "hi", "n_rows", total_rows
    )


def find_coverage_violations(df: DataFrame, key: Key, ranges: DataFrame) -> DataFrame:
    """Return the rows that match no range or multiple ranges, with their ``n_ranges``."""
    return RangeSet(ranges).cover(df, key).where("n_ranges != 1").drop("range_id")


def compare_collations(df: DataFrame, key: Key, ranges: DataFrame) -> DataFrame:
    """Report how each range's rows change under a collation that ignores case and trailing spaces.

    Returns:
        ``range_id``; ``n_exact`` and ``n_loose``, the row counts under exact and normalized
        comparison; and ``n_lost`` and ``n_gained``, the rows that normalization removes and adds.
    """
    normalized_bounds = {
        bound: fold_case_and_padding(col(bound)) for bound in ("lo", "hi")
    }
    exact_ranges = RangeSet(ranges)
    normalized_ranges = RangeSet(ranges.withColumns(normalized_bounds))
    located_df = normalized_ranges.locate(
        df, fold_case_and_padding(resolve_string_key(df, key))
    )
    located_df = exact_ranges.locate(
        located_df.withColumnRenamed(CELL, "loose_cell"), key
    )
    cell_pair_counts = materialize(located_df.groupBy(CELL, "loose_cell").count())

    in_span_sql = "loose_cell >= first_cell AND loose_cell < end_cell"
    exact_counts = (
        exact_ranges.assign(cell_pair_counts)
        .join(normalized_ranges.spans, "range_id")
        .groupBy("range_id")
        .agg(
            expr("sum(count) AS n_exact"),
            expr(f"sum(if({in_span_sql}, count, 0)) AS n_both"),
        )
    )
    return (
        normalized_ranges.count(
            cell_pair_counts.withColumn(CELL, col("loose_cell")), weight="count"
        )
        .join(exact_counts, "range_id", "left")
        .fillna(0)
        .selectExpr(
            "range_id",
            "n_exact",
            "n_rows AS n_loose",
            "n_exact - n_both AS n_lost",
            "n_rows - n_both AS n_gained",
        )
    )
