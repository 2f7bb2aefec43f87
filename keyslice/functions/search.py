"""Per-row binary search that stays inside whole-stage code generation.

A range join would compare every row with every range, and a higher-order function would be
interpreted. Here each step of the search is one projection, and Spark fuses them into one loop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType

from keyslice.functions.literals import nested_literal


def with_binary_search(
    df: DataFrame, output_col: str, limit: int, predicate: Callable[[str, int], str]
) -> DataFrame:
    """Add ``output_col`` with the largest integer that satisfies ``predicate``, or 0 if none does.

    Args:
        limit: The search covers all integers up to at least this value.
        predicate: Takes the SQL for a candidate and the bit being tested, and returns a SQL
            condition. It must be monotonic: true up to some value and never true above it.
    """
    df = df.withColumn("__found", lit(0))
    for bit in reversed(range(limit.bit_length())):
        candidate = f"(__found + {1 << bit})"
        df = df.withColumn(
            "__found", expr(f"if({predicate(candidate, bit)}, {candidate}, __found)")
        )
    # The single-row explode blocks predicate pushdown. Pushing a later filter on the result through
    # the steps would inline them all into one exponentially large expression.
    return df.withColumn(output_col, expr("explode(array(__found))")).drop("__found")


def with_rank_in_array(
    df: DataFrame, output_col: str, value: str, array_col: str, max_size: int
) -> DataFrame:
    """Add ``output_col`` with the number of elements in the sorted ``array_col`` <= ``value``.

    Arrays must have at most ``max_size`` elements. The rank is 0 if the value or array is null.
    """
    return with_binary_search(
        df, output_col, max_size, lambda n, _: f"get({array_col}, {n} - 1) <= {value}"
    )


def with_rank_in_cuts(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence[Any]
) -> DataFrame:
    """Add ``output_col`` with the number of sorted ``boundaries`` <= ``value``, or 0 for null."""
    # Each step gets only the boundaries it can probe, so each one is sent to a task only once.
    probes_by_bit = [
        boundaries[(1 << bit) - 1 :: 2 << bit]
        for bit in range(len(boundaries).bit_length())
    ]
    df = df.withColumn("__value", value)
    probes_type = ArrayType(ArrayType(df.schema["__value"].dataType))
    return with_binary_search(
        df.withColumn("__steps", nested_literal(probes_by_bit, probes_type)),
        output_col,
        len(boundaries),
        lambda n, bit: f"get(__steps[{bit}], shiftright({n}, {bit + 1})) <= __value",
    ).drop("__value", "__steps")
