"""Row filters. Each is a simple predicate that Spark can push down to the data source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from keyslice.functions.keys import Key, in_range, resolve_string_key
from keyslice.plans import Slots

MatchCondition = Column | str | None


def filter_match(df: DataFrame, condition: MatchCondition) -> DataFrame:
    """Filter rows by a Column or SQL condition. None keeps all rows.

    Apply this before planning so that ranges are balanced over the rows that will actually be read.
    """
    return df if condition is None else df.where(condition)


def filter_key_range(
    df: DataFrame, key: Key, lo: str | None, hi: str | None
) -> DataFrame:
    """Keep the rows with ``lo <= key < hi``. None means unbounded; null keys never match."""
    return df.where(in_range(resolve_string_key(df, key), lo, hi))


def filter_key_equals(df: DataFrame, key: Key, number: int) -> DataFrame:
    """Keep the rows whose key equals the string representation of ``number``.

    Raises:
        ValueError: if the number is None or not a 32-bit integer.
    """
    return df.where(Slots(number, number).holds(resolve_string_key(df, key), 0))
