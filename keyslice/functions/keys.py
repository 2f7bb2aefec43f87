"""Helpers for validating, building and filtering on partition keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    replace,
    when,
)
from pyspark.sql.types import StringType

Key = str | Column

# Canonical integer format: no plus sign, padding, leading zero or "-0".
PLAIN_INTEGER_PATTERN = r"\A(0|-?[1-9][0-9]*)\z"
_MAX_INT_STRING_LENGTH = len(str(-(2**31)))


def resolve_string_key(df: DataFrame, key: Key) -> Column:
    """Resolve ``key`` (a column name, nested field or expression) and validate its type.

    Raises:
        TypeError: if the key is ``None`` or is not a string with binary (code point) collation.
    """
    if key is None:
        raise TypeError("a partition key is required")
    column = col(key) if isinstance(key, str) else key
    field = df.select(column).schema[0]
    if field.dataType != StringType():
        actual_type = field.dataType.simpleString()
        raise TypeError(
            f"key {field.name} must be a string in code point order, not {actual_type}"
        )
    return column


def compound_key(*parts: Key) -> Column:
    """Encode strings as one non-null composite key that preserves tuple order, nulls first.

    If the last part is unique there are no hot keys, so no partition exceeds the target size.
    """
    # The separator is two NULs. It sorts before any content, where each NUL is escaped as 0x00 0x01.
    escaped = (replace(part, lit("\0"), lit("\0\1")) for part in parts)
    encoded = (coalesce(concat(lit("="), text), lit("")) for text in escaped)
    return concat_ws("\0\0", *encoded)


def in_range(key: Column, lo: str | None, hi: str | None) -> Column:
    """Build a ``lo <= key < hi`` predicate that supports pushdown. ``None`` means unbounded."""
    predicate = key.isNotNull() if lo is None else key >= lo
    return predicate if hi is None else predicate & (key < hi)


def parse_plain_integer(key: Column) -> Column:
    """Parse ``key`` as a 32-bit integer in canonical decimal form; otherwise return null.

    A plain cast would also accept ``'03'``, ``'+3'`` and ``' 3'``, which are distinct keys.
    """
    is_canonical = (octet_length(key) <= _MAX_INT_STRING_LENGTH) & key.rlike(
        PLAIN_INTEGER_PATTERN
    )
    return when(is_canonical, key.try_cast("int"))
