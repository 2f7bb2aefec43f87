"""String expressions that operate on Unicode code points."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    expr,
    length,
    lit,
    lpad,
    rtrim,
    translate,
    unhex,
    when,
)

# The maximum Unicode code point, and the surrogate range, which contains no valid characters.
MAX_CODE_POINT = 0x10FFFF
FIRST_SURROGATE, LAST_SURROGATE = 0xD800, 0xDFFF


def from_code_point(code_point: Column) -> Column:
    """Return the character for a code point. Spark's built-in ``char`` only goes up to 255."""
    # Prepend a byte order mark: the decoder strips one, and would otherwise drop U+FEFF itself.
    hex_with_bom = concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))
    return decode(unhex(hex_with_bom), "UTF-32")


def key_upper_bound(key: Column) -> Column:
    """Return the successor of the first character of ``key``.

    This is an exclusive upper bound for all strings up to ``key``. The result is null (unbounded)
    if the key is empty or starts with the maximum code point.
    """
    next_code_point = F.ascii(key) + 1
    valid_code_point = when(
        next_code_point == FIRST_SURROGATE, LAST_SURROGATE + 1
    ).otherwise(next_code_point)
    return when(
        (key != "") & (next_code_point <= MAX_CODE_POINT),
        from_code_point(valid_code_point),
    )


def prefix_upper_bound(prefix: Column) -> Column:
    """Return the smallest string greater than all strings with ``prefix``; null if none exists."""
    trimmed = rtrim(prefix, lit(chr(MAX_CODE_POINT)))
    return concat(
        F.left(trimmed, length(trimmed) - 1), key_upper_bound(F.right(trimmed, lit(1)))
    )


def common_prefix_length_sql(left: str, right: str) -> str:
    """Return SQL for two strings' common prefix length in code points; null if either is null.

    The expression is a binary search. It is returned as SQL text so it also works in SQL lambdas.
    """
    candidate = "found + shiftleft(1, bit)"
    return f"""aggregate(
        sequence(length(bin(octet_length({right}))) - 1, 0),
        0,
        (found, bit) -> if(startswith({left}, left({right}, {candidate})), {candidate}, found),
        found -> if({left} IS NULL, NULL, least(found, length({right}))))"""


def longest_common_prefix(left: str, right: str) -> Column:
    """Return the longest common prefix of the two named columns."""
    return expr(f"left({left}, {common_prefix_length_sql(left, right)})")


def fold_case_and_padding(text: Column) -> Column:
    """Lowercase A-Z and trim trailing spaces, like a case-insensitive PAD SPACE collation."""
    return rtrim(translate(text, string.ascii_uppercase, string.ascii_lowercase))
