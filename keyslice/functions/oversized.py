"""Fallback parser for JSON lines whose numbers, names, strings or nesting exceed Spark's limits."""

from __future__ import annotations

import json
import re
import sys
from decimal import ROUND_05UP, Context, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, parse_json, transform_values

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON tokens, as defined by RFC 8259.
_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
        |(?P<word>true|false|null)
        |(?P<mark>[^ \t\r\n]))""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_MAX_DIGITS = 38


def parse_oversized_fields(line: Column) -> Column:
    """Parse a strict JSON object into a map of top-level names to variants; null if invalid.

    Nested objects and arrays are validated but returned empty.
    """

    def parse_batch(lines: pa.Array) -> pa.Array:
        value_type = pa.struct({"string": pa.string(), "json": pa.string()})
        fields = [text and _parse_top_level_fields(text) for text in lines.to_pylist()]
        return pa.array(fields, pa.map_(pa.string(), value_type))

    fields = arrow_udf(
        parse_batch, "map<string, struct<string: string, json: string>>"
    )(line)
    return transform_values(
        fields,
        lambda _, v: coalesce(v["string"].cast("variant"), parse_json(v["json"])),
    )


def _parse_top_level_fields(line: str) -> list[tuple[str, dict]] | None:
    """Parse with an explicit stack, because Python's JSON parser also limits nesting depth."""
    fields = []
    bracket_stack = []
    seen_names = []
    expected = "document"
    name = None
    for token in _TOKEN_PATTERN.finditer(line):
        token_type = token.lastgroup
        text = token[token.lastgroup]
        if expected.endswith("or end") and text == bracket_stack[-1]:
            bracket_stack.pop()
            seen_names.pop()
            expected = "comma or end" if bracket_stack else "nothing"
        elif expected.startswith("name") and token_type == "string":
            name = _decode_json_string(text)
            expected = "colon"
            if name in seen_names[-1]:
                return None
            seen_names[-1].add(name)
        elif (expected, text) == ("colon", ":"):
            expected = "value"
        elif (expected, text) == ("comma or end", ","):
            expected = "name" if bracket_stack[-1] == "}" else "value"
        elif (expected, text) == ("document", "{") or expected.startswith("value"):
            if token_type == "mark" and text not in _CLOSING_BRACKETS:
                return None
            if len(bracket_stack) == 1:
                fields.append((name, _shallow_value(token_type, text)))
            expected = {"{": "name or end", "[": "value or end"}.get(
                text, "comma or end"
            )
            if text in _CLOSING_BRACKETS:
                bracket_stack.append(_CLOSING_BRACKETS[text])
                seen_names.append(set())
        else:
            return None
    return fields if expected == "nothing" else None


def _shallow_value(token_type: str, text: str) -> dict[str, str]:
    if token_type == "string":
        return {"string": _decode_json_string(text)}
    if token_type == "number":
        return {"json": _truncate_number(text)}
    return {"json": text + _CLOSING_BRACKETS.get(text, "")}


def _truncate_number(text: str) -> str:
    """Format a number in fixed-point notation with at most 38 digits, unless it is too large.

    ``ROUND_05UP`` ensures that an inexact result never ends in 0 or 5. This avoids double-rounding
    errors when it is later rounded to fewer places, and it is integral only if the input is.
    """
    mantissa, _, exponent = text.lower().partition("e")
    max_exponent = len(mantissa) + _MAX_DIGITS
    number = Decimal(
        f"{mantissa}e{int(max(-max_exponent, min(Decimal(exponent or 0), max_exponent)))}"
    )
    integer_digits = max(number.adjusted() + 1, 1) if number else 1
    if integer_digits > _MAX_DIGITS:
        return repr(float(number)).replace("inf", "1e999")
    quantum = Decimal(f"1e{integer_digits - _MAX_DIGITS}")
    return f"{number.quantize(quantum, ROUND_05UP, Context(_MAX_DIGITS)):f}"


def _decode_json_string(string: str) -> str:
    """Decode a JSON string. A lone surrogate becomes a question mark, as it does in Spark."""
    return json.loads(string).encode(errors="replace").decode()
