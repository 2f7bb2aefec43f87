"""Expressions over schemaless JSON documents, stored as Spark variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    get,
    lit,
    map_values,
    octet_length,
    regexp_extract,
    schema_of_variant,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from keyslice.functions.oversized import parse_oversized_fields
from keyslice.workspace import materialize

# Spark's parser rejects 1,000-digit numbers, 1,000 nesting levels, and very long names and strings.
_MAX_SAFE_LINE_BYTES = 1000
# Matches every number that Spark may not parse exactly: those with an exponent or over 38 digits.
_NON_DECIMAL_NUMBER_PATTERN = r":\s*+-?(?:[0-9.]++[eE]|[0-9.]{39})"
_FIELDS_TYPE = "map<string, variant>"


def with_json_fields(
    df: DataFrame, output_col: str, json_col: str, exact_numbers: bool = False
) -> DataFrame:
    """Add ``output_col`` with the top-level fields of each JSON line, or null if it is invalid.

    The column maps case-sensitive field names to variants. The rare lines that may have failed only
    because of Spark's parser limits are materialized separately. Only those lines go through the
    Python fallback parser, which returns nested objects and arrays empty.

    Args:
        exact_numbers: Also use the fallback where Spark rounded a top-level number to a double, so
            that ``json_decimal`` and ``json_integer`` behave as they would at full precision.
    """
    line = col(json_col)
    fields = parse_document(line).cast(_FIELDS_TYPE)
    is_long = octet_length(line) > _MAX_SAFE_LINE_BYTES
    long_object = when(is_long & line.rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), line)
    needs_fallback = long_object.isNotNull() & parse_document(long_object).isNull()
    if exact_numbers:
        values = map_values(
            parse_document(when(line.rlike(_NON_DECIMAL_NUMBER_PATTERN), line)).cast(
                _FIELDS_TYPE
            )
        )
        needs_fallback |= exists(
            values, lambda value: schema_of_variant(value) == "DOUBLE"
        )
    fallback_df = materialize(df.where(needs_fallback))
    if fallback_df.isEmpty():
        return df.withColumn(output_col, fields)
    native_df = df.where(~needs_fallback.eqNullSafe(True)).withColumn(
        output_col, fields
    )
    return native_df.union(
        fallback_df.withColumn(output_col, parse_oversized_fields(line))
    )


def parse_document(text: Column) -> Column:
    """Parse text that is exactly one strict JSON object without repeated names, else give null."""
    # Spark's parser stops after the first value and ignores trailing content. Wrap the text in an
    # array with its own hash as a final sentinel to verify that the whole input was consumed.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    values = wrapped.try_cast("array<variant>")
    is_fully_parsed = get(values, 1).try_cast("string") == sentinel
    is_object = text.rlike(r"\A[ \t\r\n]*\{")
    return get(values, when(is_fully_parsed & is_object, 0))


def json_kind(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``null`` or ``other``; null if missing."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(
            spark_type.isin("BIGINT", "DOUBLE") | spark_type.startswith("DECIMAL"),
            "number",
        )
        .when(spark_type.isNotNull(), "other")
    )


def json_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type, including numbers."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_decimal(value: Column, precision: int, scale: int) -> Column:
    """Cast a JSON number to decimal, rounding half away from zero.

    Returns null for other types and on overflow.
    """
    rounded = to_json(value).try_cast(f"decimal({precision}, {scale})")
    return when(json_kind(value) == "number", rounded)


def json_integer(value: Column) -> Column:
    """Cast an integral JSON number, such as 3 or 3.0, to a 32-bit integer; otherwise null."""
    digits = regexp_extract(to_json(value), r"\A(-?[0-9]+)(\.0*)?\z", 1)
    return digits.try_cast("int")


def json_utc_time(value: Column) -> Column:
    """Parse a valid ``YYYY-MM-DDThh:mm:ssZ`` JSON string as a timestamp; otherwise null."""
    text = json_string(value)
    timestamp_str = regexp_extract(text, r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z", 1)
    return timestamp_str.try_cast("timestamp_ntz")
