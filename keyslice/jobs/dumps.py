"""Jobs that load the raw JSON export of last year's receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from keyslice.functions.documents import (
    json_decimal,
    json_integer,
    json_string,
    json_utc_time,
)
from keyslice.jobs import sql
from keyslice.jobs.shop import STORE_SLOTS, load_table
from keyslice.plans import Slots
from keyslice.sources import dump
from keyslice.workspace import scratch_folder

# DuckDB also accepts duplicate field names, NaN and trailing commas, which the jobs reject.
_PARSED_LINES_CTE = """parsed AS (
    SELECT line_id, if(json_type(j) = 'OBJECT', j, NULL) AS document
    FROM (SELECT line_id, try_cast(body AS JSON) AS j FROM receipt_dump))"""


def load_dump_by_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines without a string id, range-partition the rest, and report on every line."""
    lines = load_table(spark, folder, "receipt_dump")
    loaded = dump.load_dump_by_ranges(lines, "_id", scratch_folder(spark, "dump"))
    all_lines = loaded.documents.unionByName(loaded.rejected, allowMissingColumns=True)
    return all_lines.selectExpr("line_id", "verdict", "key AS _id", "partition_id")


LOAD_DUMP_BY_RANGES_SQL = f"""
WITH RECURSIVE {_PARSED_LINES_CTE},
judged AS (
    SELECT line_id, CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN coalesce(json_type(document, '$._id'), 'NULL') = 'NULL' THEN 'no_key'
            WHEN json_type(document, '$._id') = 'VARCHAR' THEN 'loaded'
            ELSE 'not_string'
        END AS verdict, if(verdict = 'loaded', json_extract_string(document, '$._id'), NULL) AS _id
    FROM parsed),
{sql.plan_ctes("judged WHERE verdict = 'loaded'", "_id")}
SELECT judged.*, partition_id FROM judged LEFT JOIN plan ON {sql.holds("_id")}
"""


def load_dump_by_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dump's documents for stores 1 to 5. Numeric store ids do not match any slot."""
    lines = load_table(spark, folder, "receipt_dump")
    return dump.load_dump_by_slots(lines, "storeId", Slots(1, 5))


LOAD_DUMP_BY_SLOTS_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT partition_id, key_value, count(line_id) AS n_rows
FROM {sql.slots(1, 5)} LEFT JOIN parsed
    ON json_type(document, '$.storeId') = 'VARCHAR'
    AND json_extract_string(document, '$.storeId') = key_value
GROUP BY ALL
"""


def key_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON types of each field in the dump to find fields that are always strings."""
    return dump.profile_key_types(load_table(spark, folder, "receipt_dump"))


KEY_TYPE_CENSUS_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT field.key AS field_name, count(*) FILTER (type = 'VARCHAR') AS n_string,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (type = 'NULL') AS n_null,
    count(*) FILTER (type IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other,
    (SELECT count(document) FROM parsed) - count(*) AS n_missing,
    (SELECT count(document) FROM parsed) = n_string AS usable
FROM parsed, json_each(document) field GROUP BY field_name
"""


def _extract_store_id(fields: Column) -> Column:
    value = fields["storeId"]
    return coalesce(json_string(value), json_integer(value).cast("string"))


RECEIPT_EXTRACTORS: dict[str, dump.Extractor] = {
    "store_id": _extract_store_id,
    "status": lambda fields: json_string(fields["status"]),
    "amount": lambda fields: json_decimal(fields["amount"], 12, 2),
    "created_at": lambda fields: json_utc_time(fields["createdAt"]),
}


def migrate_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write each receipt's latest version to a typed export partitioned by store, and read it back.

    Numeric store ids are cast to strings so that they can match a slot.
    """
    lines = load_table(spark, folder, "receipt_dump")
    path = scratch_folder(spark, "migration")
    export = dump.migrate_dump(
        lines, "_id", RECEIPT_EXTRACTORS, "store_id", STORE_SLOTS, path
    )
    return export.read().select("_id", "line_id", *RECEIPT_EXTRACTORS, "partition_id")


_JSON_FIELD_TEMPLATE = "if(json_type(document, '$.{0}') IN ({1}), json_extract_string(document, '$.{0}'), NULL)"
_STRING = "'VARCHAR'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

MIGRATE_DUMP_SQL = f"""
WITH {_PARSED_LINES_CTE},
fields AS (
    SELECT line_id, {_JSON_FIELD_TEMPLATE.format("_id", _STRING)} AS _id,
        {_JSON_FIELD_TEMPLATE.format("storeId", _STRING)} AS store_text,
        try_cast({_JSON_FIELD_TEMPLATE.format("storeId", _NUMBER)} AS DOUBLE) AS store_number,
        {_JSON_FIELD_TEMPLATE.format("status", _STRING)} AS status,
        {_JSON_FIELD_TEMPLATE.format("amount", _NUMBER)} AS amount,
        {_JSON_FIELD_TEMPLATE.format("createdAt", _STRING)} AS created
    FROM parsed),
typed AS (
    SELECT _id, line_id,
        coalesce(store_text, try_cast(if(store_number % 1 = 0, store_number, NULL) AS INT)::VARCHAR)
            AS store_id,
        status, try_cast(amount AS DECIMAL(12, 2)) AS amount,
        try_strptime(if(length(created) = 20, created, NULL), '%Y-%m-%dT%H:%M:%SZ') AS created_at
    FROM fields WHERE _id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY _id))
SELECT typed.*, coalesce(partition_id, -1) AS partition_id
FROM typed LEFT JOIN {sql.slots(1, 200)} ON store_id = key_value
"""
