"""Raw dumps with one schemaless JSON document per line.

A key is valid only if it is stored as a JSON string: the number 3 is not the key ``"3"``. Malformed
lines never fail a job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    max_by,
    posexplode_outer,
    struct,
)

from keyslice.functions.documents import json_kind, json_string, with_json_fields
from keyslice.operators.scan import scan_string_ranges
from keyslice.operators.slots import fill_empty_slots
from keyslice.plans import Budget, Slots
from keyslice.sinks.export import Export, VerificationError
from keyslice.sinks.writers import export_slots
from keyslice.workspace import materialize

# Computes a typed column from the map of a document's top-level fields.
Extractor = Callable[[Column], Column]


@dataclass(frozen=True)
class LoadedDump:
    """The raw lines of a dump, each with its validation status in ``verdict``.

    Attributes:
        documents: The valid lines with their ``key``, partitioned by ``partition_id``.
        rejected: The quarantined lines, which are ``malformed``, ``no_key`` or ``not_string``.
    """

    documents: DataFrame
    rejected: DataFrame


def classify_lines(
    lines_df: DataFrame,
    key_field: str,
    text: str = "body",
    columns: Mapping[str, Extractor] | None = None,
) -> DataFrame:
    """Add each line's ``verdict`` and, if it is ``loaded``, the value of ``key_field`` as ``key``.

    Args:
        columns: Additional columns to extract while the document is parsed.
    """
    extracted_cols = {
        name: extract(col("__document")) for name, extract in (columns or {}).items()
    }
    verdict_sql = """CASE
        WHEN __document IS NULL THEN 'malformed'
        WHEN __kind IS NULL OR __kind = 'null' THEN 'no_key'
        WHEN __kind = 'string' THEN 'loaded'
        ELSE 'not_string'
    END"""
    return (
        with_json_fields(lines_df, "__document", text, exact_numbers=bool(columns))
        .withColumns(extracted_cols | {"__value": col("__document")[key_field]})
        .withColumn("__kind", json_kind(col("__value")))
        .withColumn("verdict", expr(verdict_sql))
        .withColumn("key", expr("if(__kind = 'string', string(__value), NULL)"))
        .drop("__document", "__value", "__kind")
    )


def load_dump_by_ranges(
    lines_df: DataFrame,
    key_field: str,
    path: str,
    budget: Budget = Budget(),
    text: str = "body",
) -> LoadedDump:
    """Quarantine lines without a string key and partition the rest into balanced ranges.

    Each line is parsed once and written under ``path``: to ``area=quarantine`` if it is rejected,
    otherwise to ``area=loaded``, from which planning reads only the key column.
    """
    valid_df, rejected_df = _quarantine_rejected_lines(
        classify_lines(lines_df, key_field, text), path
    )
    return LoadedDump(
        scan_string_ranges(valid_df, "key", budget, report=None),
        rejected_df.drop("key"),
    )


def migrate_dump(
    lines_df: DataFrame,
    id_field: str,
    columns: Mapping[str, Extractor],
    key: str,
    slots: Slots,
    path: str,
    text: str = "body",
    order_col: str = "line_id",
) -> Export:
    """Export the latest version of each document, as raw text and typed columns, partitioned by slot.

    The export is written to ``<path>/documents``. Lines that are malformed or lack a string
    ``id_field`` are written to ``<path>/lines/area=quarantine`` with their ``verdict``.

    Args:
        key: The entry in ``columns`` that determines the slot. Unmatched documents go to the remainder.
        order_col: The column whose highest value identifies a document's latest version.

    Raises:
        VerificationError: if the stored, superseded and quarantined counts do not sum to the input count.
    """
    valid_df, rejected_df = _quarantine_rejected_lines(
        classify_lines(lines_df, id_field, text, columns), f"{path}/lines"
    )
    latest_df = materialize(
        valid_df.groupBy(col("key").alias(id_field)).agg(
            max_by(struct(*lines_df.columns, *columns), order_col).alias("last"),
            (count("*") - 1).alias("n_superseded"),
        )
    )
    export = export_slots(
        latest_df.select(id_field, "last.*"), key, slots, f"{path}/documents"
    )
    counts = {
        "stored": export.n_rows,
        "superseded": latest_df.agg(F.sum("n_superseded")).first()[0] or 0,
        "quarantined": rejected_df.count(),
    }
    if sum(counts.values()) != (n_lines := lines_df.count()):
        raise VerificationError(f"{counts} do not add up to {n_lines} lines")
    return export


def load_dump_by_slots(
    lines_df: DataFrame, key_field: str, slots: Slots, text: str = "body"
) -> DataFrame:
    """Count the documents in each slot, as ``number_slots`` does."""
    values_df = with_json_fields(lines_df, "__fields", text).select(
        col("__fields")[key_field].alias("value")
    )
    # Aggregate before assigning slots so Spark does not re-parse each line in the slot expression.
    key_counts_df = values_df.groupBy(json_string(col("value")).alias("key")).count()
    grouped_by_slot = slots.label(key_counts_df, "key").groupBy("partition_id")
    return fill_empty_slots(grouped_by_slot.agg(F.sum("count").alias("n_rows")), slots)


def profile_key_types(lines_df: DataFrame, text: str = "body") -> DataFrame:
    """Count the JSON types of every top-level field to find candidate partition keys.

    Returns:
        ``field_name``; the document counts ``n_string``, ``n_number``, ``n_null``, ``n_other``
        and ``n_missing``; and ``usable``, which is true if the field is a string in every document.
    """
    parsed_df = with_json_fields(lines_df, "__fields", text)
    json_types = ("string", "number", "null", "other")
    type_counts_df = materialize(
        parsed_df.select(
            isnotnull("__fields").alias("is_document"), posexplode_outer("__fields")
        )
        .withColumn("kind", json_kind(col("value")))
        .groupBy(col("key").alias("field_name"))
        .agg(
            *(
                expr(f"count_if(kind = '{json_type}') AS n_{json_type}")
                for json_type in json_types
            ),
            expr("count(*) AS n_present"),
            # Count each document once: on its first field, or on the null row if it has no fields.
            expr("count_if(is_document AND coalesce(pos, 0) = 0) AS n_documents"),
        )
    )
    total_documents = type_counts_df.agg(F.sum("n_documents")).scalar()
    return (
        type_counts_df.dropna(subset="field_name")
        .withColumn("n_missing", total_documents - col("n_present"))
        .withColumn("usable", expr("n_string = n_present AND n_missing = 0"))
        .drop("n_present", "n_documents")
    )


def _quarantine_rejected_lines(
    classified_df: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write classified lines partitioned by ``area``, and return the valid and rejected lines."""
    classified_df = classified_df.withColumn(
        "area", expr("if(verdict = 'loaded', 'loaded', 'quarantine')")
    )
    classified_df.write.partitionBy("area").parquet(path)
    stored_df = classified_df.sparkSession.read.schema(classified_df.schema).parquet(
        path
    )
    is_loaded = col("area") == "loaded"
    return stored_df.where(is_loaded).drop("area"), stored_df.where(~is_loaded).drop(
        "area"
    )
