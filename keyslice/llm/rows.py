"""Helpers for adding result columns to documents while preserving their other columns.

An operator wraps each input row in a struct, so its own column names cannot collide with the
caller's. Results computed separately are joined back on the ``ROW_KEY`` columns, which depend only
on the row's values and are therefore stable across scans and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    nullif,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyslice.llm.arrays import batch_slices, find_run_starts
from keyslice.llm.texts import TextBatch

ROW_KEY = ["id", "digest"]
# Rows with a null id sort last.
_NULL_ID_SENTINEL = 2**63 - 1

# Processing a block takes tens of times its size in memory, and is fastest if that fits in cache.
BLOCK_BYTES = 2**19
_ARROW_BATCH_BYTES = 4_000_000

# Maps column names to NumPy arrays, Arrow arrays or lists of equal length.
Columns = Mapping[str, Any]


def wrap_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return the input as a ``row`` struct, with ``doc_id``, non-null ``text`` and ``ROW_KEY``.

    Rows have the same key if their id, text and ``extra_key_cols`` are equal.
    """
    doc_id = col("doc_id").cast("long")
    text = coalesce("text", lit(""))
    return docs.select(
        struct("*").alias("row"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text, doc_id, *extra_key_cols).alias("digest"),
    )


def unwrap_rows(wrapped_df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Return the original columns, followed by the columns in ``names`` and ``results``."""
    results = {name: col(name) for name in names} | results
    input_cols = (
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in results
    )
    # With a single select, a name in a result's lambda could resolve to an original column.
    computed_df = wrapped_df.select(
        "row", *(expr.alias(f"new_{name}") for name, expr in results.items())
    )
    return computed_df.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(col(f"new_{name}").alias(name) for name in results),
    )


def doc_id_from_key(key_id: Column) -> Column:
    """Convert the ``id`` of a row key back to a nullable ``doc_id``."""
    return nullif(key_id, lit(_NULL_ID_SENTINEL))


def pin(df: DataFrame, *names: str, **exprs: Column) -> DataFrame:
    """Select columns, ensuring that each is evaluated once per row.

    Spark otherwise inlines an expression where its result is used, which may be inside the loop
    of an ``explode`` or a higher-order function.
    """
    fields = [*names, *(expr.alias(name) for name, expr in exprs.items())]
    return df.select(inline_outer(array(struct(*fields))))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap. The setting is not restored, because
    the operators' results are evaluated lazily.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, _ARROW_BATCH_BYTES)


def make_text_udf(
    kernel: Callable[..., Columns], schema: str, block_bytes: int = BLOCK_BYTES
):
    """Build a UDF that takes a text column and any extra columns, and returns a struct.

    ``kernel`` receives each block as a ``TextBatch``, with the matching Arrow slices of the extra
    columns. It returns one value per text for each field of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = (
            kernel(block, *(column[row_slice] for column in extra_cols))
            for row_slice, block in _blocks(texts, block_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Spark may re-evaluate a deterministic UDF for each filter on its result.
    udf = arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    return lambda text, *extra_cols: udf(text.cast("binary"), *extra_cols)


def annotate(
    docs: DataFrame,
    kernel: Callable[[TextBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from each text, without a shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    result_struct = make_text_udf(kernel, schema, block_bytes)(col("text"))
    results = {name: col("found")[name] for name in StructType.fromDDL(schema).names}
    return unwrap_rows(
        wrap_rows(docs).select("row", result_struct.alias("found")), **results
    )


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    *extra_cols: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each block of ``text`` values, producing any number of output rows.

    ``kernel`` receives the same arguments as in ``make_text_udf``.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in _blocks(batch["text"], block_bytes):
                yield _to_record_batch(
                    kernel(block, *(batch[name][row_slice] for name in extra_cols)),
                    arrow_schema,
                )

    return df.select(col("text").cast("binary"), *extra_cols).mapInArrow(
        apply_kernel, schema
    )


def map_groups(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    load_per_call: int,
) -> DataFrame:
    """Repartition by the integer column ``group`` and apply ``kernel`` to batches of whole groups.

    This suits millions of tiny groups, where ``applyInArrow`` would make one call per group. The
    ``load`` column sums to about ``load_per_call`` per call. Callers must keep every group small.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            group_offsets = np.append(
                find_run_starts(batch["group"].to_numpy()), len(batch)
            )
            group_loads = np.add.reduceat(batch["load"].to_numpy(), group_offsets[:-1])
            for group_slice in batch_slices(group_loads, load_per_call):
                group_rows = batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ]
                yield _to_record_batch(kernel(group_rows), arrow_schema)

    return (
        df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(apply_kernel, schema)
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(find_run_starts(batch["group"].to_numpy())[-1])
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _blocks(texts: pa.Array, block_bytes: int) -> Iterator[tuple[slice, TextBatch]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in batch_slices(sizes + 1, block_bytes):
        yield row_slice, TextBatch.of(
            [text or b"" for text in texts[row_slice].to_pylist()]
        )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
