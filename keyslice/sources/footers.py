"""Executor-side reads of Parquet footers and row groups, which Spark's reader does not expose."""

from __future__ import annotations

import json
import operator
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per decoded batch, and read buffer size in bytes per column.
_BATCH_ROWS = 8192
_BUFFER_BYTES = 2**18


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-formatted URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(unquote(uri), safe=":/@"))


def arrow_can_reach(uri: str) -> bool:
    """Check whether Arrow can access a path. It supports fewer schemes and ignores Spark's config."""
    try:
        file_system, path = locate(uri)
        return file_system.get_file_info(path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def describe_row_groups(
    fields: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the footer at each input row's ``direct_uri`` and emit one row per row group.

    Args:
        fields: The output schema: the input columns, ``block_no``, ``n_rows``, and a ``bounds``
            struct holding ``lower``, ``upper`` and ``n_nulls`` under each requested field's name.
    """
    bound_types = {
        field.name: field.type["lower"].type for field in fields.field("bounds").type
    }
    for file in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = locate(file["direct_uri"])
        footer = pq.read_metadata(path, filesystem=file_system)
        names = [footer.schema.column(i).path for i in range(footer.num_columns)]
        column_indices = {
            name: names.index(name) for name in bound_types if names.count(name) == 1
        }
        rows = []
        for block_no, row_group in enumerate(
            map(footer.row_group, range(footer.num_row_groups))
        ):
            bounds = {
                name: _get_chunk_bounds(row_group.column(i), bound_types[name])
                for name, i in column_indices.items()
            }
            rows.append(
                file
                | {"block_no": block_no, "n_rows": row_group.num_rows, "bounds": bounds}
            )
        yield pa.RecordBatch.from_pylist(rows, fields)


@dataclass(frozen=True)
class FileReader:
    """Streams the selected ``columns`` from a table's files.

    Attributes:
        folder_aliases: Pairs of a partition column and its alias in the file listing.
    """

    columns: pa.Schema
    folder_aliases: Sequence[tuple[str, str]]

    def read(
        self, file: Mapping[str, Any], condition: pc.Expression | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Read matching rows from a file's ``direct_uri``, limited to its ``block_numbers`` if set."""
        partition_values = {name: file[alias] for name, alias in self.folder_aliases}
        partition_predicates = (
            pc.field(field.name) == pa.scalar(partition_values[field.name], field.type)
            for field in self.columns
            if partition_values.get(field.name) is not None
        )
        file_system, path = locate(file["direct_uri"])
        fragment = ds.ParquetFileFormat(coerce_int96_timestamp_unit="us").make_fragment(
            path,
            file_system,
            partition_expression=reduce(
                operator.and_, partition_predicates, pc.scalar(True)
            ),
            row_groups=file.get("block_numbers"),
        )
        physical_names = {name.lower(): name for name in fragment.physical_schema.names}
        if any(
            physical_names.get(name.lower(), name) != name
            for name in self.columns.names
        ):
            raise ValueError(f"the schema must spell its columns as {path} does")
        splits = fragment.split_by_row_group(condition, self.columns)
        row_groups = [split.row_groups[0].id for split in splits]
        column_names = [
            name for name in self.columns.names if name.lower() in physical_names
        ]
        for batch in _iter_record_batches(file_system, path, row_groups, column_names):
            columns = [
                _resolve_column(field, batch, partition_values.get(field.name))
                for field in self.columns
            ]
            table = pa.table(
                pa.record_batch(columns, schema=self.columns) if columns else batch
            )
            yield from (
                table if condition is None else table.filter(condition)
            ).to_batches()

    def read_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply ``read`` to each row of a file listing."""
        for batch in batches:
            for file in batch.to_pylist():
                yield from self.read(file)


def _iter_record_batches(
    file_system: FileSystem,
    path: str,
    row_groups: Sequence[int],
    column_names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Decode batches lazily, avoiding the readahead of Arrow's own scanner."""
    options = {"pre_buffer": False, "buffer_size": _BUFFER_BYTES}
    with file_system.open_input_file(path) as source:
        file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us", **options)
        for row_group in row_groups:
            yield from file.iter_batches(
                _BATCH_ROWS, [row_group], column_names, use_threads=False
            )


def _resolve_column(
    field: pa.Field, batch: pa.RecordBatch, partition_value: Any
) -> pa.Array:
    """Build a column from the partition value, falling back to the file's data and then to nulls."""
    if partition_value is not None:
        return pa.repeat(pa.scalar(partition_value, field.type), len(batch))
    if field.name in batch.schema.names:
        return batch[field.name].cast(field.type)
    return pa.nulls(len(batch), field.type)


def decode_text_bounds(lower: bytes, upper: bytes) -> tuple[str, str | None]:
    """Decode UTF-8 bounds, widening any that the writer truncated mid-character."""
    decoded_upper = _decode_valid_prefix(upper)
    if decoded_upper.encode() != upper:
        prefix = decoded_upper.rstrip("\ud7ff\U0010ffff")
        decoded_upper = prefix[:-1] + chr(ord(prefix[-1]) + 1) if prefix else None
    return _decode_valid_prefix(lower), decoded_upper


def _decode_valid_prefix(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError as error:
        return data[: error.start].decode()


def _get_chunk_bounds(
    chunk: pq.ColumnChunkMetaData, data_type: pa.DataType
) -> dict[str, Any]:
    statistics = chunk.statistics
    lower = None
    upper = None
    if statistics is None:
        return {}
    if statistics.has_min_max and _has_matching_time_unit(statistics, data_type):
        if pa.types.is_string(data_type):
            lower, upper = decode_text_bounds(statistics.min_raw, statistics.max_raw)
        elif pa.types.is_temporal(data_type):
            lower = statistics.min_raw
            upper = statistics.max_raw
        else:
            lower, upper = statistics.min, statistics.max
    n_nulls = statistics.null_count if statistics.has_null_count else None
    return {"lower": lower, "upper": upper, "n_nulls": n_nulls}


def _has_matching_time_unit(statistics: pq.Statistics, data_type: pa.DataType) -> bool:
    """Check whether the stored time unit matches the read type. Non-temporal types always match."""
    logical_type = json.loads(statistics.logical_type.to_json())
    if pa.types.is_timestamp(data_type):
        return logical_type.get("timeUnit") == "microseconds"
    return (logical_type["Type"] in ("Date", "Time", "Timestamp")) == pa.types.is_date(
        data_type
    )
