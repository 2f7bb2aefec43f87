"""A Spark data source with one input partition per slice, for more slices than fit a query plan."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from keyslice.sources.footers import FileReader, locate

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The column that holds each row's slice id.
SLICE_COLUMN = "__slice"


@dataclass
class Slice(InputPartition):
    """The key range ``lo <= key < hi``, with its id (``number``) and sort position (``place``)."""

    number: int
    place: int
    lo: str | None
    hi: str | None


@dataclass(frozen=True)
class SliceReader(DataSourceReader):
    """Pushes each slice's bounds and a filter down to Parquet to skip row groups.

    The filter is fixed at construction. Filters from later queries are not pushed down, because
    Spark would reuse the filtered reader for all other queries on the same DataFrame.

    Attributes:
        slices_uri: The URI of a JSON list of the slices.
        files_uri: The URI of the file table, which has the positions of each file's ``first`` and
            ``last`` overlapping slice.
    """

    file_reader: FileReader
    key: tuple[str, ...]
    condition: pc.Expression
    slices_uri: str
    files_uri: str

    def partitions(self) -> list[Slice]:
        """Return the slices ordered by id."""
        file_system, path = locate(self.slices_uri)
        with file_system.open_input_stream(path) as stream:
            return [Slice(*entry) for entry in json.load(stream)]

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        """Look up a slice's files and yield its record batches with ``SLICE_COLUMN`` appended."""
        condition = self.condition & (pc.field(*self.key) >= (partition.lo or ""))
        if partition.hi is not None:
            condition &= pc.field(*self.key) < partition.hi
        file_filter = (pc.field("first") <= partition.place) & (
            pc.field("last") >= partition.place
        )
        file_system, path = locate(self.files_uri)
        slice_id = pa.scalar(partition.number, pa.int32())
        for file_batch in ds.dataset(path, filesystem=file_system).to_batches(
            filter=file_filter
        ):
            for file in file_batch.to_pylist():
                for batch in self.file_reader.read(file, condition):
                    yield batch.append_column(
                        SLICE_COLUMN, pa.repeat(slice_id, len(batch))
                    )

    def as_source(self, format_name: str) -> type[DataSource]:
        """Return a data source class that wraps this reader, to register as ``format_name``."""
        reader = self

        class SlicedParquet(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def reader(self, schema: StructType) -> SliceReader:
                return reader

        return SlicedParquet
