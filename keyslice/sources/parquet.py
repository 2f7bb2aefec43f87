"""A Parquet table source with partition pruning.

The table may be a file, a directory, or a partitioned directory. Spark lists and reads it, so it
can be anywhere the session can access. The file listing is a DataFrame rather than a Python list.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    substr,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from keyslice.files import direct_uri, exists, read_json, resolve_path
from keyslice.functions.conditions import Bounds, Condition, Field, field_of
from keyslice.functions.keys import resolve_string_key
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.workspace import limit_listing_tasks

# Metadata directory inside the table. Parquet readers skip names that start with an underscore.
METADATA_DIR = "_keyslice"
LAYOUT_FILE = f"{METADATA_DIR}/layout.json"

# For each period: the regex stripped from a date string to get the partition value, and its interval.
_PERIODS = {
    "year": (r"-\d\d-\d\d$", "1 YEAR"),
    "month": (r"-\d\d$", "1 MONTH"),
    "day": ("$", "1 DAY"),
}
_DAY_SECONDS = 86_400
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class TimeFolders:
    """Partitions like ``name=2025-03`` by the ``year``, ``month`` or ``day`` of a date or timestamp.

    Enables partition pruning for filters on the source column, which Spark cannot infer by itself.
    Timezone-aware timestamps are partitioned in UTC, and null values go to the null partition.
    """

    name: str
    column: str
    period: str = "month"

    def __post_init__(self) -> None:
        if self.period not in _PERIODS:
            raise ValueError(
                f"period must be one of {list(_PERIODS)}, not {self.period!r}"
            )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the time partition column."""
        field = field_of(df, self.column)
        day = field.column.cast("date")
        if field.kind == "timestamp":
            epoch_days = floor(unix_seconds(field.column) / _DAY_SECONDS)
            day = date_from_unix_date(epoch_days.cast("int"))
        suffix_pattern, _ = _PERIODS[self.period]
        return df.withColumn(
            self.name, regexp_replace(day.cast("string"), suffix_pattern, "")
        )

    def bounds(self, field: Field) -> Bounds:
        """Return the source column's bounds implied by the partition value."""

        def start_of_day(day: Column) -> Column:
            if field.kind == "timestamp":
                return timestamp_seconds(unix_date(day).cast("long") * _DAY_SECONDS)
            return day.cast("timestamp_ntz")

        partition_col, (_, interval) = col(self.name), _PERIODS[self.period]
        start = partition_col.cast("string").try_cast("date")
        end = start_of_day(start + expr(f"INTERVAL {interval}")) - expr(
            "INTERVAL 1 MICROSECOND"
        )
        lower = start_of_day(start).cast(field.kind)
        upper = end.cast(field.kind)
        return Bounds(lower, upper, partition_col.isNull(), partition_col.isNotNull())


class ParquetSource:
    """A Parquet table consisting of the files present when it was opened.

    Args:
        schema: The table schema. If neither given nor recorded by ``store_in_key_order``, Spark
            infers it by opening a file from an arbitrary partition.
        time_folders: The time partitioning, if it is not recorded in the table metadata.
        options: Options passed to Spark's reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        *,
        time_folders: TimeFolders | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.options = dict(options or {})
        if exists(spark, f"{path}/{LAYOUT_FILE}"):
            layout = read_json(spark, f"{path}/{LAYOUT_FILE}")
            schema = schema or StructType.fromJson(layout["schema"])
            time_folders = time_folders or (
                layout["folders"] and TimeFolders(**layout["folders"])
            )
        self.time_folders = time_folders
        self._table = self._reader().load(path, "parquet", schema)
        self.schema = self._table.schema

    @cached_property
    def folder_columns(self) -> list[str]:
        """The partition columns, whose values are stored in directory names."""
        scan = self._table._jdf.queryExecution().analyzed().collectLeaves().head()
        return list(scan.relation().partitionSchema().fieldNames())

    def field(self, name: str) -> Field:
        """Resolve a column or nested field. Raise ``TypeError`` if its type is not orderable."""
        return field_of(self._table, name)

    def key_field(self, key: str) -> Field:
        """Resolve a key. Raise ``TypeError`` if it is not a stored string field."""
        resolve_string_key(self._table, key)
        return self.field(key)

    def condition(self, match: MatchCondition) -> Condition:
        """Convert a filter to an expression tree."""
        return Condition.of(self._table, match)

    def rows(self, match: MatchCondition = None) -> DataFrame:
        """Read the matching rows without opening files in pruned partitions."""
        return filter_match(self.rows_near(match), match)

    def rows_near(self, match: MatchCondition) -> DataFrame:
        """Read all rows of the ``files`` left after partition pruning, with no row-level filter."""
        return self._in_folders_for(match, self._table)

    def files(self, match: MatchCondition = None) -> DataFrame:
        """List the files left after partition pruning, without opening them.

        Returns:
            ``uri`` and ``direct_uri``; ``name``, relative to the table root; ``size``; ``modified``,
            in microseconds; and the values of the ``folder_columns``, as ``folder_0`` and so on.
        """
        uri = col("_metadata.file_path")
        root = self._root_uri
        path_suffix = when(uri.startswith(root), substr(uri, lit(len(root) + 1)))
        files_df = self._in_folders_for(match, self._listing).select(
            uri.alias("uri"),
            coalesce(concat(lit(self._direct_root), path_suffix), uri).alias(
                "direct_uri"
            ),
            coalesce(substr(path_suffix, lit(2)), uri).alias("name"),
            col("_metadata.file_size").alias("size"),
            unix_micros("_metadata.file_modification_time").alias("modified"),
            *(
                self._folder_value(column).alias(alias)
                for column, alias in self.folder_aliases
            ),
        )
        # Coalesce because Spark sizes tasks by file size, even though the contents are not read.
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    @property
    def folder_aliases(self) -> list[tuple[str, str]]:
        """Each of the ``folder_columns`` paired with its alias in ``files``."""
        return [(column, f"folder_{n}") for n, column in enumerate(self.folder_columns)]

    def read_files(self, uris: Sequence[str]) -> DataFrame:
        """Read all rows from the given subset of ``files``."""
        reader = self._reader().schema(self.schema)
        if uris and self.folder_columns:
            reader = reader.option("basePath", self.options.get("basePath", self.path))
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris
        )
        with limit_listing_tasks(self.spark, len(uris)):
            return reader.parquet(*escaped_paths)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self.options)

    @cached_property
    def _listing(self) -> DataFrame:
        binary_schema = StructType.fromDDL(_BINARY_FILE_SCHEMA)
        schema = StructType(
            [*binary_schema, *(self.schema[name] for name in self.folder_columns)]
        )
        return self._reader().load(self.path, "binaryFile", schema)

    @cached_property
    def _root_uri(self) -> str:
        """The table's root URI, in the format used by the ``_metadata`` column."""
        file_system, location = resolve_path(self.spark, self.path)
        _, normalized_path = resolve_path(
            self.spark, file_system.makeQualified(location).toString()
        )
        return normalized_path.toUri().toString()

    @cached_property
    def _direct_root(self) -> str:
        return direct_uri(self.spark, self.path)

    def _folder_value(self, column: str) -> Column:
        return Field((column,), self.schema[column].dataType.simpleString()).column

    def _in_folders_for(self, match: MatchCondition, df: DataFrame) -> DataFrame:
        def get_bounds(field: Field) -> Bounds:
            if field.path[0] in self.folder_columns:
                return Bounds.exactly(field.column)
            if self.time_folders and field == field_of(
                self._table, self.time_folders.column
            ):
                return self.time_folders.bounds(field)
            return Bounds.unknown()

        return (
            df.where(self.condition(match).may_hold(get_bounds))
            if self.folder_columns
            else df
        )
