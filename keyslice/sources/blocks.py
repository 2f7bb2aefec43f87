"""A block-level index of a source, with row counts and min/max statistics for selected fields.

A *block* is a Parquet row group, whose statistics tasks read from the file footer using Arrow. On
storage that only Spark can access, a block is a whole file instead, and computing the statistics
takes one scan of the fields. Results derived from the index are the same in both cases.

``record_blocks`` persists the statistics in the table's metadata, so later jobs collect them only
for new or modified files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    every,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyslice.files import Journal, exists
from keyslice.functions.conditions import Bounds, Field
from keyslice.operators.filters import MatchCondition
from keyslice.sources.footers import FileReader, arrow_can_reach, describe_row_groups
from keyslice.sources.parquet import METADATA_DIR, ParquetSource
from keyslice.workspace import limit_listing_tasks, materialize

# A file's persisted statistics are valid only while these columns are unchanged.
FILE_IDENTITY = ["name", "size", "modified"]

# Large files are split across tasks in spans of this many row groups.
_BLOCKS_PER_SPAN = 32

_BLOCKS_DIR = f"{METADATA_DIR}/blocks"
_KEY_BOUNDS_DIR = f"{METADATA_DIR}/key_bounds"
_KEY_BOUNDS_SCHEMA = """
    name string, size long, modified long, key string, lower string, upper string, has_keys boolean
"""


class BlockIndex:
    """An index of the blocks in the folders that remain after partition pruning.

    Args:
        files: The subset of ``source.files(match)`` to index. Defaults to all of them.

    Attributes:
        table: One row per block, with the columns of ``source.files``, ``block_no``, ``n_rows``,
            the statistics that ``bounds`` reads, and ``is_recorded`` (whether they are persisted).
        has_row_groups: Whether the blocks are row groups rather than whole files.
    """

    def __init__(
        self,
        source: ParquetSource,
        fields: Collection[Field],
        match: MatchCondition = None,
        files: DataFrame | None = None,
    ) -> None:
        self._source = source
        files = source.files(match) if files is None else files
        self.has_row_groups = any(
            arrow_can_reach(file.direct_uri) for file in files.take(1)
        )
        self._records = _BlockMetadataStore(source, fields, self.has_row_groups)

        def compute_stats(files_df: DataFrame) -> DataFrame:
            if self.has_row_groups:
                return _block_stats_from_footers(fields, files_df)
            return _block_stats_from_rows(fields, files_df, source.rows_near(match))

        if (recorded_df := self._records.read()) is None:
            blocks_df = compute_stats(files).withColumn("is_recorded", lit(False))
        else:
            existing_stats_df = files.join(recorded_df, FILE_IDENTITY).withColumn(
                "is_recorded", lit(True)
            )
            new_stats_df = compute_stats(
                files.join(recorded_df, FILE_IDENTITY, "left_anti")
            )
            blocks_df = existing_stats_df.unionByName(
                new_stats_df.withColumn("is_recorded", lit(False))
            )
        self.table = materialize(blocks_df)

    def record(self) -> int:
        """Persist the statistics that were missing at indexing time and return the block count."""
        new_stats_df = self.table.where("NOT is_recorded")
        if n_blocks := new_stats_df.count():
            self._records.add(new_stats_df)
        return n_blocks

    def bounds(self, field: Field) -> Bounds:
        """Return a field's per-block bounds as column expressions over ``table``."""
        if alias := dict(self._source.folder_aliases).get(field.path[0]):
            return Bounds.exactly(col(alias))
        return _stored_bounds(field)

    def read(self, blocks_df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Read the given top-level columns of the blocks in ``blocks_df``, a subset of ``table``."""
        source = self._source
        schema = StructType([field for field in source.schema if field.name in columns])
        if not self.has_row_groups:
            uris = [uri for (uri,) in blocks_df.select("uri").toLocalIterator()]
            return source.read_files(uris).drop(
                *set(source.schema.names) - set(columns)
            )
        partition_columns = (alias for _, alias in source.folder_aliases)
        span_keys = [
            "direct_uri",
            *partition_columns,
            floor(col("block_no") / _BLOCKS_PER_SPAN),
        ]
        # Without an explicit count, AQE would coalesce these tiny but expensive partitions.
        n_partitions = int(source.spark.conf.get("spark.sql.shuffle.partitions"))
        spans = blocks_df.repartition(n_partitions, *span_keys).groupBy(*span_keys)
        spans = spans.agg(sort_array(collect_list("block_no")).alias("block_numbers"))
        reader = FileReader(to_arrow_schema(schema), source.folder_aliases)
        return spans.mapInArrow(reader.read_all, schema)


def record_blocks(source: ParquetSource, columns: Collection[str]) -> int:
    """Persist block statistics for new or modified files and return the number of blocks recorded.

    Statistics queries and pushdown reads use these records if ``columns`` includes their key and
    all their filter fields. Run this after appends, one job at a time. An interrupted run commits
    nothing.

    Raises:
        TypeError: if a column is not a stored field of an orderable type.
    """
    return BlockIndex(source, {source.field(column) for column in columns}).record()


class _BlockMetadataStore:
    """A table's batches of block statistics. A batch is visible once committed to the journal."""

    def __init__(
        self, source: ParquetSource, fields: Collection[Field], has_row_groups: bool
    ) -> None:
        self._spark, self._fields = source.spark, fields
        self._folder = (
            f"{source.path}/{_BLOCKS_DIR}/{'row_groups' if has_row_groups else 'files'}"
        )
        self._journal = Journal(source.spark, self._folder)
        self._kinds = {field.name: field.kind for field in fields}

    def read(self) -> DataFrame | None:
        """Return deduplicated statistics from batches covering all fields, or None if none do."""
        entries = map(self._journal.read, range(self._journal.last_number() + 1))
        matching_entries = (
            entry for entry in entries if self._kinds.items() <= entry["fields"].items()
        )
        if not (
            paths := [f"{self._folder}/{entry['batch']}" for entry in matching_entries]
        ):
            return None
        identity_schema = StructType.fromDDL("name string, size long, modified long")
        with limit_listing_tasks(self._spark, len(paths)):
            blocks_df = self._spark.read.schema(
                _block_schema(self._fields, identity_schema)
            ).parquet(*paths)
        return blocks_df.dropDuplicates([*FILE_IDENTITY, "block_no"])

    def add(self, blocks_df: DataFrame) -> None:
        """Write and commit a new batch of block statistics."""
        batch = f"batch-{uuid.uuid4().hex}"
        version = self._journal.last_number() + 1
        stats_df = blocks_df.select(*FILE_IDENTITY, "block_no", "n_rows", "bounds")
        stats_df.hint("rebalance").write.parquet(f"{self._folder}/{batch}")
        self._journal.publish(version, {"batch": batch, "fields": self._kinds})


def file_key_bounds(
    source: ParquetSource, key: str, match: MatchCondition = None
) -> DataFrame:
    """Return the files that may contain matching keys, with their ``lower`` and ``upper`` bounds.

    The bounds come from ``record_key_bounds``, falling back to a ``BlockIndex`` for files without
    a valid record. A null ``upper`` means unbounded.
    """
    key_field = source.key_field(key)
    condition = source.condition(match)
    files = source.files(match)
    joined_df = materialize(
        files.join(_read_recorded_bounds(source, key_field), FILE_IDENTITY, "left")
    )
    bounds_df = joined_df.where("has_keys").select(*files.columns, "lower", "upper")
    if not (
        unrecorded_df := joined_df.where("has_keys IS NULL").select(*files.columns)
    ).isEmpty():
        index = BlockIndex(source, {key_field, *condition.fields}, match, unrecorded_df)
        key_bounds = index.bounds(key_field)
        blocks_df = index.table.where(
            key_bounds.may_have_values & condition.may_hold(index.bounds)
        )
        lower = F.min(coalesce(key_bounds.lower, lit("")))
        upper = when(every(key_bounds.upper.isNotNull()), F.max(key_bounds.upper))
        bounds_df = bounds_df.union(blocks_df.groupBy(*files.columns).agg(lower, upper))
    return bounds_df


def record_key_bounds(source: ParquetSource, key: str) -> None:
    """Compute the min and max key of each new file and persist them in the table's metadata."""
    key_field = source.key_field(key)
    new_files_df = source.files().join(
        _read_recorded_bounds(source, key_field), FILE_IDENTITY, "left_anti"
    )
    key_bounds = _stored_bounds(key_field)
    stats_df = _block_stats_from_rows([key_field], new_files_df, source.rows()).select(
        *FILE_IDENTITY,
        lit(key_field.name),
        key_bounds.lower,
        key_bounds.upper,
        key_bounds.may_have_values,
    )
    bounds_df = stats_df.toDF(*StructType.fromDDL(_KEY_BOUNDS_SCHEMA).names)
    bounds_df.write.mode("append").parquet(f"{source.path}/{_KEY_BOUNDS_DIR}")


def _read_recorded_bounds(source: ParquetSource, key: Field) -> DataFrame:
    path = f"{source.path}/{_KEY_BOUNDS_DIR}"
    reader = source.spark.read.schema(_KEY_BOUNDS_SCHEMA)
    bounds_df = (
        reader.parquet(path)
        if exists(source.spark, path)
        else reader.parquet().limit(0)
    )
    return bounds_df.where(col("key") == key.name).drop("key")


def _stored_bounds(field: Field) -> Bounds:
    stats = col("bounds")[field.name]
    may_have_values = coalesce(stats["n_nulls"], lit(0)) < col("n_rows")
    return Bounds(
        stats["lower"], stats["upper"], ~stats["n_nulls"].eqNullSafe(0), may_have_values
    )


def _block_schema(fields: Collection[Field], file_schema: StructType) -> StructType:
    bounds_schema = StructType()
    for field in fields:
        min_max_schema = (
            StructType().add("lower", field.data_type).add("upper", field.data_type)
        )
        bounds_schema.add(field.name, min_max_schema.add("n_nulls", "long"))
    schema = file_schema.toNullable().add("block_no", "integer").add("n_rows", "long")
    return schema.add("bounds", bounds_schema)


def _block_stats_from_footers(fields: Collection[Field], files: DataFrame) -> DataFrame:
    schema = _block_schema(fields, files.schema)
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "uri"
    )
    return repartitioned_df.mapInArrow(
        partial(describe_row_groups, to_arrow_schema(schema)), schema
    )


def _block_stats_from_rows(
    fields: Collection[Field], files: DataFrame, df: DataFrame
) -> DataFrame:
    """Compute per-file statistics from ``df``, skipping files older than everything in ``files``."""
    min_modified = timestamp_micros(
        lit(files.agg(F.min("modified")).first()[0]).cast("long")
    )
    bounds = (
        struct(
            F.min(field.column).alias("lower"),
            F.max(field.column).alias("upper"),
            count_if(field.column.isNull()).alias("n_nulls"),
        ).alias(field.name)
        for field in fields
    )
    stats_df = (
        df.where(col("_metadata.file_modification_time") >= min_modified)
        .groupBy(col("_metadata.file_path").alias("uri"))
        .agg(
            expr("0 block_no"), expr("count(*) n_rows"), struct(*bounds).alias("bounds")
        )
    )
    return files.join(stats_df, "uri", "left").fillna({"block_no": 0, "n_rows": 0})
