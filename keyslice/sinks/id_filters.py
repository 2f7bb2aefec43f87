"""Per-file Bloom filters on the ids of an export, stored as a table alongside the data.

Min/max bounds prune few files when ids are random, because every run then has a file whose bounds
cover any given id. Bloom filters test membership using about four bytes per id, with a false
positive rate of about one in a million and no false negatives.

Each filter is split into *pages* of one bitmap each, and an id hashes to a single page. A filter is
therefore never fully loaded into memory: it is built with an aggregation and probed with a join,
both using only built-in expressions.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, xxhash64

from keyslice.functions.literals import create_literal_df
from keyslice.operators.joins import Lookup
from keyslice.operators.range_sets import assign_ranges, range_counts
from keyslice.sinks.export import Export
from keyslice.sinks.manifest import Folder
from keyslice.workspace import materialize

# Spark's bitmaps have 2**15 bits, which gives 32 bits per id.
IDS_PER_PAGE = 1024
_BIT_POSITION_EXPRS = [
    f"(shiftright(xxhash64(id, {n // 4}), {n % 4 * 15}) & 32767)" for n in range(12)
]
_PAGE_NO_EXPR = "pmod(xxhash64(id), n_pages) AS page_no"
_IS_BIT_SET_SQL = "getbit(int(conv(hex(substr(bitmap, int({0} div 8) + 1, 1)), 16, 10)), int({0} % 8)) = 1"

_FILES_SCHEMA = (
    "file string, table string, n_ids long, n_pages long, lo string, hi string"
)
_PAGES_SCHEMA = "file_hash long, page_no long, bitmap binary"


class IdBloomFilters:
    """Bloom filters for an export's files. A file without one may contain any id in its bounds."""

    def __init__(self, export: Export) -> None:
        self._export = export

    def build(self, new_folders: Sequence[Folder]) -> dict[str, str]:
        """Write filters for new folders and return progress entries that register them on commit.

        Also backfills filters for committed folders that have none.
        """
        export = self._export
        folders = [
            *new_folders,
            *(folder for folder in export.folders if not self._table_of(folder)),
        ]
        if not folders:
            return {}
        file_lookup = Lookup(
            self._files(folders).select("file", "file_hash", "n_pages"), ["file"]
        )
        pages_df = (
            file_lookup.attach(export.ids_by_file(folders).dropna())
            .selectExpr(
                "file_hash",
                _PAGE_NO_EXPR,
                f"explode(array({', '.join(_BIT_POSITION_EXPRS)})) AS bit",
            )
            .groupBy("file_hash", "page_no")
            .agg(bitmap_construct_agg("bit").alias("bitmap"))
        )
        table = f"id_filters/{uuid.uuid4().hex}"
        pages_df.write.parquet(f"{export.path}/{table}")
        return {_progress_name(folder): table for folder in folders}

    def files_admitting(self, ids: DataFrame) -> list[Folder]:
        """Prune the folders to files that may contain any id in the single-column ``ids``.

        The ids within each file's bounds are counted first. If there are at least as many as the
        file has rows, scanning it is cheaper than probing its filter, so it is kept without
        probing. This keeps the number of probes below the number of stored ids, however many files
        overlap.
        """
        folders = self._export.folders
        ids = ids.toDF("id")
        if not folders:
            return []
        files = self._files(folders)
        ranges_df = files.selectExpr(
            "struct(* EXCEPT (lo, hi)) AS range_id", "lo", "hi"
        )
        counts_df = materialize(range_counts(ids, "id", ranges_df))
        selected_df = counts_df.where(
            "n_rows >= range_id.n_ids OR n_rows > 0 AND range_id.table IS NULL"
        )
        selected_df = selected_df.select("range_id.file")
        to_probe_df = counts_df.where(
            "n_rows BETWEEN 1 AND range_id.n_ids - 1 AND range_id.table > ''"
        )
        if tables := to_probe_df.select("range_id.table").distinct().collect():
            paths = (f"{self._export.path}/{table}" for (table,) in tables)
            matches_df = _probe(
                ids,
                to_probe_df,
                self._export.spark.read.schema(_PAGES_SCHEMA).parquet(*paths),
            )
            selected_df = selected_df.union(
                files.join(matches_df, "file_hash").select("file")
            )
        selected_paths = {path for (path,) in selected_df.collect()}
        pruned = (
            f.only(lambda file: f"{f.name}/{file.name}" in selected_paths)
            for f in folders
        )
        return [folder for folder in pruned if folder.files]

    def _table_of(self, folder: Folder) -> str | None:
        return self._export.progress.get(_progress_name(folder))

    def _files(self, folders: Sequence[Folder]) -> DataFrame:
        file_stats = (
            {
                "file": f"{folder.name}/{file.name}",
                "table": self._table_of(folder),
                "n_ids": file.n_rows,
                "n_pages": math.ceil(file.n_rows / IDS_PER_PAGE),
                "lo": file.min_id,
                "hi": file.max_id + "\0",
            }
            for folder in folders
            for file in folder.files
            if file.min_id is not None
        )
        # A hash collision between two files can only cause extra false positives.
        files = create_literal_df(self._export.spark, file_stats, _FILES_SCHEMA)
        return files.withColumn("file_hash", xxhash64("file"))


def _probe(ids: DataFrame, files: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the ``file_hash`` of each file whose Bloom filter matches an id within its bounds."""
    ranges_df = files.selectExpr(
        "struct(range_id.file_hash, range_id.n_pages) AS range_id", "lo", "hi"
    )
    return (
        assign_ranges(ids, "id", ranges_df)
        .select("id", "range_id.*")
        .selectExpr("id", "file_hash", _PAGE_NO_EXPR)
        .join(pages_df, ["file_hash", "page_no"])
        .where(" AND ".join(map(_IS_BIT_SET_SQL.format, _BIT_POSITION_EXPRS)))
        .select("file_hash")
        .distinct()
    )


def _progress_name(folder: Folder) -> str:
    return f"id_filters_{folder.attempt}"
