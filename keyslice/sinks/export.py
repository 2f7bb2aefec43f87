"""A Parquet export with one folder per partition and a manifest of the committed folders.

::

    <path>/manifest/0000000002.json
    <path>/data/run_no=1/attempt=<random>/partition_id=7/*.parquet

Rows are always written to new folders, read back and counted, and only then committed to the next
manifest. As a result, a failed job leaves the export unchanged, a partition can be rebuilt from its
own existing rows, and no file is ever modified or deleted. Concurrent writers are not supported.

The manifest also records each file's id bounds, so a change touches only the files that may contain
its document. When ranges are split or merged, the other folders keep their paths and get their new
partition ids from the manifest.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keyslice.files import list_names
from keyslice.functions.keys import in_range, resolve_string_key
from keyslice.functions.literals import create_empty_df
from keyslice.operators.joins import Lookup
from keyslice.plans import Plan, RangePlan, Slots
from keyslice.sinks.manifest import DataFile, Folder, Manifest, attempt_path
from keyslice.workspace import default_settings, limit_listing_tasks

# The catch-all partition for rows that the plan does not cover.
REMAINDER_PARTITION_ID = -1

_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_FOLDER_COLUMNS = {
    "run_no": IntegerType(),
    "attempt": StringType(),
    "partition_id": IntegerType(),
}
_PLAN_TYPES = {plan_type.__name__: plan_type for plan_type in (RangePlan, Slots)}


class VerificationError(RuntimeError):
    """The stored data failed an integrity check."""


class Export:
    """An exported collection, as described by its latest manifest.

    Attributes:
        key: The name of the key column.
        row_id: The string column whose bounds are recorded for each file. Defaults to the key.
        plan: The partition plan, or None if each run has its own.
        folders: The committed partition folders.
        progress: Checkpoint state that lets the writing job resume after a restart.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._manifest = Manifest(spark, path)
        if self._manifest.version < 0:
            raise FileNotFoundError(f"no export at {path}")
        metadata = self._manifest.facts
        self.key: str = metadata["key"]
        self.row_id: str = metadata["row_id"]
        self.schema = StructType.fromJson(metadata["schema"])
        self.plan = metadata["plan"] and _PLAN_TYPES[metadata["plan_type"]](
            **metadata["plan"]
        )
        self.folders, self.progress = self._manifest.folders, self._manifest.progress
        self._last_run: int = metadata["last_run"]

    @classmethod
    def resume(
        cls, spark: SparkSession, path: str, key: str, plan_type: type
    ) -> Export | None:
        """Open the export at ``path``, if any. Raise if its key or plan type does not match."""
        try:
            export = cls(spark, path)
        except FileNotFoundError:
            return None
        if export.key != key or not isinstance(export.plan, plan_type):
            raise ValueError(f"{path} holds an export by another key or strategy")
        return export

    @classmethod
    def create(
        cls,
        template_df: DataFrame,
        key: str,
        plan: Plan | None,
        path: str,
        *,
        row_id: str | None = None,
        keep_remainder: bool = False,
        **progress: Any,
    ) -> Export:
        """Create an empty export with the given plan and the schema of ``template_df``."""
        resolve_string_key(template_df, key)
        resolve_string_key(template_df, row_id or key)
        if reserved := sorted(_FOLDER_COLUMNS.keys() & set(template_df.columns)):
            raise ValueError(
                f"the columns {reserved} name the export's folders; rename them"
            )
        metadata = {
            "key": key,
            "row_id": row_id or key,
            "last_run": 0,
            "schema": template_df.schema.jsonValue(),
            "plan_type": plan and type(plan).__name__,
            "plan": plan and asdict(plan),
            "keep_remainder": keep_remainder,
        }
        if (manifest := Manifest(template_df.sparkSession, path)).version >= 0:
            raise FileExistsError(path)
        manifest.publish([], progress, **metadata)
        return cls(template_df.sparkSession, path)

    @property
    def next_run(self) -> int:
        """The next run number."""
        return self._last_run + 1

    @property
    def sizes(self) -> Counter[int]:
        """The current row count of each partition."""
        return _row_counts_by_partition(self.folders)

    @property
    def n_rows(self) -> int:
        """The total row count across all partitions."""
        return self.sizes.total()

    @property
    def pending(self) -> int:
        """The number of partitions that the initial export job has yet to write."""
        return self.progress.get("pending", 0)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Scan only the given partitions (default: all), adding ``run_no`` and ``partition_id``."""
        return self.read_from(
            self.folders if partitions is None else self.folders_of(partitions)
        )

    def folders_of(self, partitions: Collection[int]) -> list[Folder]:
        """Return the folders of the given partitions."""
        partition_ids = set(partitions)
        return [
            folder for folder in self.folders if folder.partition_id in partition_ids
        ]

    def read_from(self, folders: Iterable[Folder]) -> DataFrame:
        """Read only the files listed in ``folders``, with the same columns as ``read``."""
        folders = list(folders)
        df = self._open(folders).drop("attempt", "__file")
        return (
            self.place(df)
            if any(f.partition_id != f.written_id for f in folders)
            else df
        )

    def ids_by_file(self, folders: Iterable[Folder]) -> DataFrame:
        """Read each ``id`` in the given folders, with its ``file`` path relative to the export."""
        path_segments = (expr(f"'{name}=' || {name}") for name in _FOLDER_COLUMNS)
        file_path = concat_ws("/", lit("data"), *path_segments, "__file")
        return self._open(folders).select(
            col(self.row_id).alias("id"), file_path.alias("file")
        )

    def files_for(self, ids: DataFrame) -> list[Folder]:
        """Prune the folders to files whose bounds cover any id in the single-column ``ids``."""
        files = [
            file for f in self.folders for file in f.files if file.min_id is not None
        ]
        cuts = sorted(
            {bound for file in files for bound in (file.min_id, file.max_id + "\0")}
        )
        labelled_df = RangePlan(cuts, [0] * (len(cuts) + 1)).label(
            ids.toDF("id").dropna(), "id"
        )
        matched_cuts = [
            cuts[cell - 1] for cell in collect_partition_ids(labelled_df) if cell
        ]

        def may_contain_ids(file: DataFile) -> bool:
            position = file.max_id is not None and bisect_right(
                matched_cuts, file.max_id
            )
            return bool(position) and matched_cuts[position - 1] >= file.min_id

        return [
            pruned
            for folder in self.folders
            if (pruned := folder.only(may_contain_ids)).files
        ]

    def files_holding(self, ids: Lookup) -> list[Folder]:
        """Prune the folders to files that actually contain a ``row_id`` from the lookup table."""
        candidates = self.files_for(ids.table.select(self.row_id))
        matches_df = (
            ids.semi_join(self._open(candidates))
            .select("partition_id", "__file")
            .distinct()
        )
        matched_files = set(map(tuple, matches_df.collect()))
        pruned = (
            f.only(lambda file: (f.written_id, file.name) in matched_files)
            for f in candidates
        )
        return [folder for folder in pruned if folder.files]

    def folders_for(self, lo: str | None, hi: str | None) -> list[Folder]:
        """Return the folders whose bounds in the manifest overlap ``lo <= key < hi``."""
        return [folder for folder in self.folders if folder.may_hold(lo, hi)]

    def read_range(self, lo: str | None, hi: str | None) -> DataFrame:
        """Read the rows with ``lo <= key < hi``, skipping folders outside that range."""
        return self.read_from(self.folders_for(lo, hi)).where(
            in_range(col(self.key), lo, hi)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``partition_id``. Unmatched rows go to the remainder, if enabled, or are dropped."""
        labelled_df = self.plan.label(df, self.key)
        if self._manifest.facts["keep_remainder"]:
            return labelled_df.fillna({"partition_id": REMAINDER_PARTITION_ID})
        return labelled_df.dropna(subset="partition_id")

    def write(self, labelled_df: DataFrame, run_no: int) -> list[Folder]:
        """Write rows to new folders by ``partition_id``. They are not visible until committed.

        Returns:
            The new folders, with statistics computed by reading their keys back.
        """
        attempt_dir = attempt_path(run_no, uuid.uuid4().hex)
        df = labelled_df.select(*self.schema.names, "partition_id")
        # Both branches cluster rows by partition while letting many tasks write a large partition.
        if self.row_id == self.key:
            df = df.hint("rebalance", "partition_id")
        else:
            df = df.repartitionByRange("partition_id", self.row_id)
        writer = df.sortWithinPartitions("partition_id", self.row_id).write
        writer = writer.option("maxRecordsPerFile", DataFile.MAX_ROWS)
        # Coalescing small tasks here would reduce parallelism without reducing the file count.
        with default_settings(df.sparkSession, {_MIN_PARTITION_SIZE_CONF: "1KB"}):
            writer.partitionBy("partition_id").parquet(f"{self.path}/{attempt_dir}")
        self._last_run = max(self._last_run, run_no)
        return self._describe(self._open_paths([attempt_dir]))

    def commit(
        self,
        new_folders: Iterable[Folder],
        *,
        replacing: Iterable[Folder] = (),
        **progress: Any,
    ) -> None:
        """Atomically add folders, drop the files listed in ``replacing`` and record progress."""
        self._publish(self._without(replacing) + list(new_folders), progress)

    def commit_plan(
        self,
        plan: RangePlan,
        new_folders: Iterable[Folder],
        partition_id_map: Mapping[int, int],
    ) -> None:
        """Atomically replace the plan, add folders and renumber the existing partitions.

        Partitions missing from ``partition_id_map`` are dropped.
        """
        retained_folders = [
            replace(folder, partition_id=partition_id_map[folder.partition_id])
            for folder in self.folders
            if folder.partition_id in partition_id_map
        ]
        self._publish(retained_folders + list(new_folders), {}, plan=asdict(plan))
        self.plan = plan

    def verify(self) -> None:
        """Read all folders back and raise if their file statistics differ from the manifest."""
        actual, expected = (
            {(folder.name, file) for folder in folders for file in folder.files}
            for folders in (self._describe(self._open(self.folders)), self.folders)
        )
        if mismatched_folders := sorted({name for name, _ in actual ^ expected}):
            raise VerificationError(
                f"folders differ from the manifest: {mismatched_folders}"
            )

    def unused_folders(self) -> list[str]:
        """List the replaced and uncommitted folders, for a retention job to remove."""
        relative_paths = ["data"]
        for column in _FOLDER_COLUMNS:
            relative_paths = [
                f"{parent}/{child}"
                for parent in relative_paths
                for child in list_names(self.spark, f"{self.path}/{parent}")
                if child.startswith(f"{column}=")
            ]
        active_paths = {folder.name for folder in self.folders}
        return [
            f"{self.path}/{path}" for path in relative_paths if path not in active_paths
        ]

    def unused_files(self) -> list[str]:
        """List the replaced files within folders that are still in use."""
        return [
            f"{self.path}/{folder.name}/{name}"
            for folder in self.folders
            if not folder.is_whole
            for name in list_names(self.spark, f"{self.path}/{folder.name}")
            if f"{folder.name}/{name}" not in folder.paths
        ]

    def _without(self, replaced: Iterable[Folder]) -> list[Folder]:
        removed_files = {
            (folder.name, file) for folder in replaced for file in folder.files
        }
        pruned = (
            f.only(lambda file: (f.name, file) not in removed_files)
            for f in self.folders
        )
        return [folder for folder in pruned if folder.files]

    def _publish(
        self, folders: list[Folder], progress: dict[str, Any], **metadata: Any
    ) -> None:
        self._manifest.publish(folders, progress, last_run=self._last_run, **metadata)
        self.folders, self.progress = self._manifest.folders, self._manifest.progress

    def _open(self, folders: Iterable[Folder]) -> DataFrame:
        return self._open_paths([path for folder in folders for path in folder.paths])

    def _open_paths(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read folders or files, adding their partition columns and the file name as ``__file``."""
        folder_fields = [StructField(*column) for column in _FOLDER_COLUMNS.items()]
        schema = StructType([*self.schema, *folder_fields])
        if not relative_paths:
            return create_empty_df(self.spark, schema.add("__file", StringType()))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        with limit_listing_tasks(self.spark, len(relative_paths)):
            df = reader.parquet(*(f"{self.path}/{path}" for path in relative_paths))
        return df.withColumn("__file", col("_metadata.file_name"))

    def _describe(self, df: DataFrame) -> list[Folder]:
        bounds = (
            agg_fn(column)
            for column in (self.key, self.row_id)
            for agg_fn in (F.min, F.max)
        )
        file_stats = (
            df.groupBy(*_FOLDER_COLUMNS, "__file").agg(*bounds, count("*")).collect()
        )
        return [
            Folder(
                run_no,
                attempt,
                partition_id,
                partition_id,
                tuple(DataFile(*row[3:]) for row in files),
            )
            for (run_no, attempt, partition_id), files in groupby(
                sorted(file_stats), lambda row: row[:3]
            )
        ]


def collect_partition_ids(labelled_df: DataFrame) -> list[int]:
    """Collect the distinct partition ids in order. The result is bounded by the plan's size."""
    return sorted(
        row[0] for row in labelled_df.select("partition_id").distinct().collect()
    )


def validate_row_counts(folders: Iterable[Folder], expected: Mapping[int, int]) -> None:
    """Raise unless the folders have the expected number of rows for each partition."""
    row_counts = _row_counts_by_partition(folders)
    row_counts.subtract(expected)
    if mismatches := {
        partition: delta for partition, delta in row_counts.items() if delta
    }:
        raise VerificationError(
            f"rows written minus rows planned, per partition: {mismatches}"
        )


def _row_counts_by_partition(folders: Iterable[Folder]) -> Counter[int]:
    row_counts: Counter[int] = Counter()
    for folder in folders:
        row_counts[folder.partition_id] += folder.n_rows
    return row_counts
