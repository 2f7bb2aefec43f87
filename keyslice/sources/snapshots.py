"""Versioned snapshots of an append-only table.

Planning, reading and auditing each list the source again, so their results are inconsistent if
files arrive in between. A version is a point-in-time manifest of the table's files, stored as a
separate table. No data is copied, and any later job can open the version by its number.

Pin between appends, not during one: plain Parquet directories do not record commit boundaries.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, timestamp_micros, when
from pyspark.sql.types import StructType

from keyslice.files import Journal
from keyslice.operators.balance import balanced_plan
from keyslice.operators.evaluate import audit_ranges
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.plans import Budget
from keyslice.sources.blocks import FILE_IDENTITY
from keyslice.sources.parquet import METADATA_DIR, ParquetSource, TimeFolders
from keyslice.sources.pushed import scan_pushed


class SnapshotError(RuntimeError):
    """A version was never pinned, or some of its files have since been removed or rewritten."""


def pin_version(source: ParquetSource, versions_dir: str | None = None) -> int:
    """Record the source's current files as a new version and return the version number.

    Args:
        versions_dir: Where to store versions if the table directory is not writable.
    """
    journal_dir = _get_versions_dir(source.path, versions_dir)
    manifest_name = f"files-{uuid.uuid4().hex}"
    source.files().select(*FILE_IDENTITY).write.parquet(
        f"{journal_dir}/{manifest_name}"
    )
    journal = Journal(source.spark, journal_dir)
    version = journal.last_number() + 1
    metadata = {
        "files": manifest_name,
        "schema": source.schema.jsonValue(),
        "folders": source.time_folders and asdict(source.time_folders),
    }
    journal.publish(version, metadata)
    return version


class Snapshot(ParquetSource):
    """A table as of a pinned version. Files added later are never opened.

    Args:
        versions_dir: Where the version is stored, if not in the table directory.
        options: Spark reader options. They are not persisted, as they may contain credentials.

    Raises:
        SnapshotError: if the version does not exist, or its files were removed or rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int,
        versions_dir: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        journal_dir = _get_versions_dir(path, versions_dir)
        if not Journal(spark, journal_dir).has(version):
            raise SnapshotError(f"{path} has no version {version}")
        metadata = Journal(spark, journal_dir).read(version)
        time_folders = metadata["folders"] and TimeFolders(**metadata["folders"])
        schema = StructType.fromJson(metadata["schema"])
        super().__init__(
            spark, path, schema, time_folders=time_folders, options=options
        )
        self.version = version
        reader = spark.read.schema("name string, size long, modified long")
        self._pinned = reader.parquet(f"{journal_dir}/{metadata['files']}")
        self._is_pinned = self._compare(super().files())

    def files(self, match: MatchCondition = None) -> DataFrame:
        """List the version's files, as ``ParquetSource.files`` does."""
        return super().files(match).join(self._pinned, FILE_IDENTITY, "left_semi")

    def rows_near(self, match: MatchCondition) -> DataFrame:
        """Read all rows of the files that ``files(match)`` lists for this version."""
        return super().rows_near(match).where(self._is_pinned)

    def rows_gained(self) -> DataFrame:
        """Read the rows appended since the version was pinned."""
        return super().rows_near(None).where(~self._is_pinned)

    def _compare(self, current_files: DataFrame) -> Column:
        """Validate that the pinned files are unchanged and return a predicate for their rows.

        Spark uses the predicate to prune its file listing. It filters on modification time, so
        added files are excluded by path only if they are no newer than the latest pinned file.
        """
        joined = current_files.join(
            self._pinned.selectExpr("*", "true is_pinned"), FILE_IDENTITY, "full"
        )
        missing_name = when(isnull("uri"), col("name"))
        aggs = (
            expr("coalesce(max(modified), -1)"),
            count(missing_name),
            F.min(missing_name),
        )
        max_mtime, n_missing, first_missing = (
            joined.where("is_pinned").agg(*aggs).first()
        )
        if n_missing:
            raise SnapshotError(
                f"version {self.version} lacks {n_missing} files, like {first_missing}"
            )
        backdated = joined.where(
            f"is_pinned IS NULL AND modified <= {max_mtime}"
        ).select("uri")
        within_cutoff = col("_metadata.file_modification_time") <= timestamp_micros(
            lit(max_mtime)
        )
        return within_cutoff & ~col("_metadata.file_path").isin(
            [uri for (uri,) in backdated.collect()]
        )


class PinnedRead:
    """Plans, reads and audits one version of a table. Each step reopens the source.

    Attributes:
        plan: The balanced range plan for the version's matching rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int,
        key: str = "_id",
        budget: Budget = Budget(),
        match: MatchCondition = None,
        versions_dir: str | None = None,
    ) -> None:
        self._location = (spark, path, version, versions_dir)
        self._key = key
        self._match = match
        self.plan = balanced_plan(Snapshot(*self._location).rows(match), key, budget)

    def scan(self) -> DataFrame:
        """Read the version using ``scan_pushed``, with one task per range."""
        return scan_pushed(Snapshot(*self._location), self._key, self.plan, self._match)

    def audit(self) -> DataFrame:
        """Count rows per range in the snapshot and the current table. Mismatches do not raise.

        Returns:
            ``partition_id``, ``lo``, ``hi``, the ``expected`` rows, ``n_pinned`` and ``n_latest``.
        """
        snapshot = Snapshot(*self._location)
        appended_df = filter_match(snapshot.rows_gained(), self._match)
        pinned_counts = audit_ranges(snapshot.rows(self._match), self._key, self.plan)
        new_counts = audit_ranges(appended_df, self._key, self.plan).selectExpr(
            "partition_id", "actual n_new"
        )
        return pinned_counts.join(new_counts, "partition_id").selectExpr(
            "partition_id",
            "lo",
            "hi",
            "expected",
            "actual n_pinned",
            "actual + n_new AS n_latest",
        )


def _get_versions_dir(path: str, versions_dir: str | None) -> str:
    return versions_dir or f"{path}/{METADATA_DIR}/versions"
