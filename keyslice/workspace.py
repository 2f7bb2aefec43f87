"""Spark session utilities: shared scratch storage and temporary configuration overrides."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from keyslice.files import resolve_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_WORKSPACE_CONFIG_KEY = "spark.keyslice.workspace"

# By default, Spark lists up to this many paths on the driver.
_PARALLEL_LISTING_THRESHOLD = 32


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    The directory is configured by ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_WORKSPACE_CONFIG_KEY, None) or spark.conf.get(
        SHARED_DIR_CONFIG_KEY, None
    )
    shared_dir = configured_dir or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="keyslice-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A directory on shared storage for a job's intermediate results, deleted when the job ends."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._root = scratch_folder(spark, prefix)
        self._paths: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def new_path(self) -> str:
        """Return a unique path under this directory."""
        self._paths.append(f"{self._root}/{len(self._paths)}")
        return self._paths[-1]

    def release(self, path: str) -> None:
        """Delete ``path`` early. Raise ``ValueError`` if it was not returned by ``new_path``."""
        self._delete(f"/{self._paths.index(path)}")

    def remove(self) -> None:
        """Delete the directory and all of its contents."""
        self._delete("")

    def _delete(self, subpath: str) -> None:
        file_system, resolved_path = resolve_path(self._spark, self._root + subpath)
        file_system.delete(resolved_path, True)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames created in the block may depend on those results, so write any permanent output
    before exiting. Spark has one checkpoint directory per application, so other jobs must not run
    concurrently.
    """
    previous_dir = get_shared_dir(spark)
    with ScratchDirectory(spark, "workspace") as scratch:
        spark.sparkContext.setCheckpointDir(workspace_dir := scratch.new_path())
        try:
            with settings(spark, {_WORKSPACE_CONFIG_KEY: workspace_dir}):
                yield
        finally:
            spark.sparkContext.setCheckpointDir(previous_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit.

    The overrides are visible to other threads using the session, so they must not affect results.
    """
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` for any settings the user has not configured."""
    return settings(
        spark, {k: v for k, v in defaults.items() if spark.conf.get(k, None) is None}
    )


def limit_listing_tasks(
    spark: SparkSession, n_paths: int
) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism so that Spark does not launch one task per path."""
    if n_paths <= _PARALLEL_LISTING_THRESHOLD:
        return nullcontext()
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )
