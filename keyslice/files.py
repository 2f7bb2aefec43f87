"""Read and write small JSON files, such as plans and manifests, on any Hadoop file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write in chunks, because the JVM holds several copies of each Py4J call's payload in memory.
_CHUNK_BYTES = 2**22


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, which readers can resolve without Spark's config."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def direct_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path through any mount table to its physical URI, for non-Hadoop readers."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path):
        path = fs.resolvePath(hadoop_path).toString()
    return re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` to a new JSON file using ``write_bytes_atomic``."""
    write_bytes_atomic(spark, path, json.dumps(value).encode())


def write_bytes_atomic(
    spark: SparkSession, path: str, content: bytes | memoryview
) -> None:
    """Write a new file atomically, so readers never see partial content.

    Raises:
        FileExistsError: if the path already exists. Existing files are never overwritten.
    """
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(bytes(content[offset : offset + _CHUNK_BYTES]))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class Journal:
    """An append-only log, stored as a directory of numbered, immutable JSON records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def last_number(self) -> int:
        """Return the highest record number, or -1 if the journal is empty."""
        names = (
            name
            for name in list_names(self._spark, self._folder)
            if name.endswith(".json")
        )
        return max((int(name.removesuffix(".json")) for name in names), default=-1)

    def has(self, number: int) -> bool:
        """Return whether a record exists, without listing the directory."""
        return exists(self._spark, self._path(number))

    def read(self, number: int) -> Any:
        """Read the record with the given number."""
        return read_json(self._spark, self._path(number))

    def publish(self, number: int, value: Any) -> None:
        """Write a record atomically. The number must not already be in use."""
        write_json_atomic(self._spark, self._path(number), value)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
