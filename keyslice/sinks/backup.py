"""Back up collections as portable JSON Lines files, partitioned into balanced key ranges.

::

    <path>/manifest.json
    <path>/<collection>/attempt=<random>/partition_id=7/*.json[.gz]

The manifest records each collection's schema and each folder's bounds, row count and checksum. It
is written last, so a backup is complete if and only if it has a manifest. A collection whose lines
do not match the manifest cannot be restored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from keyslice.files import exists, list_names, write_json_atomic, read_json
from keyslice.functions.keys import resolve_string_key
from keyslice.functions.literals import LOSSLESS_JSON_OPTIONS, create_empty_df
from keyslice.operators.balance import balanced_plan
from keyslice.plans import Budget, FixedTarget
from keyslice.sinks.export import VerificationError

_JSON_WRITE_OPTIONS = LOSSLESS_JSON_OPTIONS | {"encoding": "UTF-8", "lineSep": "\n"}
_JSON_READ_OPTIONS = LOSSLESS_JSON_OPTIONS | {"maxStringLen": str(2**31 - 1)}
# Rows are hashed into buckets, each compared by its row count and two sums of 64-bit hashes.
_NUM_CHECKSUM_BUCKETS = 1024
_DELTA_COLUMNS = ("n", "first", "second")


class Backup:
    """A complete backup.

    Raises:
        VerificationError: if ``path`` has no complete backup, e.g. after an interrupted job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        if not exists(spark, f"{path}/manifest.json"):
            raise VerificationError(f"the backup at {path} is not complete")
        self.manifest: dict[str, Any] = read_json(spark, f"{path}/manifest.json")

    @property
    def sizes(self) -> dict[str, int]:
        """The document count of each collection."""
        entries = self.manifest["collections"].items()
        return {
            name: sum(folder["n_rows"] for folder in entry["folders"])
            for name, entry in entries
        }

    def documents(self, name: str) -> DataFrame:
        """Read a collection's unverified lines as ``key``, ``partition_id`` and ``body``."""
        return _read_lines(self.spark, self.path, self.manifest["collections"][name])

    def restore(self, name: str, source: DataFrame | None = None) -> DataFrame:
        """Verify a collection's lines against the manifest and return them as typed rows.

        Args:
            source: If given, the rows that the backup must equal. Both checks share one scan.

        Raises:
            VerificationError: if a folder has missing, extra or modified lines, or if the rows
                differ from ``source``.
        """
        entry = self.manifest["collections"][name]
        lines = self.documents(name)
        if source is None:
            totals_df = lines.groupBy("partition_id").agg(
                *_count_and_checksum(), lit(None).alias("lot")
            )
        else:
            totals_df = _compute_totals_and_deltas(lines, entry, source)
        mismatched_buckets = _find_mismatched_buckets(
            self._check_folders(name, totals_df)
        )
        restored_df = lines.select(_columns(entry, "FAILFAST"))
        if mismatched_buckets:
            combined_df = _to_comparable_rows(source, 1).union(
                _to_comparable_rows(restored_df, -1)
            )
            candidates_df = combined_df.where(col("lot").isin(mismatched_buckets))
            deltas_df = candidates_df.groupBy("row").agg(F.sum("sign").alias("n"))
            if n_different := deltas_df.where("n != 0").count():
                raise VerificationError(
                    f"{name} and its backup differ in {n_different} rows"
                )
        return restored_df

    def prove(self, sources: Mapping[str, DataFrame]) -> None:
        """Restore collections and raise ``VerificationError`` if they differ from their sources.

        All values of each row are hashed into a 128-bit digest, and the digests are summed per
        bucket as both sides are scanned. Only rows in mismatched buckets are shuffled and compared
        individually.
        """
        for name, source in sources.items():
            self.restore(name, source)

    def _check_folders(self, name: str, totals_df: DataFrame) -> list[Row]:
        """Collect the totals, verify folder rows against the manifest and return bucket rows."""
        entry = self.manifest["collections"][name]
        try:
            rows = totals_df.collect()
        except (Py4JJavaError, PySparkException) as error:
            attempt = entry["data"].rpartition("=")[2]
            if "FAILED_READ_FILE" not in str(error) or attempt not in str(error):
                raise
            raise VerificationError(
                f"a file of {name} cannot be read to its end"
            ) from error
        actual, expected = (
            {(f["partition_id"], f["n_rows"], f["checksum"]) for f in folders}
            for folders in ([row for row in rows if row.lot is None], entry["folders"])
        )
        if corrupt_partitions := sorted(
            {partition for partition, *_ in actual ^ expected}, key=str
        ):
            raise VerificationError(
                f"partitions {corrupt_partitions} of {name} differ from the manifest"
            )
        return [row for row in rows if row.lot is not None]


def back_up(
    collections: Mapping[str, DataFrame],
    path: str,
    key: str = "_id",
    budget: Budget = Budget(),
    *,
    gzip: bool = False,
) -> Backup:
    """Write a backup, or resume the one at ``path``, skipping completed collections.

    The collections share the budget: the target partition size is derived from their combined row
    count, and each collection is planned separately with that target.

    Args:
        gzip: Whether to compress the files. This affects neither the lines nor the manifest.

    Raises:
        VerificationError: if a collection changed between planning and writing.
    """
    if not collections or not all(
        re.fullmatch(r"[^\W_][\w-]*", name) for name in collections
    ):
        raise ValueError(
            "name at least one collection, by letters, digits, '-' and inner '_'"
        )
    for name, df in collections.items():
        resolve_string_key(df, key)
        if "partition_id" in df.columns:
            raise ValueError(
                f"partition_id names the backup's folders; rename it in {name}"
            )
    spark = df.sparkSession
    # Stays empty when a backup is resumed, as its collections may have grown since it started.
    row_counts: dict[str, int] = {}

    def get_or_create_checkpoint(relative_path: str, compute: Callable[[], Any]) -> Any:
        if not exists(spark, f"{path}/{relative_path}"):
            write_json_atomic(spark, f"{path}/{relative_path}", compute())
        return read_json(spark, f"{path}/{relative_path}")

    def init_metadata() -> dict[str, Any]:
        row_counts.update({name: df.count() for name, df in collections.items()})
        target = budget.target(sum(row_counts.values()))
        return {"key": key, "names": sorted(collections), "target": target}

    metadata = get_or_create_checkpoint("begun.json", init_metadata)
    if (metadata["key"], metadata["names"]) != (key, sorted(collections)):
        raise ValueError(
            f"{path} holds a backup of other collections or by another key"
        )
    write = partial(_write, "gzip" if gzip else "none", key, metadata["target"], path)
    entries = {
        name: get_or_create_checkpoint(
            f"{name}/done.json", partial(write, df, row_counts.get(name), name)
        )
        for name, df in collections.items()
    }
    get_or_create_checkpoint(
        "manifest.json", lambda: {"target": metadata["target"], "collections": entries}
    )
    return Backup(spark, path)


def _write(
    compression: str,
    key: str,
    target: int,
    path: str,
    df: DataFrame,
    n_rows: int | None,
    name: str,
) -> dict[str, Any]:
    """Write one collection, then read it back to build its manifest entry."""
    plan = balanced_plan(df, key, FixedTarget(size=target), total=n_rows)
    data_dir = f"{name}/attempt={uuid.uuid4().hex}"
    labelled_df = plan.label(df, key).hint("rebalance", "partition_id")
    writer = labelled_df.sortWithinPartitions("partition_id", key).write.partitionBy(
        "partition_id"
    )
    writer.options(**_JSON_WRITE_OPTIONS).json(
        f"{path}/{data_dir}", compression=compression
    )

    entry = {"key": key, "schema": df.schema.jsonValue(), "data": data_dir}
    bounds = F.min("key").alias("min_key"), F.max("key").alias("max_key")
    lines = _read_lines(df.sparkSession, path, entry)
    folder_stats = sorted(
        lines.groupBy("partition_id").agg(*_count_and_checksum(), *bounds).collect()
    )
    if [row[:2] for row in folder_stats] != list(enumerate(plan.sizes)):
        raise VerificationError(f"{name} no longer has the rows that were planned")
    folders = [
        row.asDict() | dict(zip(("lo", "hi"), plan.bounds(row[0])))
        for row in folder_stats
    ]
    return entry | {"folders": folders}


def _read_lines(spark: SparkSession, path: str, entry: Mapping[str, Any]) -> DataFrame:
    data_path = f"{path}/{entry['data']}"
    schema = "body string, partition_id int"
    if any(name.startswith("partition_id=") for name in list_names(spark, data_path)):
        lines = spark.read.schema(schema).text(data_path, lineSep="\n")
    else:
        lines = create_empty_df(spark, schema)
    # Prune the schema manually, since Spark does not when from_json is given options.
    fields = StructType.fromJson(entry["schema"]).fields
    key_fields = [
        field for field in fields if field.name == entry["key"].split(".")[0]
    ] or fields
    document = from_json("body", StructType(key_fields), _JSON_READ_OPTIONS)
    parsed_df = lines.withColumn("document", document)
    return parsed_df.select(
        col(f"document.{entry['key']}").alias("key"), "partition_id", "body"
    )


def _columns(entry: Mapping[str, Any], mode: str) -> Column:
    """Parse each ``body`` into the collection's columns."""
    schema = StructType.fromJson(entry["schema"])
    return inline(array(from_json("body", schema, _JSON_READ_OPTIONS | {"mode": mode})))


def _count_and_checksum() -> tuple[Column, Column]:
    checksum = F.sum(xxhash64("body").cast("decimal(20, 0)")).cast("string")
    return count("body").alias("n_rows"), checksum.alias("checksum")


def _to_comparable_rows(
    df: DataFrame, sign: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Pack each row into a ``row`` struct and add its ``sign`` and hash bucket (``lot``).

    Maps and variants are serialized to JSON so that Spark can group by them.

    Args:
        passthrough_cols: Names for the trailing columns, which are kept outside the struct.
    """
    positions = range(len(df.columns) - len(passthrough_cols))
    renamed_df = df.toDF(
        *(f"column_{position}" for position in positions), *passthrough_cols
    )
    values = (
        (
            to_json(name, LOSSLESS_JSON_OPTIONS)
            if re.search(r"\bmap<|\bvariant\b", dtype)
            else name
        )
        for name, dtype in renamed_df.dtypes
        if name not in passthrough_cols
    )
    signed_df = renamed_df.select(
        struct(*values).alias("row"), lit(sign).alias("sign"), *passthrough_cols
    )
    return signed_df.withColumn(
        "lot", pmod(xxhash64("row"), lit(_NUM_CHECKSUM_BUCKETS))
    )


def _compute_totals_and_deltas(
    lines: DataFrame, entry: Mapping[str, Any], source: DataFrame
) -> DataFrame:
    """Return a row per folder with its count and checksum, and a row per bucket with its deltas.

    The deltas of a bucket (``lot``) are its row count and hash sums in ``source`` minus those in
    ``lines``.
    """
    passthrough_cols = ("partition_id", "body")
    # A corrupt line must not fail the read, because only the totals identify its folder.
    backup_df = lines.select(_columns(entry, "PERMISSIVE"), *passthrough_cols)
    expected_df = source.select("*", lit(None), lit(None))
    combined_df = _to_comparable_rows(expected_df, 1, passthrough_cols).union(
        _to_comparable_rows(backup_df, -1, passthrough_cols)
    )
    # Hash both the typed values (for full precision) and their JSON (to account for nulls).
    serialized_df = combined_df.withColumn(
        "text", to_json("row", LOSSLESS_JSON_OPTIONS)
    )
    hashes = (
        xxhash64(lit(seed), "row", "text").cast("decimal(20, 0)") for seed in (1, 2)
    )
    deltas = (
        F.sum(col("sign") * term).alias(name)
        for name, term in zip(_DELTA_COLUMNS, (1, *hashes))
    )
    checksum = (
        F.sum(col("checksum").cast("decimal(30, 0)")).cast("string").alias("checksum")
    )
    return (
        serialized_df.groupBy("partition_id", "lot")
        .agg(*_count_and_checksum(), *deltas)
        .groupingSets([["partition_id"], ["lot"]], "partition_id", "lot")
        .agg(
            checksum, *(F.sum(name).alias(name) for name in ("n_rows", *_DELTA_COLUMNS))
        )
        .where("lot IS NOT NULL OR n_rows > 0")
    )


def _find_mismatched_buckets(bucket_deltas: Sequence[Row]) -> list[int]:
    """Return the buckets with a nonzero row count or hash delta."""
    return [
        row.lot for row in bucket_deltas if any(row[name] for name in _DELTA_COLUMNS)
    ]
