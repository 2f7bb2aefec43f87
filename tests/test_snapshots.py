"""Snapshot tests: plans, reads and audits ignore later appends, and missing files are detected."""

import os

import pyarrow.parquet as pq
import pytest

from keyslice import (
    Budget,
    ParquetSource,
    PinnedRead,
    Snapshot,
    SnapshotError,
    SourceStatistics,
    cli,
    pin_version,
    store_in_key_order,
)
from tests.support import (
    make_arrow_table,
    corrupt_file,
    make_keys_df,
    find_misplaced_rows,
    rows,
)


@pytest.fixture
def add_file(tmp_path):
    """Return a helper that adds a file to a day-partitioned table, simulating another writer."""

    def write_file(name, keys, day=1):
        path = tmp_path / "t" / f"day={day}" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table("k string", zip(keys)), path)
        return path

    return write_file


def test_appends_during_pinned_read_only_affect_latest_count(mounted):
    session, store = mounted

    def append(keys):
        return store_in_key_order(
            make_keys_df(session, keys), "k", "k", f"{store}/t", append=True
        )

    version = pin_version(append("bcdex"))
    append("ab")
    pinned_read = PinnedRead(
        session, f"{store}/t", version, "k", Budget.of_tasks(2), "k != 'x'"
    )
    append("cx")
    scanned_df = pinned_read.scan()
    append("z")
    assert rows(scanned_df) == [
        ("b", 0),
        ("c", 0),
        ("d", 1),
        ("e", 1),
    ] and not find_misplaced_rows(scanned_df)
    assert rows(pinned_read.audit()) == [
        (0, None, "d", 2, 2, 5),
        (1, "d", None, 2, 2, 3),
    ]


def test_snapshot_loads_by_version_without_reading_later_files(
    spark, tmp_path, add_file
):
    path = f"{tmp_path}/t"
    versions_path = f"{tmp_path}/elsewhere"
    add_file("first", "ab")
    assert pin_version(ParquetSource(spark, path), versions_path) == 0
    os.utime(add_file("copied with its old time", "c", day=2), (5, 5))
    assert pin_version(ParquetSource(spark, path), versions_path) == 1
    corrupt_file(add_file("unfinished", "d"))

    first, second = (
        Snapshot(spark.newSession(), path, version, versions_path) for version in (0, 1)
    )
    assert rows(first.rows()) == [("a", 1), ("b", 1)] and rows(
        second.rows("day = 2")
    ) == [("c", 2)]
    assert SourceStatistics(second, "k").key_bounds() == ("a", "c")
    assert sorted(os.listdir(path)) == ["day=1", "day=2"]


def test_snapshot_rejects_rewritten_file_and_unknown_version(spark, tmp_path, add_file):
    add_file("kept", "a")
    add_file("rewritten", "b")
    version = pin_version(ParquetSource(spark, f"{tmp_path}/t"))
    add_file("rewritten", "bc")
    with pytest.raises(
        SnapshotError, match="lacks 1 files, like day=1/rewritten.parquet"
    ):
        Snapshot(spark, f"{tmp_path}/t", version)
    with pytest.raises(SnapshotError, match="no version 1"):
        Snapshot(spark, f"{tmp_path}/t", version + 1)


def test_cli_pins_and_reads_version(spark, tmp_path, add_file, capsys):
    add_file("first", "12")
    cli.main(["pin", f"{tmp_path}/t"])
    add_file("second", "3")
    options = ["count", f"path={tmp_path}/t", "partitioner=ranges", "partitionKey=k"]
    cli.main([*options, "pinnedVersion=0", "pushdown=true"])
    cli.main(options)
    assert capsys.readouterr().out.split() == ["0", "2", "3"]
