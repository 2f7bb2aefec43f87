"""Tests that the persisted block index avoids footer reads and is invalidated for changed files."""

import pyarrow.parquet as pq
import pytest

from keyslice import ParquetSource, SourceStatistics, cli, record_blocks
from keyslice.files import Journal
from tests.support import make_arrow_table, corrupt_file


@pytest.fixture
def add_file(tmp_path):
    """Return a function that writes numbered rows to a file in table ``t``, ten per row group."""
    (tmp_path / "t").mkdir()

    def write_file(name, numbers):
        path = tmp_path / "t" / f"{name}.parquet"
        records = [(f"{n:03}", n, {"area": str(n // 10)}) for n in numbers]
        schema = "k string, n int, ship struct<area: string>"
        pq.write_table(make_arrow_table(schema, records), path, row_group_size=10)
        return path

    return write_file


def test_only_new_and_changed_files_are_opened(spark, tmp_path, add_file):
    def make_source():
        return ParquetSource(spark, f"{tmp_path}/t")

    add_file("changed", range(20))
    unchanged_file = add_file("kept", range(100, 130))
    assert (
        record_blocks(make_source(), ["k"])
        == record_blocks(make_source(), ["k", "n", "ship.area"])
        == 5
    )
    corrupt_file(unchanged_file)
    add_file("changed", range(45))
    add_file("new", range(200, 210))

    statistics = SourceStatistics(make_source(), "k", "ship.area != '11'")
    assert (statistics.count(), str(statistics.effort)) == (75, "read 0 of 9 blocks")
    assert [record_blocks(make_source(), ["k"]) for _ in range(2)] == [6, 0]
    assert SourceStatistics(make_source(), "k").count() == 85


def test_filesystem_unsupported_by_arrow_is_scanned_once(beyond_arrow, add_file):
    session, base_uri = beyond_arrow
    file = add_file("only", range(30))
    source = ParquetSource(session, f"{base_uri}/t")
    assert record_blocks(source, ["k"]) == 1
    corrupt_file(file)
    assert SourceStatistics(source, "k").count() == 30


def test_interrupted_indexing_commits_nothing(
    spark, tmp_path, add_file, monkeypatch, capsys
):
    add_file("only", range(30))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Journal, "publish", None)
        record_blocks(ParquetSource(spark, f"{tmp_path}/t"), ["k"])
    cli.main(["index", f"{tmp_path}/t", "k"])
    assert capsys.readouterr().out == "3 new blocks\n"
    assert (
        SourceStatistics(ParquetSource(spark, f"{tmp_path}/t"), "k", "n >= 10").count()
        == 20
    )
