"""Incremental exports by ID: late-arriving rows, idempotency, crash recovery and file skipping."""

from datetime import datetime
from pathlib import Path

import pytest

from keyslice import Budget, Export, cli, export_unseen
from keyslice.operators import joins, sieve
from keyslice.operators.buckets import NullKeyError
from keyslice.sinks import id_filters, writers
from keyslice.sinks.id_filters import IdBloomFilters
from keyslice.sinks.writers import export_increment
from tests.support import (
    corrupt_file,
    make_keys_df,
    get_physical_plan,
    rows,
    rows_read,
    table,
)

ONE_TASK = Budget.of_tasks(1)


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/export"


def make_hashed_keys_df(spark, start, end):
    return spark.range(start, end).selectExpr("md5(string(id)) AS k")


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns for file in Path(path, "data").rglob("*.parquet")
    }


def test_late_rows_are_written_exactly_once_after_crash_and_rerun(
    spark, path, monkeypatch
):
    export_unseen(make_keys_df(spark, "bd"), "k", path)
    first_run_mtimes = get_file_mtimes(path)
    source_df = make_keys_df(spark, "abcd")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Export, "commit", None)
        export_unseen(source_df, "k", path)
    export_unseen(source_df, "k", path)
    second_run_mtimes = get_file_mtimes(path)
    export = export_unseen(source_df, "k", path, run_no=2)
    assert rows(export.read()) == [("a", 2, 0), ("b", 1, 0), ("c", 2, 1), ("d", 1, 1)]
    assert (
        first_run_mtimes.items()
        <= second_run_mtimes.items()
        == get_file_mtimes(path).items()
    )
    assert Export(spark, path).next_run == 3


def test_skips_files_without_incoming_ids(spark, path):
    export_unseen(make_hashed_keys_df(spark, 0, 5000), "k", path, Budget.of_tasks(2))
    for file in get_file_mtimes(path):
        corrupt_file(file)
    export_unseen(make_hashed_keys_df(spark, 5000, 7000), "k", path, ONE_TASK)
    export = export_unseen(make_hashed_keys_df(spark, 6900, 7500), "k", path, ONE_TASK)
    assert [(f.run_no, f.n_rows) for f in export.folders[-2:]] == [(2, 2000), (3, 500)]


def test_source_is_scanned_once_for_keys_and_once_for_rows(spark, path, tmp_path):
    export_unseen(make_hashed_keys_df(spark, 0, 3000), "k", path, ONE_TASK)
    make_hashed_keys_df(spark, 2000, 4000).write.parquet(f"{tmp_path}/source")
    source = spark.read.parquet(f"{tmp_path}/source")
    n_source = 2000
    n_stored = 3000
    n_new = 1000
    n_read = rows_read(spark, lambda: export_unseen(source, "k", path, ONE_TASK))
    # Exclude reads of the stored keys (for the join) and new keys (for manifest and Bloom filters).
    assert (n_read - n_stored - 2 * n_new) // n_source == 2
    assert Export(spark, path).n_rows == n_stored + n_new


def test_keeps_duplicate_keys_rejects_null_keys_and_releases_cache(spark, path):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    export_unseen(make_keys_df(spark, "a"), "k", path, ONE_TASK)
    with pytest.raises(NullKeyError):
        export_unseen(make_keys_df(spark, ["a", "b", None]), "k", path, ONE_TASK)
    export = export_unseen(
        make_keys_df(spark, ["", "a", "a", "b", "b"]), "k", path, ONE_TASK
    )
    assert rows(export.read(), "k", "run_no") == [("", 2), ("a", 1), ("b", 2), ("b", 2)]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_saturated_bloom_filter_does_not_drop_rows(spark, path, monkeypatch):
    monkeypatch.setattr(id_filters, "IDS_PER_PAGE", 10**6)
    export = export_unseen(make_hashed_keys_df(spark, 0, 30_000), "k", path, ONE_TASK)
    late_df = make_hashed_keys_df(spark, 30_000, 30_100)
    assert IdBloomFilters(export).files_admitting(late_df) == export.folders
    assert export_unseen(late_df, "k", path, ONE_TASK).n_rows == 30_100


def test_export_by_id_backfills_late_row_into_time_based_export(
    spark, path, tmp_path, capsys
):
    df = table(
        spark, "k string, at timestamp_ntz", zip("abc", [datetime(2025, 6, 30)] * 3)
    )
    export_increment(
        df.where("k != 'b'"), "k", path, "at", datetime(2025, 7, 1), ONE_TASK
    )
    df.write.parquet(f"{tmp_path}/source")
    options = [f"path={tmp_path}/source", "partitioner=ranges", "partitionKey=k"]
    cli.main(["export", "--unseen", "--to", path, *options])
    assert capsys.readouterr().out == "3 rows in 2 folders\n"
    export = Export(spark, path)
    assert rows(export.read(), "k", "run_no") == [("a", 1), ("b", 2), ("c", 1)]
    assert (
        IdBloomFilters(export).files_admitting(make_keys_df(spark, "b"))
        == export.folders[1:]
    )


def test_bypasses_bloom_filter_when_probes_outnumber_file_ids(spark, path, monkeypatch):
    export = export_unseen(make_keys_df(spark, "adxz"), "k", path, Budget.of_tasks(2))
    monkeypatch.delattr(id_filters, "_probe")
    assert (
        IdBloomFilters(export).files_admitting(make_keys_df(spark, "bce"))
        == export.folders[:1]
    )


def test_write_avoids_shuffle_when_ids_exceed_broadcast_threshold(
    spark, path, monkeypatch
):
    export_unseen(make_hashed_keys_df(spark, 0, 5000), "k", path, ONE_TASK)
    plans = []
    original_write = Export.write
    source_df = make_hashed_keys_df(spark, 0, 7000)

    def spy_write(export, labelled, run_no):
        plans.append(get_physical_plan(labelled))
        return original_write(export, labelled, run_no)

    monkeypatch.setattr(Export, "write", spy_write)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert rows(export_unseen(source_df, "k", path, ONE_TASK).read(), "k") == rows(
        source_df
    )
    assert (
        len(plans) == 1
        and "SortMergeJoin" not in plans[0]
        and "- Exchange" not in plans[0]
    )


def test_saturated_prefilter_does_not_drop_or_duplicate_rows(spark, path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 8)
    for end in (1000, 2000):
        export = export_unseen(make_hashed_keys_df(spark, 0, end), "k", path, ONE_TASK)
    assert rows(export.read(), "k") == rows(make_hashed_keys_df(spark, 0, 2000))
    assert export.unused_folders() == []


def test_unplanned_row_passing_prefilter_is_deferred_to_next_run(
    spark, path, monkeypatch
):
    prefilter = writers._sifted
    unplanned_df = table(spark, "k string, __id string", [("c", "c")])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        writers, "_sifted", lambda *args: prefilter(*args).union(unplanned_df)
    )
    export = export_unseen(make_keys_df(spark, "ab"), "k", path, ONE_TASK)
    assert rows(export.read()) == [("a", 1, 0), ("b", 1, 0)]
