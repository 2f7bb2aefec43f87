"""Pushdown reads: partition assignment, file pruning and reuse of the resulting DataFrame."""

import logging
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from keyslice import (
    ParquetSource,
    RangePlan,
    Slots,
    TimeFolders,
    balanced_plan,
    load_configured,
    scan_pushed,
    scan_string_numbers,
    store_in_key_order,
)
from keyslice.jobs.shop import load_table
from keyslice.jobs.sources import SEASON_SALES_FILTER
from keyslice.sources import pushed
from tests.support import (
    make_arrow_table,
    corrupt_file,
    make_keys_df,
    find_misplaced_rows,
    get_physical_plan,
    rows,
    table,
)

NAMES = ["", "O'Neil", "O'Neil ", "a\\", "a\\'", 'q"', "\xe9", "\U0001f600"]
NAME_RANGE_PLAN = RangePlan(tuple(NAMES[1:]), (1,) * len(NAMES))


@pytest.fixture(params=["a scan per slice", "one scan"])
def way(request, monkeypatch):
    """Run a test with Spark's native reader and the single-scan reader for high slice counts."""
    if request.param == "one scan":
        monkeypatch.setattr(pushed, "FEW_SCANS", 0)
    return request.param


@pytest.fixture(scope="module")
def receipts(spark, sample_folder):
    return load_table(spark, sample_folder, "receipts")


def assert_one_task_per_slice(df, plan):
    assert df.rdd.getNumPartitions() == plan.count and not find_misplaced_rows(df)
    assert "Exchange" not in get_physical_plan(df)


def test_range_scan_uses_one_task_per_range_and_pushes_down_exact_bounds(
    spark, tmp_path, way
):
    names = table(spark, "n int, k string", list(enumerate([*NAMES, None])))
    source = store_in_key_order(names, "k", "n", f"{tmp_path}/the n\xe4mes 100%")
    scanned = scan_pushed(source, "k", NAME_RANGE_PLAN, "n != 2")
    assert rows(scanned, "partition_id", "k") == [
        (n, k) for n, k in enumerate(NAMES) if n != 2
    ]
    assert_one_task_per_slice(scanned, NAME_RANGE_PLAN)
    plan = get_physical_plan(scanned)
    if way == "one scan":
        assert plan.count(") BatchScan") == 1
    else:
        assert (
            "Not(EqualTo(n,2)), GreaterThanOrEqual(k,O'Neil), LessThan(k,O'Neil )"
            in plan
        )


def test_slot_scan_matches_shuffled_scan_with_downstream_filters(
    spark, sample_folder, way
):
    path = f"{sample_folder}/receipts.parquet"
    match = "status != 'open' AND amount < 60"
    options = {
        "path": path,
        "match": match,
        "partitioner": "numbers",
        "partitionKey": "store_id",
    }
    options |= {"lowestNumber": "-3", "highestNumber": "11"}
    scanned = load_configured(spark, options | {"PushDown": "true"})
    assert_one_task_per_slice(scanned, Slots(-3, 11))

    def run_queries(df):
        yield df.where("status = 'void'").count()
        yield df.count()
        yield rows(df.where("store_id = '1'").union(df.where("store_id = '3'")))
        yield rows(df.where("status = 'paid'").union(df.where("status != 'paid'")))

    expected = list(run_queries(load_configured(spark, options)))
    assert list(run_queries(scanned)) == expected and all(expected)


@pytest.mark.parametrize(("match", "found"), [("k = '2'", [("2", 1)]), ("1 = 0", [])])
def test_slice_excluded_by_filter_keeps_its_partition(spark, tmp_path, match, found):
    source = store_in_key_order(make_keys_df(spark, "123"), "k", "k", f"{tmp_path}/t")
    scanned = scan_pushed(source, "k", Slots(1, 3), match)
    assert rows(scanned) == found
    assert_one_task_per_slice(scanned, Slots(1, 3))


def test_slice_reads_only_overlapping_files(spark, tmp_path, way):
    for keys in (["1", "10"], ["2", "3"], ["7", "8"], [None]):
        df = table(
            spark,
            "k string, at timestamp",
            [(k, datetime(9999, 1, 2, 3)) for k in keys],
        )
        old_files = set(tmp_path.glob("*.parquet"))
        source = store_in_key_order(df, "k", "k", str(tmp_path), append=True)
        if keys[0] == "2":
            expected = rows(scan_string_numbers(source.rows(), "k", Slots(1, 6)))
        for file in (
            set(tmp_path.glob("*.parquet")) - old_files
            if keys[0] in ("7", None)
            else ()
        ):
            corrupt_file(file)
    assert rows(scan_pushed(source, "k", Slots(1, 6))) == expected
    with pytest.raises(Exception, match="(?i)parquet"):
        scan_pushed(source, "k", Slots(1, 7)).collect()


def test_externally_written_files_are_pruned_by_footer_statistics(spark, tmp_path, way):
    store_in_key_order(make_keys_df(spark, "12"), "k", "k", f"{tmp_path}/t")
    for name, keys, has_statistics in (
        ("[a]", "34", True),
        ("b", "15", False),
        ("c", "89", True),
    ):
        path = tmp_path / "t" / f"{name}.parquet"
        pq.write_table(
            make_arrow_table("k string", zip(keys)),
            path,
            write_statistics=has_statistics,
        )
    scanned = scan_pushed(ParquetSource(spark, f"{tmp_path}/t"), "k", Slots(1, 5))
    corrupt_file(path)
    assert rows(scanned) == [("1", 0), ("1", 0), ("2", 1), ("3", 2), ("4", 3), ("5", 4)]


def test_time_filter_prunes_month_partitions(spark, receipts, tmp_path, way):
    months = TimeFolders("created_month", "created_at")
    store_in_key_order(receipts, "_id", "_id", f"{tmp_path}/t", time_folders=months)
    season_dirs = {f"created_month=2025-0{month}" for month in range(3, 10)}
    pruned_files = [
        f for f in tmp_path.glob("t/*=*/*.parquet") if f.parent.name not in season_dirs
    ]
    for file in pruned_files:
        corrupt_file(file)
    assert len({file.parent for file in pruned_files}) >= 6

    source = ParquetSource(spark, f"{tmp_path}/t")
    plan = balanced_plan(source.rows(SEASON_SALES_FILTER), "_id")
    scanned = scan_pushed(source, "_id", plan, SEASON_SALES_FILTER)
    assert rows(scanned) == rows(
        plan.label(months.label(receipts).where(SEASON_SALES_FILTER), "_id")
    )
    assert_one_task_per_slice(scanned, plan)


def test_pushdown_on_table_partitioned_by_date_and_key(spark, tmp_path, way):
    days = [date(2025, 1, 1), date(2025, 1, 2), None, date(2025, 1, 3)]
    records = [
        ({"area": str(n % 3)}, day, k)
        for n, day in enumerate(days)
        for k in ("1", "x/y")
    ]
    schema = "ship struct<area: string>, day date, k string"
    match = "NOT day <=> '2025-01-03'"
    table(spark, schema, records).write.partitionBy("day", "k").parquet(f"{tmp_path}/t")
    for file in tmp_path.glob("t/day=2025-01-03/*/*.parquet"):
        corrupt_file(file)
    source = ParquetSource(spark, f"{tmp_path}/t", schema)
    for key, plan in (("k", RangePlan(["x"], [1, 1])), ("ship.area", Slots(0, 2))):
        expected = plan.label(table(spark, schema, records[:6]), key)
        assert rows(scan_pushed(source, key, plan, match)) == rows(expected)


@pytest.mark.parametrize(
    ("kind", "period", "folders"),
    [
        ("date", "day", ["2025-12-31"]),
        ("timestamp_ntz", "year", ["2025"]),
        ("timestamp", "month", ["2025-12", "2026-01"]),
    ],
)
def test_time_partition_pruning_in_non_utc_session(
    spark, tmp_path, kind, period, folders
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamps = map(
        datetime.fromisoformat, ["20251231 23:59:59.999999", "20260101", "20260201"]
    )
    timestamps = [
        ts.replace(tzinfo=UTC) if kind == "timestamp" else ts for ts in timestamps
    ]
    df = table(session, f"k string, at {kind}", zip("abcd", [*timestamps, None]))
    time_folders = TimeFolders("period", "at", period)
    source = store_in_key_order(
        df, "k", "k", f"{tmp_path}/t", time_folders=time_folders
    )
    for match in (
        "at < '2026-01-01'",
        "at >= '2025-12-31 18:59:59.999999'",
        "at IS NULL",
    ):
        assert rows(source.rows(match), "k") == rows(df.where(match), "k")
    assert rows(source.files("at < '2026-01-01'"), "folder_0") == list(zip(folders))


def test_pushdown_on_mounted_storage_with_column_projection(mounted, way):
    session, base_uri = mounted
    names = table(
        session, "n int, k string, v int", [(n, k, -n) for n, k in enumerate(NAMES)]
    )
    source = store_in_key_order(names, "k", "k", f"{base_uri}/t")
    scanned = scan_pushed(source, "k", NAME_RANGE_PLAN, "n % 2 = 1", columns=["v"])
    assert rows(scanned) == [(-n, n) for n in (7, 5, 3, 1)]
    assert_one_task_per_slice(scanned, NAME_RANGE_PLAN)
    assert ("BatchScan" in get_physical_plan(scanned)) == (way == "one scan")


def test_scan_on_filesystem_unsupported_by_arrow(
    beyond_arrow, tmp_path, way, monkeypatch, caplog
):
    session, base_uri = beyond_arrow
    names = table(
        session, "k string, day int", [(name, n % 2) for n, name in enumerate(NAMES)]
    )
    names.write.partitionBy("day").parquet(f"{tmp_path}/by day")
    for file in tmp_path.glob("by day/day=0/*.parquet"):
        corrupt_file(file)
    external_source = ParquetSource(session, f"{base_uri}/by day", names.schema)
    expected = rows(NAME_RANGE_PLAN.label(names.where("day = 1"), "k"))
    for source in (
        store_in_key_order(names, "k", "k", f"{base_uri}/ordered"),
        external_source,
    ):
        scanned = scan_pushed(source, "k", NAME_RANGE_PLAN, col("day") == 1)
        assert rows(scanned) == expected
        assert_one_task_per_slice(scanned, NAME_RANGE_PLAN)

    monkeypatch.setattr(pushed, "MAX_NAMED_FILES", 1)
    with caplog.at_level(logging.WARNING, "keyslice"):
        shuffled = scan_pushed(external_source, "k", NAME_RANGE_PLAN, "day = 1")
    assert (
        rows(shuffled) == expected
        and not find_misplaced_rows(shuffled)
        and "shuffled" in caplog.text
    )


def test_unsorted_files_are_listed_once_across_all_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pushed, "MAX_NAMED_FILES", 20)
    monkeypatch.setattr(pushed, "scratch_folder", lambda *_: f"{tmp_path}/slices")
    keys = spark.range(0, 600, 1, 6).selectExpr("string(id % 10) AS k")
    keys.write.parquet(f"{tmp_path}/t")
    scanned = scan_pushed(ParquetSource(spark, f"{tmp_path}/t"), "k", Slots(0, 9))
    assert rows(scanned.groupBy("partition_id").count()) == [(n, 60) for n in range(10)]
    assert (
        rows(spark.read.parquet(f"{tmp_path}/slices/files"), "first", "last")
        == [(0, 9)] * 6
    )
    assert ".parquet" not in Path(f"{tmp_path}/slices/slices.json").read_text()


def test_scan_handles_empty_source_and_empty_plan(spark, tmp_path, way):
    source = store_in_key_order(make_keys_df(spark, []), "k", "k", f"{tmp_path}/t")
    for plan in (RangePlan(), Slots(1, 2)):
        scanned = scan_pushed(source, "k", plan)
        assert scanned.columns == ["k", "partition_id"] and scanned.collect() == []
        assert scanned.rdd.getNumPartitions() == plan.count
