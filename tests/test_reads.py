"""Partitioned reads: physical row placement, predicate and option forwarding, and reporting."""

import json
import logging

import duckdb
import pytest
from pyspark.sql import DataFrameReader

from keyslice import (
    Budget,
    LayoutError,
    OptionError,
    RangePlan,
    Slots,
    balanced_plan,
    cli,
)
from keyslice.jobs import reads
from keyslice.jobs.shop import load_table
from keyslice.operators.scan import (
    copartitioned_join,
    scan_string_numbers,
    scan_string_ranges,
)
from keyslice.sources import configured, dump, jdbc
from keyslice.sources.tables import CollectionCatalog
from tests.odd_tables import write_tables
from tests.support import (
    make_arrow_table,
    make_keys_df,
    find_misplaced_rows,
    get_physical_plan,
    run_duckdb_query,
    rows,
    table,
)

NAMES = ["", "O'Neil", "O'Neil ", "a\\", "a\\'", 'q"', "\xe9", "\U0001f600"]
NAME_RANGE_PLAN = RangePlan(tuple(NAMES[1:]), (1,) * len(NAMES))


def test_range_scan_partitions_rows_and_logs_leaves_and_counts(spark, caplog):
    keys = make_keys_df(spark, ["a", "ba", "bb", "bc", "c", None])
    with caplog.at_level(logging.INFO, "keyslice"):
        scanned = scan_string_ranges(keys, "k", Budget.of_tasks(2), "k IS NOT NULL")
    assert rows(scanned) == [("a", 0), ("ba", 0), ("bb", 1), ("bc", 1), ("c", 2)]
    assert scanned.rdd.getNumPartitions() == 3 and not find_misplaced_rows(scanned)
    assert "leaf 'bb' to 'bb': 1 rows" in caplog.messages
    assert "all leaves: 5 rows" in caplog.messages
    assert "partition 1 ['bb', 'c'): expected 2, actual 2" in caplog.messages


def test_empty_range_scan_has_no_partitions(spark):
    scanned = scan_string_ranges(make_keys_df(spark, "ab"), "k", match="k = 'z'")
    assert (
        scanned.columns == ["k", "partition_id"] and scanned.rdd.getNumPartitions() == 0
    )


def test_number_scan_keeps_empty_slots_as_partitions(spark):
    scanned = scan_string_numbers(
        make_keys_df(spark, ["2", "40", "02", "41"]), "k", Slots(1, 40)
    )
    assert rows(scanned) == [("2", 1), ("40", 39)]
    assert scanned.rdd.getNumPartitions() == 40 and not find_misplaced_rows(scanned)


def test_number_scan_keeps_its_partitions_when_nothing_matches(spark, sample_folder):
    receipts = load_table(spark, sample_folder, "receipts")
    scanned = scan_string_numbers(
        receipts, "store_id", Slots(1, 5), "status = 'unheard of'"
    )
    assert scanned.rdd.getNumPartitions() == 5


def test_copartitioned_join_shuffles_each_side_once(spark):
    left = table(spark, "k string, a int", [("a", 1), ("m", 2), ("m", 3), (None, 4)])
    right = table(spark, "k string, b int", [("m", 5), ("z", 6), (None, 7)])
    joined = copartitioned_join(left, right, "k", RangePlan(("c", "x"), (1, 2, 1)))
    assert get_physical_plan(joined).count(") Exchange") == 2
    assert rows(joined) == [(1, "m", 2, 5), (1, "m", 3, 5)] and not find_misplaced_rows(
        joined
    )


def test_large_slot_counts_use_same_layout_or_raise_layout_error(spark):
    keys = make_keys_df(spark, ["2", "-7", "x"])
    options = {"collection": "c", "partitioner": "numbers"}
    assert "shufflepartitionidpassthrough" in get_physical_plan(
        scan_string_numbers(keys, "k", Slots(1, 100_001))
    )
    options |= {
        "partitionKey": "k",
        "lowestNumber": str(-(2**31)),
        "highestNumber": str(2**31 - 1),
    }
    with pytest.raises(LayoutError, match="4294967296 slices"):
        configured.scan_configured({"c": keys}, options)
    assert configured.count_configured({"c": keys}, options) == 2


def test_planner_receives_configured_budget(spark, monkeypatch):
    budgets = []
    monkeypatch.setattr(
        configured, "balanced_plan", lambda *a: budgets.append(a[2]) or RangePlan()
    )
    options = {
        "collection": "c",
        "partitioner": "ranges",
        "approxDocsPerSecond": "20000000",
    }
    configured.scan_configured({"c": make_keys_df(spark, "a").toDF("_id")}, options)
    assert [budget.tasks for budget in budgets] == [400_000]


def test_report_shows_row_count_drift_from_plan(spark):
    reports = []
    keys = make_keys_df(spark, ["b", "ca", "cb", "cc", "d", "x"])
    scan_string_ranges(keys, "k", Budget.of_tasks(2), "k != 'x'", report=reports.append)
    (report,), current_df = reports, make_keys_df(
        spark, ["a", "b", "cb", "cbb", "cc", "d", "x", None]
    )
    assert rows(report.leaves, "min_key") == [("b",), ("ca",), ("cb",), ("cc",), ("d",)]
    assert rows(report.audit(current_df), "partition_id", "is_equal") == [
        (0, True),
        (1, False),
        (2, True),
    ]
    assert rows(report.table(current_df)) == [
        ("leaf", 0, None, "ca", 1, 2, False, 5, 6),
        ("leaf", 1, "ca", "cb", 1, 0, False, 5, 6),
        ("leaf", 2, "cb", "cc", 1, 2, False, 5, 6),
        ("leaf", 3, "cc", "d", 1, 1, True, 5, 6),
        ("leaf", 4, "d", None, 1, 1, True, 5, 6),
        ("partition", 0, None, "cb", 2, 2, True, 5, 6),
        ("partition", 1, "cb", "d", 2, 3, False, 5, 6),
        ("partition", 2, "d", None, 1, 1, True, 5, 6),
    ]


def test_extra_options_are_passed_through_to_reader(spark, tmp_path, capsys):
    (tmp_path / "c.csv").write_text("_idXname\n007XN/A\n7X a \n")
    options = {"format": "csv", "partitioner": "ranges", "Header": "true", "sep": "X"}
    loaded = configured.load_configured(
        spark, options | {"path": str(tmp_path), "nullValue": "N/A"}
    )
    assert rows(loaded) == [
        ("007", None, 0),
        ("7", " a ", 1),
    ] and not find_misplaced_rows(loaded)
    assert (
        CollectionCatalog(spark, str(tmp_path), "csv", header="true", sep="X")[
            "c"
        ].count()
        == 2
    )
    cli.main(
        [
            "report",
            "--tables",
            str(tmp_path),
            "collection=c",
            *map("=".join, options.items()),
        ]
    )
    report_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(row["section"], row["lo"]) for row in report_rows] == [
        ("leaf", None),
        ("leaf", "7"),
        ("partition", None),
        ("partition", "7"),
    ]
    with pytest.raises(OptionError, match="only parquet"):
        configured.load_configured(
            spark, options | {"path": str(tmp_path), "pushdown": "true"}
        )


def test_delimited_text_round_trips_special_characters(spark, tmp_path):
    names = [
        None,
        "",
        " a ",
        "\t",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "#",
        "\0",
        "\ufeff",
        "\\N",
    ]
    members = [(f"{n:03}", name, name, None, n or None) for n, name in enumerate(names)]
    loaded = reads.load_delimited_job(
        spark, write_tables(tmp_path, {"members": members})
    )
    assert rows(loaded.drop("partition_id")) == members


def test_jdbc_predicates_select_each_row_once():
    with duckdb.connect() as conn:
        names = conn.from_arrow(
            make_arrow_table('`the "key"` string', zip([*NAMES, None]))
        )
        predicates = jdbc.build_slice_predicates(
            'the "key"', NAME_RANGE_PLAN, where="1 = 0 OR 1 = 1"
        )
        assert [names.filter(pred).fetchall() for pred in predicates] == [
            [(k,)] for k in NAMES
        ]


@pytest.mark.parametrize(
    ("url", "plan", "expected"),
    [
        (
            "jdbc:mysql://",
            RangePlan(("\\'",), (1, 1)),
            ["`k` < '\\\\'''", "`k` >= '\\\\'''"],
        ),
        ("jdbc:sqlserver://", Slots(-1, 0), ["\"k\" = N'-1'", "\"k\" = N'0'"]),
        ("jdbc:postgresql://", RangePlan((), (1,)), ['"k" IS NOT NULL']),
        ("jdbc:postgresql://", Slots(5, 1), ["1 = 0"]),
    ],
)
def test_jdbc_read_infers_quoting_dialect_from_url(
    spark, monkeypatch, url, plan, expected
):
    captured_predicates = []

    def fake_jdbc(_reader, _url, _table, predicates, properties):
        captured_predicates.extend(predicates)
        return make_keys_df(spark, [])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert jdbc.scan_jdbc(spark, url, "t", "k", plan).columns == ["k", "partition_id"]
    assert captured_predicates == expected


def test_rejected_read_jobs_report_errors_without_blocking_other_jobs(spark):
    jobs = {
        "good": ("k", "ranges"),
        "nulls": ("v", "ranges"),
        "unknown": ("k", "sample"),
    }
    options = [
        (job, name, value, 1)
        for job, values in jobs.items()
        for name, value in zip(
            ("Collection", "partitionKey", "PARTITIONER"), ("c", *values)
        )
    ]
    options += [("good", "collection", "overruled", 0), ("bare", "owner", "nobody", 0)]
    schema = "job_name string, option_name string, option_value string, option_id long"
    collections = {"c": table(spark, "k string, v string", [("a", "x"), ("b", None)])}
    results = configured.run_read_jobs(collections, table(spark, schema, options))
    assert rows(results) == [
        ("bare", False, None, None, "option collection is required"),
        ("good", True, 20, 2, None),
        ("nulls", False, None, None, "1 rows have a null key; filter them out first"),
        (
            "unknown",
            False,
            None,
            None,
            "partitioner must be 'ranges' or 'numbers', not 'sample'",
        ),
    ]


def test_partition_key_must_be_a_string_column(spark):
    options = {"collection": "c", "partitioner": "ranges", "partitionKey": "id"}
    with pytest.raises(OptionError, match="no top-level string column"):
        configured.scan_configured({"c": spark.range(3)}, options)


def test_dump_lines_are_quarantined_or_loaded_unchanged(spark, tmp_path):
    # Synthetic JSON lines, some intentionally invalid.
    lines = [
        '{"_id": "b", "x": [1]}',
        '{"_id": "a"}',
        '{"_id": 1}',
        '{"_ID": "a"}',
        '{"_id"',
    ]
    loaded = dump.load_dump_by_ranges(
        make_keys_df(spark, lines), "_id", f"{tmp_path}/d", text="k"
    )
    assert rows(loaded.documents, "partition_id", "k") == [(0, lines[1]), (1, lines[0])]
    assert not find_misplaced_rows(loaded.documents)
    quarantine = spark.read.parquet(f"{tmp_path}/d/area=quarantine")
    rejection_reasons = dict(rows(quarantine, "k", "verdict"))
    assert rejection_reasons == dict(
        zip(lines[2:], ["not_string", "no_key", "malformed"])
    )


def test_cli_count_plan_and_export_commands(spark, sample_folder, tmp_path, capsys):
    sql = (
        "SELECT count(*) FROM receipts WHERE status = 'paid' AND store_id IN ('1', '2')"
    )
    expected = run_duckdb_query(sample_folder, sql)[0][0].as_py()
    common_args = [
        "--tables",
        sample_folder,
        "--match",
        "status = 'paid'",
        "collection=receipts",
    ]
    slot_args = [
        "partitioner=numbers",
        "partitionkey=store_id",
        "lowestNumber=1",
        "highestNumber=2",
    ]

    cli.main(["count", *common_args, *slot_args])
    assert capsys.readouterr().out == f"{expected}\n"
    cli.main(["plan", *common_args, "partitioner=ranges"])
    sizes = [
        json.loads(line)["n_rows"] for line in capsys.readouterr().out.splitlines()
    ]
    cli.main(["export", "--to", f"{tmp_path}/out", *common_args, "partitioner=ranges"])
    assert capsys.readouterr().out == f"{sum(sizes)} rows in {len(sizes)} folders\n"
    with pytest.raises(SystemExit):
        cli.main(["count", *common_args, *slot_args[:-1]])
    assert "highestNumber is required" in capsys.readouterr().err
