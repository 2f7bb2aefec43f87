"""Tests for JSON Lines backups: lossless round trips and rejection of partial or corrupt data."""

import gzip
import json
import shutil
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyslice import Backup, Budget, VerificationError, back_up, cli
from keyslice.jobs import archives
from keyslice.operators.buckets import NullKeyError
from keyslice.sinks import backup as backups
from tests.support import (
    assert_matches_sql,
    corrupt_file,
    make_keys_df,
    get_physical_plan,
    rows,
    rows_read,
    table,
)

SCHEMA = """
    k string, text string, amount decimal(38, 10), local timestamp_ntz, zoned timestamp, day date,
    ratio double, raw binary, ship struct<area: string>, tags array<string>,
    `a.b` map<string, long>"""
VALUES = [
    ("", *[None] * 10),
    ("empty", "", Decimal(0), None, None, None, 0.0, b"", {"area": None}, [], {}),
    (
        "full\n",
        '\0"\\\r\n \ufeff\U0010ffff ',
        Decimal("-" + "9" * 28 + ".0000000001"),
        datetime(1, 1, 1, 0, 0, 0, 1),
        datetime(2025, 11, 2, 6, 30, 0, 999999, UTC),
        date(9999, 12, 31),
        float("-inf"),
        b"\xff\0",
        {"area": ""},
        [None, "", "null"],
        {"": None, "n": 2**63 - 1},
    ),
]


def to_expected_json(value):
    """Convert a value to the form a strict JSON parser returns, omitting null fields."""
    if isinstance(value, dict):
        return {
            name: to_expected_json(item)
            for name, item in value.items()
            if item is not None
        }
    return (
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else value
    )


def test_backup_job_writes_each_row_as_json_in_its_partition(spark, shop_folder):
    result_df = archives.backup_database_job(spark, shop_folder)
    assert_matches_sql(
        result_df.drop("body"), shop_folder, archives.BACKUP_PARTITIONS_SQL
    )
    actual = {
        row[:2]: json.loads(row.body, parse_float=Decimal)
        for row in result_df.collect()
    }
    assert actual == {
        (name, row["_id"]): to_expected_json(row)
        for name in archives.BACKUP_COLLECTIONS
        for row in pq.read_table(f"{shop_folder}/{name}.parquet").to_pylist()
    }


def test_edge_case_values_round_trip_across_time_zones(spark, tmp_path):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    back_up({"odd": table(new_york_session, SCHEMA, VALUES)}, str(tmp_path), "k")
    backup = Backup(spark, str(tmp_path))
    source_df = table(spark, SCHEMA, VALUES)
    restored, expected = (
        df.orderBy("k").toArrow() for df in (backup.restore("odd"), source_df)
    )
    assert restored.to_pylist() == expected.to_pylist()
    backup.prove({"odd": source_df})
    with pytest.raises(VerificationError, match="differ in 2 rows"):
        backup.prove({"odd": source_df.fillna("", "text")})


def test_interrupted_backup_is_rejected_until_resumed(spark, tmp_path, monkeypatch):
    sources = {"few": make_keys_df(spark, "ab"), "many": make_keys_df(spark, "abcdef")}
    write = backups._write

    def back_up_only(name):
        monkeypatch.setattr(
            backups, "_write", lambda *a: write(*a) if a[-1] == name else 1 / 0
        )
        return back_up(sources, str(tmp_path), "k", Budget.of_tasks(2))

    with pytest.raises(ZeroDivisionError):
        back_up_only("few")
    with pytest.raises(VerificationError, match="not complete"):
        Backup(spark, str(tmp_path))
    entries = back_up_only("many").manifest["collections"]
    folders = [
        (f["lo"], f["hi"], f["n_rows"]) for n in sources for f in entries[n]["folders"]
    ]
    assert folders == [(None, None, 2), (None, "e", 4), ("e", None, 2)]
    with pytest.raises(ValueError, match="other collections"):
        back_up({"few": sources["few"]}, str(tmp_path), "k")


@pytest.fixture(scope="module")
def intact(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("backup"))
    return back_up({"c": make_keys_df(spark, "abcd")}, path, "k", Budget.of_tasks(2))


@pytest.mark.parametrize(
    "lines",
    [
        "",
        '{"k":"c"}\n',
        '{"k":"c"}\n{"k":"x"}\n',
        '{"k":"c"}\n{"k":"d',
        '{"k":"c"}\n' * 2,
    ],
    ids=["emptied", "shortened", "altered", "cut off", "repeated"],
)
def test_restore_fails_on_manifest_mismatch(spark, intact, tmp_path, lines):
    copy_dir = shutil.copytree(
        intact.path, tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    (file,) = copy_dir.glob("c/*/partition_id=1/*.json")
    file.write_text(lines)
    with pytest.raises(VerificationError, match=r"partitions \[1\] of c"):
        Backup(spark, str(copy_dir)).restore("c")


def test_gzip_backup_round_trips_and_is_rejected_when_truncated(spark, tmp_path):
    sources = {"c": make_keys_df(spark, "abcd")}
    backup = back_up(sources, f"{tmp_path}/whole", "k", Budget.of_tasks(2), gzip=True)
    assert rows(backup.restore("c")) == rows(sources["c"])
    copy_dir = shutil.copytree(
        backup.path, tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    (file,) = copy_dir.glob("c/*/partition_id=1/*.json.gz")
    assert gzip.decompress(file.read_bytes()) == b'{"k":"c"}\n{"k":"d"}\n'
    file.write_bytes(file.read_bytes()[:-12])
    with pytest.raises(VerificationError, match="of c"):
        Backup(spark, str(copy_dir)).restore("c")


def test_valid_backup_is_verified_without_grouping_by_full_rows(
    spark, intact, monkeypatch
):
    source_df = make_keys_df(spark, "abcd")
    group_columns = []
    original_group_by = type(source_df).groupBy

    def spy_group_by(df, *columns):
        group_columns.extend(columns)
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(source_df), "groupBy", spy_group_by)
    intact.prove({"c": source_df})
    assert group_columns == ["partition_id", "lot"]


def test_verification_detects_moved_nulls_and_duplicate_rows(spark, tmp_path):
    schema = "k string, a string, b string, tags array<string>"
    row = ("k", "x", None, [None, "t"])
    backup = back_up({"c": table(spark, schema, [row])}, str(tmp_path), "k")
    for altered in (
        [("k", None, "x", [None, "t"])],
        [("k", "x", None, ["t", None])],
        [row] * 3,
    ):
        with pytest.raises(VerificationError, match="differ in"):
            backup.prove({"c": table(spark, schema, altered)})


def test_backup_counts_source_once_and_verification_scans_each_side_once(
    spark, tmp_path
):
    spark.range(2000).selectExpr("md5(string(id)) AS k").write.parquet(
        f"{tmp_path}/source"
    )
    sources = {"c": spark.read.parquet(f"{tmp_path}/source")}
    path = f"{tmp_path}/backup"
    # Five scans: one count, two key scans for planning, the copy, and a read-back of the output.
    assert (
        rows_read(spark, lambda: back_up(sources, path, "k", Budget.of_tasks(2)))
        == 5 * 2000
    )
    assert rows_read(spark, lambda: Backup(spark, path).prove(sources)) == 2 * 2000


def test_nested_key_backup_verifies_and_lists_nulls_and_duplicates(spark, tmp_path):
    values = [({"id": "a"}, None, 1)] * 2 + [
        ({"id": "a"}, "", None),
        ({"id": ""}, "text", 2),
    ]
    source_df = table(spark, "ref struct<id: string>, body string, lot int", values)
    backup = back_up({"c": source_df}, str(tmp_path), "ref.id")
    assert backup.restore("c", source_df).count() == 4
    docs_df = backup.documents("c")
    assert rows(docs_df, "key", "partition_id") == [("", 0)] + [("a", 1)] * 3
    assert "StructField(ref" in get_physical_plan(
        docs_df
    ) and "(lot" not in get_physical_plan(docs_df)
    with pytest.raises(NullKeyError):
        back_up({"c": source_df}, f"{tmp_path}/unkeyed", "body")


# The corrupt lines are synthetic test data.
@pytest.mark.parametrize(
    "lines", ["", '{"k":"c"}\n{"k":"d', '{"k":"c"}\n\n{"k":"d"}\n']
)
def test_verification_reports_partition_with_manifest_mismatch(
    spark, intact, tmp_path, lines
):
    copy_dir = shutil.copytree(
        intact.path, tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    (file,) = copy_dir.glob("c/*/partition_id=1/*.json")
    file.write_text(lines)
    with pytest.raises(VerificationError, match=r"partitions \[1\] of c"):
        Backup(spark, str(copy_dir)).prove({"c": make_keys_df(spark, "abcd")})


def test_unreadable_source_raises_read_error_not_verification_error(
    spark, intact, tmp_path
):
    pq.write_table(
        make_keys_df(spark, "abcd").toArrow(), file := f"{tmp_path}/source.parquet"
    )
    corrupt_file(file)
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        intact.prove({"c": spark.read.schema("k string").parquet(file)})
    assert exc_info.type is not VerificationError


def test_cli_backs_up_and_restores(spark, sample_folder, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["restore", f"{tmp_path}/backup", "--to", f"{tmp_path}/tables"])
    cli.main(
        ["backup", "--tables", sample_folder, "--to", f"{tmp_path}/backup", "members"]
    )
    cli.main(["restore", f"{tmp_path}/backup", "--to", f"{tmp_path}/tables"])
    restored, original = (
        rows(spark.read.parquet(str(Path(folder, "members.parquet"))))
        for folder in (tmp_path / "tables", sample_folder)
    )
    assert restored == original
    assert (
        capsys.readouterr().out.splitlines()
        == [json.dumps({"members": len(original)})] * 2
    )
