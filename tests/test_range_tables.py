"""Persistent range tables: bucket-to-range mapping and shuffle-free joins and grouping by key."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from keyslice import PlanMismatchError, RangePlan, RangeTable
from keyslice.files import Journal
from keyslice.functions.steering import with_hash_salt
from keyslice.jobs.archives import stored_layout_job
from tests.support import (
    make_keys_df,
    find_misplaced_rows,
    get_physical_plan,
    rows,
    table,
)

PLAN = RangePlan(("c", "m", "x"), (1, 1, 1, 1))


def stored(spark, path, schema, *batches):
    template_df = table(spark, schema, [])
    RangeTable.create(template_df, template_df.columns[0], PLAN, str(path))
    for records in batches:
        RangeTable(spark, str(path)).append(table(spark, schema, records))
    return RangeTable(spark, str(path))


def test_salt_maps_any_key_to_any_target_hash(spark):
    target = expr(
        "if(id < 3, array(0, -2147483648, 2147483647)[int(id % 3)], hash(id))"
    )
    keys = spark.range(5000).select(
        expr("nullif(string(id), '7') AS k"), target.alias("wanted")
    )
    salted = with_hash_salt(keys, "steer", col("k"), col("wanted"))
    assert salted.where("hash(k, steer) = wanted").count() == 5000


def test_each_bucket_holds_one_range_and_append_preserves_existing_files(
    spark, tmp_path
):
    target = stored(spark, tmp_path / "it's", "k string", zip(["c", "a", None, "z"]))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    target.append(make_keys_df(spark, ["", "lzz", "x"]))
    buckets = {}
    for file in tmp_path.rglob("*.parquet"):
        bucket = int(file.name.split(".")[0].rpartition("_")[2])
        buckets.setdefault(bucket, set()).update(
            pq.ParquetFile(file).read()["k"].to_pylist()
        )
    assert (
        buckets == {0: {None, "", "a"}, 1: {"c", "lzz"}, 3: {"x", "z"}}
        and target.n_rows == 7
    )
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_anti"])
def test_table_copies_not_in_catalog_join_without_shuffle(spark, tmp_path, how):
    left = [("a", 1), ("m", 2), ("m", 3), (None, 4)]
    right = [("m", 5), ("z", 6), (None, 7)]
    stored(spark, tmp_path / "first/left", "k string, a int", left[:2], left[2:])
    stored(spark, tmp_path / "first/right", "other string, b int", right)
    shutil.copytree(tmp_path / "first", tmp_path / "copy")
    sides = [
        RangeTable(spark, f"{tmp_path}/copy/{side}").read()
        for side in ("left", "right")
    ]
    joined = sides[0].join(sides[1], how).rows()
    expected = DataFrame.join(
        *(table(spark, "k string, n int", s) for s in (left, right)), "k", how
    )
    assert rows(joined) == rows(PLAN.label(expected, "k").fillna({"partition_id": 0}))
    assert "Exchange" not in get_physical_plan(joined) and not find_misplaced_rows(
        joined
    )


def test_stored_layout_job_groups_and_joins_without_shuffle(spark, sample_folder):
    result = stored_layout_job(spark, sample_folder)
    assert "Exchange" not in get_physical_plan(result) and not find_misplaced_rows(
        result
    )


def test_large_range_is_split_across_tasks_and_joins_without_shuffle(spark, tmp_path):
    plan = RangePlan(("8",), (500_000, 500_000))
    keys = spark.range(2000).selectExpr("md5(string(id)) AS k")
    left, right = (
        RangeTable.create(keys, "k", plan, f"{tmp_path}/{n}") for n in range(2)
    )
    for side in (left, left, right):
        side.append(keys)
    counts = RangeTable(spark, left.path).read().per_key(count("*").alias("n"))
    joined = counts.join(RangeTable(spark, right.path).read()).rows()
    assert rows(joined) == rows(plan.label(keys.withColumn("n", lit(2)), "k"))
    assert "Exchange" not in get_physical_plan(joined)
    sizes = Counter(rows(joined, spark_partition_id(), "partition_id"))
    assert (
        sorted(sizes) == [(task, task // 4) for task in range(8)]
        and max(sizes.values()) < 350
    )
    coarse_table = RangeTable.create(
        keys, "k", plan, f"{tmp_path}/coarse", buckets_per_range=1
    )
    with pytest.raises(PlanMismatchError):
        counts.join(coarse_table.read())


def test_join_rejects_tables_with_different_boundaries(spark, tmp_path):
    keys = make_keys_df(spark, [])
    first = RangeTable.create(keys, "k", PLAN, f"{tmp_path}/first")
    second = RangeTable.create(
        keys, "k", RangePlan(("c", "n", "x"), PLAN.sizes), f"{tmp_path}/2"
    )
    with pytest.raises(PlanMismatchError):
        first.read().join(second.read())
    with pytest.raises(FileExistsError):
        RangeTable.create(keys, "k", PLAN, first.path)


def test_append_is_idempotent_after_crash_and_rerun(spark, tmp_path, monkeypatch):
    target = stored(spark, tmp_path, "k string")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Journal, "publish", None)
        target.append(make_keys_df(spark, "az"), batch="monday")
    assert (
        list(Path(target.path).rglob("*.parquet")) and rows(target.read().rows()) == []
    )
    for _ in range(2):
        RangeTable(spark, target.path).append(make_keys_df(spark, "az"), batch="monday")
    reopened = RangeTable(spark, target.path).read()
    assert rows(reopened.where("k < 'zz'").rows()) == [("a", 0), ("z", 3)]
