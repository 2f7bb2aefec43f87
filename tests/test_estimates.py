"""Tests that estimates stay within their documented error bounds of the exact counts."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from keyslice.jobs import estimates, sql
from keyslice.operators.approx import approx_hot_keys
from keyslice.operators.distribution import KeyDistribution
from tests.brute_force import holds
from tests.support import make_keys_df, run_duckdb_query, rows


def column(folder, select_sql):
    return run_duckdb_query(folder, f"SELECT {select_sql}")[0].to_pylist()


def assert_hot_keys(estimated_counts, keys):
    exact_counts = Counter(keys)
    assert {
        key for key, n in exact_counts.items() if n > len(keys) / 200
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= len(keys) / 250
        assert abs(estimate - exact_counts[key]) <= len(keys) / 1000 + 1


def test_approx_plan_is_balanced_with_exact_row_counts(spark, shop_folder):
    keys = column(shop_folder, "_id FROM receipts")
    plan = rows(estimates.approx_plan_ranges(spark, shop_folder))
    partition_ids, lower_bounds, upper_bounds, _ = zip(*plan)
    assert (
        partition_ids == tuple(range(20))
        and lower_bounds[0] is None
        and upper_bounds[-1] is None
    )
    assert list(lower_bounds[1:]) == list(upper_bounds[:-1]) == sorted(lower_bounds[1:])
    for _, lo, hi, n_rows in plan:
        assert n_rows == sum(holds(key, lo, hi) for key in keys)
        assert abs(n_rows - len(keys) / 20) <= len(keys) / 100 + 2


def test_detects_hot_skus(spark, shop_folder):
    estimated_counts = dict(rows(estimates.approx_hot_keys(spark, shop_folder)))
    assert_hot_keys(
        estimated_counts, column(shop_folder, "sku FROM receipts WHERE sku IS NOT NULL")
    )


def test_detects_hot_keys_when_sketch_overflows(spark):
    keys = (
        [str(n) for n in range(99_000)] + ["over"] * 501 + ["under"] * 399 + [""] * 100
    )
    hot_keys_df = approx_hot_keys(
        make_keys_df(spark, keys).repartition(3), "k", 1 / 200, 1 / 1000
    )
    assert_hot_keys(dict(rows(hot_keys_df)), keys)


def test_sampled_range_counts(spark, shop_folder):
    keys = column(shop_folder, "_id FROM receipts WHERE status = 'paid'")
    actual = rows(estimates.approx_range_counts(spark, shop_folder))
    assert [row[0] for row in actual] == sorted(
        column(shop_folder, f"* FROM {sql.saved('coarse')}")
    )
    for _, lo, hi, n_sampled, est_rows in actual:
        exact_count = sum(holds(key, lo, hi) for key in keys)
        assert n_sampled <= exact_count and est_rows == 10 * n_sampled
        assert abs(est_rows - exact_count) <= 50 + 18 * math.sqrt(exact_count)


def test_distinct_keys_per_store(spark, shop_folder):
    exact_counts = run_duckdb_query(
        shop_folder,
        f"""SELECT partition_id, count(*), count(DISTINCT member_id), count(DISTINCT sku)
        FROM receipts JOIN {sql.slots(1, 200)} ON store_id = key_value GROUP BY 1 ORDER BY 1""",
    )
    actual = rows(estimates.approx_distinct_keys(spark, shop_folder))
    for row, expected in zip(
        actual, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)


def test_learned_positions_are_monotonic_and_within_error_bounds(spark, shop_folder):
    actual = rows(estimates.learned_key_position(spark, shop_folder))
    assert [key for key, *_ in actual] == sorted(
        column(shop_folder, "_id FROM receipts")
    )
    assert all(left[1] <= right[1] for left, right in pairwise(actual))
    assert all(
        partition == min(19, int(20 * position)) for _, position, partition in actual
    )
    errors = [
        abs(position * len(actual) - rank)
        for rank, (_, position, _) in enumerate(actual)
    ]
    assert max(errors, default=0) <= 0.02 * len(actual) + 1
    assert sum(errors) <= (0.005 * len(actual) + 1) * len(actual)


def test_distribution_model_is_compact_and_balances_unseen_keys(spark):
    key_expr = "if(id % 3 = 0, 'deep/prefix/', '') || md5(string(id)) AS k"
    model = KeyDistribution.fit(spark.range(100_000).selectExpr(key_expr), "k")
    assert len(model.knots) + len(model.ranks) <= 2000
    holdout_df = model.route(
        spark.range(100_000, 170_000).selectExpr(key_expr), "k", partitions=7
    )
    sizes = dict(rows(holdout_df.groupBy("partition_id").count()))
    assert sizes == pytest.approx(dict.fromkeys(range(7), 10_000), rel=0.05)
