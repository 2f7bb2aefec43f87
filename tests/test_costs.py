"""Tests for estimating pushdown read costs from footers alone and choosing a read strategy."""

import random
from itertools import batched

import pytest

from keyslice import RangePlan, ReadCosts, Slots, load_configured
from keyslice.jobs.sources import pushed_read_costs
from tests.support import find_misplaced_rows, get_physical_plan, rows
from tests.test_statistics import stored

STORES = [str(n % 25) for n in range(200)]


@pytest.mark.parametrize(
    "plan", [Slots(-1, 12), RangePlan(("10", "105", "2", "x"), (1,) * 5)]
)
def test_slice_cost_counts_overlapping_blocks_that_may_match_filter(
    spark, tmp_path, plan
):
    keys = sorted(STORES) + random.Random(0).sample(STORES, 50)
    records = list(zip([*keys, *[None] * 10], range(260)))
    costs = ReadCosts(
        stored(spark, f"{tmp_path}/t", records, readable=[]), "k", plan, "n >= 25"
    )
    block_bounds = [(min(block), max(block)) for block in batched(keys[20:], 10)]
    overlaps = [
        [
            upper >= (lo or "") and (hi is None or lower < hi)
            for lower, upper in block_bounds
        ]
        for lo, hi in map(plan.bounds, range(plan.count))
    ]
    assert rows(costs.per_slice()) == [
        (n, sum(mask), 10 * sum(mask)) for n, mask in enumerate(overlaps)
    ]
    assert costs.amplification == pytest.approx(
        sum(map(sum, overlaps)) / sum(map(any, zip(*overlaps)))
    )


def test_empty_plan_has_no_read_cost(spark, tmp_path):
    costs = ReadCosts(stored(spark, f"{tmp_path}/t", [("a", 1)]), "k", RangePlan())
    assert rows(costs.per_slice()) == [] and costs.amplification == 1


@pytest.mark.parametrize(
    ("keys", "is_shuffled"), [(sorted(STORES), False), (STORES, True)]
)
def test_auto_pushdown_requires_files_sorted_by_key(spark, tmp_path, keys, is_shuffled):
    source = stored(spark, f"{tmp_path}/t", zip(keys), schema="k string")
    options = {"path": source.path, "pushdown": "auto", "partitionKey": "k"}
    options |= {"partitioner": "numbers", "lowestNumber": "0", "highestNumber": "11"}
    df = load_configured(spark, options)
    assert (
        "Exchange" in get_physical_plan(df)
    ) == is_shuffled and not find_misplaced_rows(df)
    assert rows(df) == sorted((key, int(key)) for key in keys if int(key) < 12)


def test_receipts_sorted_by_id_favor_pushdown_by_id_but_not_by_store(
    spark, sample_folder
):
    results = rows(
        pushed_read_costs(spark, sample_folder), "key_name", "beats_a_shuffle"
    )
    assert dict(results) == {"_id": True, "store_id": False}
