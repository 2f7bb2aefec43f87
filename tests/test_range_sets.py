"""Check user-defined range sets against brute force, with both inline and paged boundaries."""

import random

import pytest

from keyslice.operators import cells, joins, ordered, range_sets
from keyslice.operators.range_sets import RangeSet
from tests.brute_force import holds
from tests.support import in_order, get_physical_plan, rows, table


def texts(seed, count):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("ab \xe9\U0001f600", k=rng.randrange(4)))
        for _ in range(count)
    )
    return [None if rng.random() < 0.1 else word for word in words]


KEYS = list(enumerate(texts(1, 200) + ["a"] * 100))
RANGES = list(zip(range(100, 40, -1), texts(2, 60), texts(3, 60)))
MATCHING_RANGE_IDS = {
    n: [range_id for range_id, lo, hi in RANGES if holds(key, lo, hi)]
    for n, key in KEYS
}


@pytest.fixture(scope="module", params=["listed", "paged"])
def range_set(request, spark):
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "paged":
            patch.setattr(cells, "MAX_LISTED_CUTS", 20)
            patch.setattr(cells, "CUTS_PER_PAGE", 4)
            patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
            patch.setattr(ordered, "FEW_ROWS", 0)
            patch.setattr(range_sets, "FEW_ROWS", 0)
        yield RangeSet(table(spark, "range_id long, lo string, hi string", RANGES))


@pytest.fixture(scope="module")
def keys(spark):
    return table(spark, "n int, k string", KEYS)


def test_assign_returns_all_matching_ranges_without_cross_join(range_set, keys):
    assigned = range_set.assign(range_set.locate(keys, "k"))
    assert assigned.columns == ["n", "k", "range_id"]
    assert rows(assigned, "n", "range_id") == in_order(
        (n, r) for n in MATCHING_RANGE_IDS for r in MATCHING_RANGE_IDS[n]
    )
    assert not any(
        join in get_physical_plan(assigned) for join in ("NestedLoop", "Cartesian")
    )


def test_count_returns_row_count_per_range(range_set, keys):
    expected = [
        (r, lo, hi, sum(r in ids for ids in MATCHING_RANGE_IDS.values()))
        for r, lo, hi in RANGES
    ]
    assert rows(range_set.count(range_set.locate(keys, "k"))) == in_order(expected)


def test_cover_returns_match_count_and_lowest_range_id(range_set, keys):
    expected = [
        (n, len(ids), min(ids, default=None)) for n, ids in MATCHING_RANGE_IDS.items()
    ]
    assert rows(range_set.cover(keys, "k"), "n", "n_ranges", "range_id") == expected
