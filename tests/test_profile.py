"""Check key filters and key statistics against manually computed results."""

import pytest

from keyslice import Budget, Slots, number_slots, prefix_histogram
from keyslice.jobs.shop import load_table
from keyslice.operators.filters import filter_key_equals, filter_key_range
from keyslice.operators.skew import equal_depth_cuts, heavy_prefixes, hot_keys
from tests.support import make_keys_df, get_physical_plan, rows

STORE_IDS = [
    "1",
    "1",
    "2",
    "5",
    "6",
    "0",
    "-1",
    "01",
    "+1",
    " 1",
    "1.0",
    "10",
    "x",
    "",
    None,
]


@pytest.mark.parametrize(
    ("slots", "counts"),
    [
        (Slots(1, 5), [2, 1, 0, 0, 1]),
        (Slots(-1, 1), [1, 1, 2]),
        (Slots(2, 2), [1]),
        (Slots(5, 1), []),
        (Slots(-2000, 1), [0] * 1999 + [1, 1, 2]),
    ],
)
def test_number_slots(spark, slots, counts):
    actual = number_slots(make_keys_df(spark, STORE_IDS), "k", slots)
    assert rows(actual) == [
        (n, str(slots.lowest + n), count) for n, count in enumerate(counts)
    ]


def test_equality_filter_rejects_null_number(spark):
    with pytest.raises(ValueError, match="None"):
        filter_key_equals(make_keys_df(spark, STORE_IDS), "k", None)


def test_key_filters_are_pushed_down(spark, sample_folder):
    receipts = load_table(spark, sample_folder, "receipts")
    physical_plan = get_physical_plan(filter_key_range(receipts, "_id", "68", "69"))
    assert "GreaterThanOrEqual(_id,68), LessThan(_id,69)" in physical_plan
    assert "EqualTo(store_id,3)" in get_physical_plan(
        filter_key_equals(receipts, "store_id", 3)
    )
    assert "In(store_id, [1,2,3])" in get_physical_plan(
        Slots(1, 3).select(receipts, "store_id")
    )


def test_hot_key_threshold_is_exclusive_and_counts_null_rows(spark):
    keys = make_keys_df(spark, [*"aaabbbb", *[None] * 5])
    assert rows(hot_keys(keys, "k", Budget.of_tasks(4))) == [("b", 4)]


def test_dense_histogram_skips_surrogates_and_keeps_key_equal_to_prefix(spark):
    keys = make_keys_df(spark, ["p", "p\ud7fex", "p\ue001", "p\ue001y", None])
    nonempty_bins = [("p", 1), ("p\ud7fe", 1), ("p\ue001", 2)]
    assert rows(prefix_histogram(keys, "k")) == nonempty_bins
    empty_bins = [("p\ud7ff", 0), ("p\ue000", 0)]
    assert rows(prefix_histogram(keys, "k", dense=True)) == sorted(
        nonempty_bins + empty_bins
    )


def test_duplicate_key_spans_multiple_quantile_boundaries(spark):
    boundaries = equal_depth_cuts(make_keys_df(spark, "abbbbcde"), "k", 4)
    assert rows(boundaries) == [(1, "b", 1, 4), (2, "b", 1, 4), (3, "c", 5, 1)]


def test_heavy_prefixes_include_individual_hot_keys(spark):
    keys = make_keys_df(
        spark, ["xa"] * 4 + ["xab", "xba", "xbb", "xbc", "xbd"] + ["zz"] * 4
    )
    assert rows(heavy_prefixes(keys, "k", Budget.of_tasks(4))) == [
        ("", 13, 0, 0),
        ("x", 9, 1, 0),
        ("xa", 5, 2, 5),
        ("xb", 4, 2, 4),
        ("zz", 4, 1, 4),
    ]
