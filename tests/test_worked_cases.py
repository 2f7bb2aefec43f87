"""Operator tests with hand-computed expected results, covering nulls and boundary values."""

import pytest
from pyspark.sql.functions import col

from keyslice import Budget, RangePlan, Slots, filter_match, plan_ranges
from keyslice.operators import (
    evaluate,
    profile,
    range_sets,
    range_tables,
    replica,
    reshape,
    skew,
    slots,
)
from keyslice.sources import dump
from tests.support import make_keys_df, rows, table

TWO_TASKS = Budget.of_tasks(2)


@pytest.fixture(scope="module")
def grouped(spark):
    keys = {
        "x": ["abc", "abd", "ab", None],
        "y": ["", "퟿z"],
        "z": [None],
        None: ["\U0010ffff"],
    }
    return table(spark, "g string, k string", [(g, k) for g in keys for k in keys[g]])


def make_ranges_df(spark, *ranges):
    return table(spark, "range_id long, lo string, hi string", ranges)


def make_range_counts_df(spark, *ranges):
    return table(spark, "g string, lo string, hi string, n_rows long", ranges)


def test_filter_match_keeps_only_rows_where_predicate_is_true(spark):
    keys_df = make_keys_df(spark, ["a", "b", "c", None])
    assert rows(filter_match(keys_df, "k >= 'b'")) == rows(
        filter_match(keys_df, keys_df.k != "a")
    )
    assert rows(filter_match(keys_df, "k >= 'b'")) == [("b",), ("c",)]
    counts = [
        profile.count_matched(keys_df, predicate).first()[0]
        for predicate in (None, "k < 'b'", "k < 'a'")
    ]
    assert counts == [4, 1, 0]


def test_partition_sizing_rounds_down_with_minimum_target_of_one(spark):
    keys_df = make_keys_df(spark, [*"abcdef", None])
    assert rows(profile.size_partitions(keys_df, Budget(149, 50))) == [(7, 2, 3)]
    assert rows(profile.size_partitions(keys_df, Budget(150, 50), "k > 'e'")) == [
        (1, 3, 1)
    ]


def test_key_bounds_include_lo_and_exclude_hi(grouped):
    assert rows(profile.key_bounds(grouped, "k", by=["g"], within=("ab", "abd"))) == [
        (None, "\U0010ffff", "\U0010ffff", None, None),
        ("x", "ab", "abd", "ab", "abc"),
        ("y", "", "퟿z", None, None),
        ("z", None, None, None, None),
    ]


def test_common_prefix_can_be_full_key_or_empty(grouped):
    prefixes_df = profile.common_prefix(grouped, "k", by=["g"]).where(
        "prefix IS NOT NULL"
    )
    assert rows(prefixes_df, "g", "prefix", "lcp") == [
        (None, "\U0010ffff", 1),
        ("x", "ab", 2),
        ("y", "", 0),
    ]


def test_covering_range_skips_surrogates_and_is_unbounded_after_max_code_point(grouped):
    assert rows(profile.covering_range(grouped, "k", by=["g"])) == [
        (None, "\U0010ffff", None),
        ("x", "ab", "b"),
        ("y", "", ""),
    ]


def test_candidate_keys_rank_by_largest_group_with_nulls_grouped_together(spark):
    values = [("1", None, "é"), ("", None, "é"), ("333", "x", "")]
    ranked_df = profile.rank_candidate_keys(
        table(spark, "c string, b string, a string", values), "cba"
    )
    columns = (
        "key_rank",
        "key_name",
        "n_null",
        "n_empty",
        "n_distinct",
        "max_length",
        "largest_group",
    )
    assert rows(ranked_df, *columns) == [
        (1, "c", 0, 1, 3, 3, 1),
        (2, "a", 0, 1, 2, 1, 2),
        (3, "b", 2, 0, 1, 1, 2),
    ]


def test_range_report_is_sorted_by_key_and_includes_empty_ranges(spark):
    ranges_df = make_ranges_df(spark, (7, "m", None), (8, None, "c"), (9, "c", "m"))
    report_df = range_sets.range_report(
        make_keys_df(spark, ["", "b", "m", None]), "k", ranges_df
    )
    assert rows(report_df, "range_no", "range_id", "n_rows", "total_rows") == [
        (0, 8, 2, 3),
        (1, 9, 0, 3),
        (2, 7, 1, 3),
    ]


def test_coverage_violations_list_rows_matching_zero_or_multiple_ranges(spark):
    ranges_df = make_ranges_df(spark, (1, None, "c"), (2, "b", "d"), (3, "z", "a"))
    violations_df = range_sets.find_coverage_violations(
        make_keys_df(spark, ["a", "b", "c", "d", None]), "k", ranges_df
    )
    assert rows(violations_df, "k", "n_ranges") == [(None, 0), ("b", 2), ("d", 0)]


def test_case_and_padding_insensitive_collation_reassigns_keys(spark):
    ranges_df = make_ranges_df(spark, (1, None, "b "), (2, "b ", None))
    comparison_df = range_sets.compare_collations(
        make_keys_df(spark, ["Z", "a", "b", "c", None]), "k", ranges_df
    )
    assert rows(comparison_df) == [(1, 3, 1, 2, 0), (2, 1, 3, 0, 2)]


def test_close_gaps_assigns_gap_to_next_range(spark):
    ranges_df = make_range_counts_df(
        spark, ("x", "k", "mq", 1), ("x", "a", "c", 1), (None, "a", "", 1)
    )
    assert rows(range_tables.close_gaps(ranges_df, by=["g"])) == [
        (None, "a", "a", None),
        ("x", "a", "a", "c"),
        ("x", "k", "c", "n"),
    ]


def test_pack_ranges_merges_up_to_target_size_inclusive(spark):
    range_counts = [(None, lo, lo + "z", n) for lo, n in zip("abcde", [2, 3, 0, 9, 1])]
    packed_df = range_tables.pack_ranges(
        make_range_counts_df(spark, *range_counts), Budget.of_tasks(3), by=["g"]
    )
    assert rows(packed_df) == [
        (None, 0, "a", "cz", 3, 5, False),
        (None, 1, "d", "dz", 1, 9, True),
        (None, 2, "e", "ez", 1, 1, False),
    ]


def test_range_validation_uses_running_max_upper_bound(spark):
    bounds = ["af", "bc", "cc", "da", "fg", "hi"]
    ranges_df = make_range_counts_df(spark, *((None, lo, hi, 0) for lo, hi in bounds))
    assert rows(
        range_tables.check_range_sets(ranges_df, by=["g"]), "lo", "fault", "reach"
    ) == [
        ("b", "overlap", "f"),
        ("c", "empty", None),
        ("d", "inverted", None),
        ("h", "gap", "g"),
    ]


def test_audit_counts_boundary_key_in_upper_partition(spark):
    audit_df = evaluate.audit_ranges(
        make_keys_df(spark, ["a", "m", "n", None]), "k", RangePlan("mx", (1, 1, 1))
    )
    assert rows(audit_df) == [
        (0, None, "m", 1, 1, True, 3),
        (1, "m", "x", 1, 2, False, 3),
        (2, "x", None, 1, 0, False, 3),
    ]


def test_replan_movement_counts_rows_per_old_and_new_partition_pair(spark):
    old_plan = RangePlan("c", (2, 2))
    new_plan = RangePlan("b", (1, 3))
    movement_df = evaluate.replan_movement(
        make_keys_df(spark, [*"abcd", None]), "k", old_plan, new_plan
    )
    assert rows(movement_df) == [
        (0, 0, 1, "a", "a"),
        (0, 1, 1, "b", "b"),
        (1, 1, 2, "c", "d"),
    ]


def test_more_tasks_do_not_shrink_hot_key_partition(spark):
    sweep_df = evaluate.budget_sweep(
        make_keys_df(spark, "abbbcd"), "k", [TWO_TASKS, Budget(60, 10)]
    )
    assert rows(sweep_df) == [(2, 2, 3, 3, 0, 1, 3), (60, 6, 1, 4, 1, 1, 3)]
    with pytest.raises(ValueError, match="null key"):
        evaluate.budget_sweep(make_keys_df(spark, [None]), "k", [TWO_TASKS])


def test_slots_skip_more_rows_than_ranges(spark):
    keys_df = make_keys_df(spark, ["1", "1", "3", "03", None])
    assert rows(evaluate.compare_strategies(keys_df, "k", Slots(1, 3), TWO_TASKS)) == [
        ("numbers", 3, 1, 3, 2, 2, 2.0),
        ("ranges", 3, 0, 4, 1, 2, 1.5),
    ]


def test_reconcile_classifies_mismatches_with_null_safe_equality(spark):
    source_df = table(
        spark, "k string, v int", [("a", None), ("m", 1), ("n", 2), ("o", 3)]
    )
    replica_df = table(
        spark,
        "k string, v int",
        [("a", None), ("n", 2), ("n", 2), ("o", None), ("z", 1)],
    )
    assert rows(
        replica.reconcile(source_df, replica_df, "k", ["v"], RangePlan("m", (1, 3)))
    ) == [
        (0, 1, 1, 0, 0, 0, 0, True),
        (1, 3, 4, 1, 1, 1, 1, False),
    ]


def test_missing_key_runs_end_at_next_replicated_key(spark):
    runs_df = replica.missing_key_runs(
        make_keys_df(spark, "abcde"), make_keys_df(spark, ["c", "c", "aa", None]), "k"
    )
    assert rows(runs_df) == [("a", "b", "c", 2), ("d", "e", None, 2)]


def test_split_hot_keys_evenly_splits_only_keys_above_target_size(spark):
    keys = ["hot"] * 7 + ["full"] * 3 + [None] * 5
    df = table(spark, "k string, id string", zip(keys, "abcdefghijklmno"))
    assert rows(skew.split_hot_keys(df, "k", "id", Budget.of_tasks(5))) == [
        ("hot", 0, "a", "c", 3),
        ("hot", 1, "d", "e", 2),
        ("hot", 2, "f", "g", 2),
    ]


def test_only_oversized_ranges_are_split(spark):
    keys_df = make_keys_df(spark, "abcdef")
    splits_df = make_keys_df(spark, ["c", "c", "x", None])
    assert rows(
        reshape.split_oversized_ranges(keys_df, "k", splits_df, Budget.of_tasks(3))
    ) == [
        (0, None, "a", "b", 2, False),
        (1, "c", "c", "d", 2, True),
        (2, "c", "e", "f", 2, True),
    ]


def test_shortest_separator_ends_at_first_differing_character(spark):
    plan_df = plan_ranges(make_keys_df(spark, ["door", "doorway", "dove😀"]), "k")
    bounds = rows(reshape.shortest_separators(plan_df), "partition_id", "lo", "hi")
    assert bounds == [(0, None, "doorw"), (1, "doorw", "dov"), (2, "dov", None)]


def test_batches_do_not_cross_partition_boundaries(spark):
    batches_df = reshape.read_batch_bounds(
        make_keys_df(spark, [*"abcde", None]), "k", RangePlan("d", (3, 2)), 2
    )
    assert rows(batches_df) == [
        (0, 0, "a", "b", 2),
        (0, 1, "c", "c", 1),
        (1, 0, "d", "e", 2),
    ]


def test_null_keys_get_dedicated_partition(spark):
    plan_df = reshape.plan_nullable_key(
        make_keys_df(spark, ["", "a", None, None]), "k", TWO_TASKS
    )
    assert rows(plan_df) == [
        (-1, None, None, 2, True),
        (0, "", "", 1, False),
        (1, "a", "a", 1, False),
    ]


def test_empty_slots_merge_into_partition_unless_it_is_oversized(spark):
    keys_df = make_keys_df(spark, [*"134444", "6", "03", None])
    assert rows(
        slots.pack_number_slots(keys_df, "k", Slots(1, 5), Budget.of_tasks(3))
    ) == [
        (0, 1, 3, 2, False),
        (1, 4, 4, 4, True),
        (2, 5, 5, 0, False),
    ]


def test_slot_coverage_reports_skip_reasons(spark):
    keys_df = make_keys_df(
        spark, ["1", "5", "5", "6", "9" * 30, "05", " 5", "-0", "5.0", "", None]
    )
    assert rows(slots.slot_coverage(keys_df, "k", Slots(1, 5))) == [
        ("misspelt", 3, 3),
        ("null", 1, 0),
        ("other", 2, 2),
        ("outside", 2, 2),
        ("read", 3, 2),
    ]


def test_slot_intervals_use_numeric_order(spark):
    keys_df = make_keys_df(
        spark, ["-1", "0", "9", "10", "10", "011", "2147483647", "2147483648", None]
    )
    assert rows(slots.infer_slot_intervals(keys_df, "k")) == [
        (-1, 0, 2, 1),
        (9, 10, 3, 2),
        (2**31 - 1, 2**31 - 1, 1, 1),
    ]


def test_forecast_extrapolates_trend_without_shrinking_slots(spark):
    periods = {"1": [1, 2, 2, 3, 3, 3, 4, None], "2": [1, 1], None: [1]}
    df = table(spark, "k string, p int", [(k, p) for k in periods for p in periods[k]])
    forecast_df = slots.forecast_slot_growth(
        df, "k", Slots(1, 3), col("p"), periods=3, ahead=1, budget=Budget.of_tasks(6)
    )
    assert rows(forecast_df) == [
        pytest.approx((0, 6, 10, 5)),
        pytest.approx((1, 2, 2, 1)),
    ]


def test_dump_keys_must_be_top_level_strings(spark):
    # Synthetic JSON lines; the last one is deliberately truncated.
    bodies = [
        '{"s": "2", "i": ""}',
        '{"s": 2, "i": "a"}',
        '{"s": null, "i": "b", "o": {"s": "1"}}',
    ]
    lines_df = table(spark, "body string", zip([*bodies, None, '{"s": "1"']))
    assert rows(dump.load_dump_by_slots(lines_df, "s", Slots(1, 2))) == [
        (0, "1", 0),
        (1, "2", 1),
    ]
    assert rows(dump.profile_key_types(lines_df)) == [
        ("i", 3, 0, 0, 0, 0, True),
        ("o", 0, 0, 0, 1, 2, False),
        ("s", 1, 1, 1, 0, 0, False),
    ]
