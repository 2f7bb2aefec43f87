"""Tests for the range planner against hand-computed cases and a brute-force reference."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, desc

from keyslice import Budget, NullKeyError, balanced_plan, plan_ranges, refine_ranges
from keyslice.operators import balance, buckets, joins, ordered
from keyslice.operators.evaluate import budget_sweep
from keyslice.operators.skew import heavy_prefixes
from keyslice.plans import FixedTarget, ranges
from tests import brute_force
from tests.odd_tables import EDGE_CASE_CHARS
from tests.support import make_keys_df, get_physical_plan, rows, table

PARTITION = ("partition_id", "min_key", "max_key", "n_rows", "weight")

FRUIT = "apple apricot avocado banana blueberry cherry date fig".split()
MULTI_SCRIPT_CHARS = ["Z", "a", "\xe9", "\u4e2d", "\uff5e", "\U0001f600"]
EXAMPLE_CASES = {
    "fruit": (FRUIT, 4, {"apple": 2, "avocado": 1, "banana": 2, "cherry": 2, "fig": 1}),
    "key that others extend": (
        ["1", *map(str, range(10, 20))],
        4,
        {"1": 2, "11": 2, "13": 2, "15": 2, "17": 2, "19": 1},
    ),
    "adjacent letters": ("aaaabbbb", 4, {"a": 4, "b": 4}),
    "hot key": ("accccccf", 4, {"a": 1, "c": 6, "f": 1}),
    "short tail": (["a", "ba", "bb", "bc", "c"], 2, {"a": 2, "bb": 2, "c": 1}),
    "fewer rows than tasks": ("ace", 20, {"a": 1, "c": 1, "e": 1}),
    "one key": ("kkkkk", 20, {"k": 5}),
    "one task": (FRUIT, 1, {"apple": 8}),
    "empty string": (["", "x"], 20, {"": 1, "x": 1}),
    "code point order": (MULTI_SCRIPT_CHARS, 20, dict.fromkeys(MULTI_SCRIPT_CHARS, 1)),
    "no rows": ([], 20, {}),
}


def make_random_keys(rng, count):
    """Generate random keys with duplicates, deeply nested prefixes and long common prefixes."""
    alphabet = rng.sample(EDGE_CASE_CHARS, rng.randint(1, 6))
    keys = [""]
    while len(keys) <= count:
        prefix = rng.choice(keys[-rng.choice([3, 30, count]) :])[
            : rng.choice([2, 10, 120])
        ]
        keys.append(prefix + rng.choice(alphabet) * rng.choice([0, 1, 1, 1, 25]))
    return keys[1:]


@pytest.mark.parametrize(
    ("keys", "tasks", "sizes"), EXAMPLE_CASES.values(), ids=EXAMPLE_CASES
)
def test_example_cases(spark, keys, tasks, sizes):
    plan = rows(
        plan_ranges(make_keys_df(spark, keys), "k", Budget.of_tasks(tasks)), *PARTITION
    )
    assert [(row[1], row[3]) for row in plan] == list(sizes.items())


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_many_weighted_groups_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(broadcast_limit)
    groups = {
        name: [
            (key, rng.choice(weights))
            for key in make_random_keys(rng, rng.choice([1, 9, 90, 900]))
        ]
        for name in [None, *range(40)]
        for weights in [rng.choice([[1], [1, 1, 2, 50], [1] * 99 + [10**12]])]
    }
    df = table(
        spark,
        "g int, k string, w long",
        [(g, *row) for g in groups for row in groups[g]],
    )
    plan_df = plan_ranges(df, "k", Budget.of_tasks(7), by=["g"], weight=col("w"))
    actual = defaultdict(list)
    for group, *partition in rows(plan_df, "g", *PARTITION):
        actual[group].append(tuple(partition))
    assert actual == {name: brute_force.plan(keys, 7) for name, keys in groups.items()}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    counts=st.dictionaries(
        st.text("ab\xe9", max_size=4), st.integers(1, 300), min_size=3
    ),
    tasks=st.integers(2, 9),
)
def test_plan_invariants(spark, counts, tasks):
    keys = [key for key, count in counts.items() for _ in range(count)]
    plan = sorted(
        plan_ranges(make_keys_df(spark, keys), "k", Budget.of_tasks(tasks)).collect()
    )
    assert plan[0].lo is None and plan[-1].hi is None
    for row in plan:
        assert row.n_rows == sum(brute_force.holds(key, row.lo, row.hi) for key in keys)
        assert row.n_rows <= row.target or row.min_key == row.max_key
    for left, right in pairwise(plan):
        assert left.hi == right.lo and left.n_rows + right.n_rows > left.target


def test_low_sample_density_does_not_affect_plan(spark, monkeypatch):
    monkeypatch.setattr(buckets, "SAMPLE_DENSITY", 1)
    keys = make_random_keys(random.Random(5), 4000)
    plan_df = plan_ranges(make_keys_df(spark, keys), "k")
    assert rows(plan_df, *PARTITION) == brute_force.plan([(key, 1) for key in keys], 20)


def test_input_partitioning_and_order_do_not_affect_plan(spark):
    df = make_keys_df(spark, make_random_keys(random.Random(6), 3000))
    assert balanced_plan(df.repartition(5), "k") == balanced_plan(
        df.orderBy(desc("k")), "k"
    )


def test_spark_job_count_is_independent_of_prefix_depth(spark):
    def count_refine_jobs(keys, job_group):
        spark.sparkContext.setJobGroup(job_group, job_group)
        leaves = rows(refine_ranges(make_keys_df(spark, keys), "k"))
        assert leaves == [
            leaf[:3] for leaf in brute_force.leaves([(key, 1) for key in keys], 75)
        ]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    deep_keys = ["a" * n for n in range(1500)]
    shallow_keys = [str(n) for n in range(1500)]
    assert count_refine_jobs(deep_keys, "deep") == count_refine_jobs(
        shallow_keys, "shallow"
    )


def test_bucket_count_stays_bounded_for_large_input(spark):
    df = spark.range(400_000).selectExpr("if(id % 3 = 0, 'hot', md5(string(id))) AS k")
    assert (
        buckets.compute_key_buckets(
            buckets.compute_key_weights(df, "k", Budget())
        ).count()
        < 1000
    )


def test_planning_uses_no_python_workers_or_joins(spark):
    physical_plan = get_physical_plan(plan_ranges(make_keys_df(spark, FRUIT), "k"))
    assert not any(
        operator in physical_plan for operator in ("Python", "Pandas", "Arrow", "Join")
    )


def test_bounded_plan_sets_lower_and_upper_bounds(spark):
    plan_df = plan_ranges(make_keys_df(spark, ["b", "\ud7ffx"]), "k", bounded=True)
    assert rows(plan_df, "lo", "hi") == [("b", "\ud7ffx"), ("\ud7ffx", "\ue000")]


def test_rejects_null_and_non_string_keys(spark):
    with pytest.raises(NullKeyError, match="1 rows"):
        plan_ranges(make_keys_df(spark, [None, "a"]), "k")
    with pytest.raises(TypeError):
        plan_ranges(spark.range(3), "id")


def test_supports_very_large_task_budget(spark):
    assert balanced_plan(
        make_keys_df(spark, "abbc"), "k", Budget.of_tasks(10**9)
    ).sizes == (1, 2, 1)


@pytest.mark.parametrize(
    ("tasks", "weights"), [(40, [1]), (300, [1, 1, 2, 50]), (10**6, [1])]
)
def test_planning_in_blocks_matches_brute_force(spark, monkeypatch, tasks, weights):
    monkeypatch.setattr(balance, "TASKS_IN_ONE_PIECE", 30)
    monkeypatch.setattr(balance, "TASKS_PER_BLOCK", 9)
    rng = random.Random(tasks)
    keys = make_random_keys(rng, 900) + [
        f"{rng.getrandbits(16):x}" for _ in range(1400)
    ]
    weighted_keys = [(key, rng.choice(weights)) for key in keys]
    df = table(spark, "k string, w long", weighted_keys)
    budget = Budget.of_tasks(tasks)
    plan = rows(plan_ranges(df, "k", budget, weight=col("w")), *PARTITION, "lo", "hi")
    assert [row[:5] for row in plan] == brute_force.plan(weighted_keys, tasks)
    boundaries = [row[1] for row in plan[1:]]
    assert [row[5:] for row in plan] == list(
        zip([None, *boundaries], [*boundaries, None])
    )


def test_large_plan_limits_leaves_per_block(spark):
    keys_df = spark.range(60_000).selectExpr("md5(string(id)) AS k")
    leaves_df = balance.compute_key_leaves(keys_df, "k", Budget.of_tasks(400_000))
    sizes = [size for _, size in leaves_df.groupBy(ordered.BLOCK).count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) <= balance.TASKS_PER_BLOCK


def test_large_boundary_and_candidate_sets_fall_back_to_joins(spark, monkeypatch):
    keys_df = make_keys_df(spark, make_random_keys(random.Random(7), 3000))
    plan = balanced_plan(keys_df, "k")
    probe_df = keys_df.union(make_keys_df(spark, [None, ""]))
    expected = rows(plan.label(probe_df, "k"))
    monkeypatch.setattr(ranges, "MAX_INLINE_CUT_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    labelled_df = plan.label(probe_df, "k")
    assert "Join" in get_physical_plan(labelled_df) and rows(labelled_df) == expected
    assert balanced_plan(keys_df, "k") == plan


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(balance, "TASKS_IN_ONE_PIECE", 30)
    monkeypatch.setattr(balance, "TASKS_PER_BLOCK", 9)


def make_mixed_keys(rng, count):
    return make_random_keys(rng, count // 2) + [
        f"{rng.getrandbits(16):x}" for _ in range(count // 2)
    ]


def test_grouped_planning_in_blocks_matches_brute_force(spark, small_blocks):
    rng = random.Random(8)
    budget = Budget.of_tasks(120)
    groups = {
        g: make_mixed_keys(rng, n)
        for g, n in {None: 900, "": 1500, "a": 200, "b": 4}.items()
    }
    df = table(
        spark, "g string, k string", [(g, key) for g in groups for key in groups[g]]
    )
    actual = defaultdict(list)
    for group, *partition in rows(
        plan_ranges(df, "k", budget, by=["g"]), "g", *PARTITION, "hi"
    ):
        actual[group].append(tuple(partition))
    for group, keys in groups.items():
        plan = brute_force.plan([(key, 1) for key in keys], budget.tasks)
        upper_bounds = [*(partition[1] for partition in plan[1:]), None]
        assert actual[group] == [
            (*partition, hi) for partition, hi in zip(plan, upper_bounds)
        ]
    grouped_leaves = balance.compute_key_leaves(df, "k", budget, by=["g"]).groupBy("g")
    n_blocks = dict(grouped_leaves.agg(count_distinct(ordered.BLOCK)).collect())
    assert n_blocks.pop("b") == 1 and min(n_blocks.values()) > 120 / 9


def test_fixed_target_with_many_partitions_is_planned_in_blocks(spark, small_blocks):
    keys_df = make_keys_df(spark, map(str, range(100)))
    assert (
        ordered.BLOCK
        in balance.compute_key_leaves(keys_df, "k", FixedTarget(size=2)).columns
    )


def test_heavy_prefixes_in_blocks_match_brute_force(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(ordered, "FEW_ROWS", 10)
    keys = make_mixed_keys(random.Random(9), 1600)
    prefixes_df = heavy_prefixes(make_keys_df(spark, keys), "k", Budget.of_tasks(100))
    assert rows(prefixes_df) == brute_force.heavy_prefixes(keys, 16)


def test_sweep_of_large_and_small_budgets_matches_brute_force(spark, small_blocks):
    keys = make_mixed_keys(random.Random(10), 1600)
    task_counts = [3, 20, 60, 200]
    sweep_df = budget_sweep(
        make_keys_df(spark, keys), "k", list(map(Budget.of_tasks, task_counts))
    )
    plan_sizes = [
        [row[3] for row in brute_force.plan([(key, 1) for key in keys], n)]
        for n in task_counts
    ]
    assert rows(sweep_df, "tasks", "n_partitions", "smallest", "largest") == [
        (n, len(sizes), min(sizes), max(sizes))
        for n, sizes in zip(task_counts, plan_sizes)
    ]
