"""Code paths for skewed groups and large lookup tables, forced to run on small datasets."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from keyslice import Budget
from keyslice.operators import joins, ordered, packing
from keyslice.operators.changes import ChangeSet
from tests import brute_force
from tests.support import in_order, get_physical_plan, rows, table


def partitions(weights, n_tasks):
    """Yield each next-fit partition's ID, first and last index, item count and total weight."""
    partition_ids = brute_force.next_fit(weights, max(1, sum(weights) // n_tasks))
    for partition_id, group in groupby(range(len(weights)), partition_ids.__getitem__):
        indices = list(group)
        yield partition_id, indices[0], indices[-1], len(indices), sum(
            weights[n] for n in indices
        )


@pytest.fixture(scope="module")
def skewed(spark):
    """A third of the rows are in the null group, a third in group 'hot', the rest in small ones."""
    group = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 101) END"
    value = "if(id % 7 = 0, NULL, hash(id) % 1000)"
    return spark.range(6000).selectExpr(
        f"{group} AS g", "md5(string(id)) AS k", f"{value} AS v"
    )


def test_splits_only_large_groups_and_limits_block_size(skewed):
    blocks_df = ordered.split_large_groups(skewed, ["g"], ["k"], rows_per_task=500)
    sizes = rows(blocks_df.groupBy("g", ordered.BLOCK).count(), "g", "count")
    n_blocks = {
        group: len(list(blocks)) for group, blocks in groupby(sizes, lambda row: row[0])
    }
    assert {group for group, count in n_blocks.items() if count > 1} == {None, "hot"}
    assert max(size for _, size in sizes) <= 500


@pytest.mark.parametrize("by", [["g"], []])
def test_running_aggregates_match_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy("k")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "k",
        coalesce(F.sum("v").over(preceding_window), lit(0)),
        F.max("v").over(preceding_window),
        lead("k").over(window).isNull(),
    )
    actual = ordered.with_running_aggregates(
        skewed, ["k"], by, sums={"s": col("v")}, maxima={"m": col("v")}
    )
    assert ordered.BLOCK in get_physical_plan(actual)
    assert rows(actual, "k", "s", "m", "is_last") == rows(expected)


@pytest.mark.parametrize("weights", [[0, 0, 1, 2, 9], [0] * 60 + [3, 500], [-4, 0, 5]])
def test_packing_across_blocks_matches_single_pass_packing(spark, monkeypatch, weights):
    monkeypatch.setattr(packing, "ITEMS_PER_FOLD", 100)
    rng = random.Random(len(weights))
    sizes = {None: 400, "hot": 300, "few": 7, "one": 1}
    group_weights = {
        group: rng.choices(weights, k=size) for group, size in sizes.items()
    }
    items = [
        (group, *item)
        for group in group_weights
        for item in enumerate(group_weights[group])
    ]
    df = table(spark, "g string, n int, weight long", rng.sample(items, len(items)))
    packed = packing.pack_groups(df, "n", Budget.of_tasks(4), ["g"])
    assert rows(
        packed, "g", "partition_id", "first.n", "last.n", "n_items", "weight"
    ) == in_order(
        (group, *row)
        for group, values in group_weights.items()
        for row in partitions(values, 4)
    )


def test_packing_with_high_partition_count(spark):
    weights = random.Random(0).choices(range(9), k=3000)
    df = table(spark, "n int, weight long", enumerate(weights))
    packed = packing.pack_groups(df, "n", Budget.of_tasks(900))
    actual = rows(packed, "partition_id", "first.n", "last.n", "n_items", "weight")
    assert actual == list(partitions(weights, 900))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_salted_and_matches_broadcast_join(
    spark, monkeypatch, skewed, how
):
    dim = table(
        spark,
        "g string, x int",
        [(None, 1), ("hot", 2), ("hot", 3), ("5", 4), ("no", 5)],
    )
    lookup = joins.Lookup(dim, ["g"])
    broadcast = lookup.attach(skewed, how)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    salted = lookup.attach(skewed, how)
    assert "__salt" in get_physical_plan(salted) and "__salt" not in get_physical_plan(
        broadcast
    )
    expected = skewed.join(dim, skewed.g.eqNullSafe(dim.g), how).drop(dim.g)
    assert rows(salted) == rows(broadcast) == rows(expected)


@pytest.mark.parametrize("is_small", [True, False])
def test_documents_are_shuffled_only_for_a_large_change_set(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000 if is_small else 10)
    documents = table(
        spark, "k string, v int, note string", zip("abc", (1, 2, 3), "xyz")
    )
    changes = [
        (2, "a", "replace", None),
        (1, "a", "delete", None),
        (3, "b", "delete", None),
    ]
    changes += [(4, "d", "insert", 4), (5, "e", "delete", None)]
    change_feed = table(
        spark, "change_id long, k string, change_type string, v int", changes
    )
    merged = ChangeSet(change_feed, "k", ["v"]).apply(documents)
    assert ("FullOuter" in get_physical_plan(merged)) != is_small
    assert rows(merged) == [("a", None, "x"), ("c", 3, "z"), ("d", 4, None)]
