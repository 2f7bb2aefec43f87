"""SourceStatistics returns exact results and skips row groups that metadata alone can resolve."""

import json
import math
import random
from collections import Counter
from itertools import batched

import pyarrow.parquet as pq
import pytest

from keyslice import (
    Budget,
    NullKeyError,
    ParquetSource,
    RangePlan,
    Slots,
    SourceStatistics,
    balanced_plan,
    cli,
)
from tests import brute_force
from tests.support import (
    make_arrow_table,
    corrupt_row_groups,
    make_keys_df,
    rows,
    table,
)
from tests.test_balance import PARTITION, make_random_keys

FIVE_TASKS = Budget.of_tasks(5)
# With ten rows per block (row group), block 12 holds keys 120 to 129, and so on.
NUMBERED_ROWS = [(f"{n:03}", n) for n in range(300)]


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/t.parquet"


def stored(spark, path, records, readable=None, schema="k string, n int"):
    """Write ten records per row group. If ``readable`` is given, corrupt all other row groups."""
    pq.write_table(make_arrow_table(schema, records), path, row_group_size=10)
    if readable is not None:
        corrupt_row_groups(
            path, set(range(pq.read_metadata(path).num_row_groups)) - set(readable)
        )
    return ParquetSource(spark, path)


def assert_plan_matches_brute_force(statistics, keys):
    actual = rows(statistics.plan_ranges(FIVE_TASKS), *PARTITION)
    assert actual == brute_force.plan([(key, 1) for key in keys], FIVE_TASKS.tasks)


@pytest.mark.parametrize(
    ("match", "count", "readable"),
    [
        (None, 300, []),
        ("n >= 25 AND (k < '110' OR n IN (133, 999))", 86, [2, 13]),
        ("n<0", 0, []),
    ],
)
def test_count_reads_only_blocks_with_inconclusive_statistics(
    spark, path, match, count, readable
):
    statistics = SourceStatistics(
        stored(spark, path, NUMBERED_ROWS, readable), "k", match
    )
    assert statistics.count() == statistics.count() == count
    assert str(statistics.effort) == f"read {len(readable)} of 30 blocks"


def test_key_bounds_read_only_boundary_blocks(spark, path):
    statistics = SourceStatistics(
        stored(spark, path, NUMBERED_ROWS, [0, 12, 20, 29]), "k"
    )
    assert statistics.key_bounds() == ("000", "299")
    assert statistics.key_bounds("1255", "21") == ("126", "209")
    assert (
        statistics.key_bounds("1255", "126")
        == statistics.key_bounds("3")
        == (None, None)
    )
    assert statistics.effort.blocks_read == 4


def test_key_bounds_with_non_prunable_filter(spark, path):
    source = stored(spark, path, NUMBERED_ROWS, [*range(9), 29])
    assert SourceStatistics(source, "k", "n % 37 = 36").key_bounds() == ("036", "295")


def test_range_counts_read_only_blocks_spanning_a_bound(spark, path):
    bounds = [
        (None, "055"),
        ("055", "200"),
        ("1", None),
        ("2", "1"),
        ("205", "205"),
        (None, None),
    ]
    range_rows = [(range_id, *endpoints) for range_id, endpoints in enumerate(bounds)]
    ranges_df = table(spark, "range_id int, lo string, hi string", range_rows)
    statistics = SourceStatistics(
        stored(spark, path, NUMBERED_ROWS + [(None, 0)] * 10, [5, 20]), "k"
    )
    assert rows(statistics.range_counts(ranges_df), "range_id", "n_rows") == [
        (range_id, sum(brute_force.holds(key, *endpoints) for key, _ in NUMBERED_ROWS))
        for range_id, endpoints in enumerate(bounds)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_refine_ranges_skips_blocks_within_a_single_leaf(spark, path, seed):
    rng = random.Random(seed)
    hashes = [f"{rng.getrandbits(20):o}" for _ in range(1500)]
    keys = sorted(make_random_keys(rng, 1000) + hashes + ["hot"] * 1000)
    leaves = [
        leaf[:3]
        for leaf in brute_force.leaves([(key, 1) for key in keys], len(keys) // 5)
    ]
    bounds = {key for leaf in leaves for key in leaf[:2]}
    readable = [
        i
        for i, block in enumerate(batched(keys, 10))
        if block[0] != block[-1] and bounds & {*block}
    ]
    statistics = SourceStatistics(
        stored(spark, path, zip(keys), readable, "k string"), "k"
    )
    assert rows(statistics.refine_ranges(FIVE_TASKS)) == leaves
    assert (
        statistics.effort.blocks_read <= len(readable) < 50
        and statistics.effort.n_blocks == 350
    )


@pytest.mark.parametrize(
    "options",
    [
        {"parquet.statistics.truncate.length": 2},
        {"parquet.statistics.truncate.length": 5},
        {"parquet.column.statistics.enabled": False},
    ],
    ids=["cut to 2 bytes", "cut to 5 bytes", "missing"],
)
def test_plans_are_exact_with_truncated_or_missing_statistics(spark, path, options):
    rng = random.Random(4)
    keys = sorted(
        "".join(rng.choices("ab\xe9\u4e2d\U0010ffff", k=8)) for _ in range(600)
    )
    writer = make_keys_df(spark, keys).coalesce(2).write.options(**options)
    writer.option("parquet.block.row.count.limit", 10).parquet(path)
    statistics = SourceStatistics(ParquetSource(spark, path), "k")
    assert_plan_matches_brute_force(statistics, keys)
    assert statistics.key_bounds() == (keys[0], keys[-1])
    column_stats = (
        pq.ParquetDataset(path).fragments[0].metadata.row_group(0).column(0).statistics
    )
    assert (
        not (column_stats and column_stats.has_min_max)
        or len(column_stats.min_raw) <= 5
    )


def test_plan_for_unsorted_table_with_nulls_and_filter(spark, path):
    rng = random.Random(5)
    records = [
        (rng.choice([key, key, None]), n)
        for n, key in enumerate(make_random_keys(rng, 500))
    ]
    source = stored(spark, path, records)
    statistics = SourceStatistics(source, "k", "k IS NOT NULL AND n > 77")
    assert_plan_matches_brute_force(
        statistics, [k for k, n in records if k is not None and n > 77]
    )
    with pytest.raises(
        NullKeyError, match=f"{sum(key is None for key, _ in records)} rows"
    ):
        SourceStatistics(source, "k").plan_ranges()


def test_plan_handles_nested_key_and_no_matching_rows(spark, path):
    records = [({"postal": key},) for key, _ in NUMBERED_ROWS] + [(None,)] * 15
    source = stored(spark, path, records, schema="ship struct<postal: string>")
    predicate = "ship.postal >= '1'"
    plan = SourceStatistics(source, "ship.postal", predicate).balanced_plan(
        Budget.of_tasks(2)
    )
    assert plan == balanced_plan(
        source.rows(predicate), "ship.postal", Budget.of_tasks(2)
    )
    assert (
        SourceStatistics(source, "ship.postal", "ship.postal = 'x'")
        .plan_ranges()
        .isEmpty()
    )


def test_reads_footers_from_mounted_store(mounted, path):
    session, store = mounted
    stored(session, path, NUMBERED_ROWS, readable=[])
    assert (
        SourceStatistics(ParquetSource(session, f"{store}/t.parquet"), "k").count()
        == 300
    )


def test_uses_files_as_blocks_when_arrow_cannot_access_store(beyond_arrow):
    session, store = beyond_arrow
    sorted_df = table(session, "k string, n int", NUMBERED_ROWS).coalesce(1)
    sorted_df.write.option("maxRecordsPerFile", 20).parquet(f"{store}/t")
    statistics = SourceStatistics(ParquetSource(session, f"{store}/t"), "k", "n >= 5")
    assert statistics.balanced_plan(Budget.of_tasks(2)).sizes == (95, 100, 100)
    assert str(statistics.effort) == "read 6 of 15 blocks"


def test_cli_plan_and_profile_use_statistics_when_enabled(spark, path, capsys):
    stored(spark, path, NUMBERED_ROWS, [0, 9, 10, 19, 20, 29])
    options = [
        "partitioner=ranges",
        "partitionKey=k",
        "approxDocsPerSecond=100",
        "statistics=true",
    ]
    cli.main(["plan", f"path={path}", *options])
    output = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {row["hi"]: row["n_rows"] for row in output} == {
        "100": 100,
        "200": 100,
        None: 100,
    }
    cli.main(["profile", f"path={path}", "--match", "n < 95", *options])
    assert json.loads(capsys.readouterr().out) == {
        "n_rows": 95,
        "min_key": "000",
        "max_key": "094",
    }


def test_audit_reads_only_blocks_spanning_a_split_point(spark, path):
    statistics = SourceStatistics(
        stored(spark, path, NUMBERED_ROWS + [(None, 0)] * 10, [5]), "k"
    )
    assert rows(
        statistics.audit_ranges(RangePlan(("055", "200", "9"), (55, 140, 100, 0)))
    ) == [
        (0, None, "055", 55, 55, True, 300),
        (1, "055", "200", 140, 145, False, 300),
        (2, "200", "9", 100, 100, True, 300),
        (3, "9", None, 0, 0, True, 300),
    ]


def test_slot_counts_skip_single_key_blocks_and_blocks_between_slots(spark, path):
    keys = (
        ["1"] * 25 + [str(n) for n in range(100, 130)] + ["2"] * 15 + ["4", "web"] * 5
    )
    statistics = SourceStatistics(
        stored(spark, path, [(key, 0) for key in keys], [2, 5]), "k"
    )
    counts = rows(statistics.number_slots(Slots(0, 3)))
    assert counts == [(0, "0", 0), (1, "1", 25), (2, "2", 15), (3, "3", 0)]


def test_hot_key_detection_reads_only_boundary_blocks(spark, path):
    records = sorted(NUMBERED_ROWS + [("124", 0)] * 99)
    statistics = SourceStatistics(stored(spark, path, records, [12, 22]), "k")
    assert rows(statistics.hot_keys(FIVE_TASKS)) == [("124", 100)]


@pytest.mark.parametrize("has_statistics", [True, False])
def test_hot_keys_slots_and_audits_are_exact_on_unsorted_data(
    spark, path, has_statistics
):
    choices = [
        "3",
        "3",
        "3",
        "03",
        "",
        None,
        "10",
        "\U0010ffff",
        *map(str, range(-2, 3)),
    ]
    records = list(zip(random.Random(4).choices(choices, k=400), range(400)))
    unsorted_table = make_arrow_table("k string, n int", records)
    pq.write_table(
        unsorted_table, path, row_group_size=4, write_statistics=has_statistics
    )
    counts = Counter(key for key, n in records if n > 41)

    def make_statistics():
        return SourceStatistics(ParquetSource(spark, path), "k", "n > 41")

    hot_keys = [
        (k, n) for k, n in counts.items() if k is not None and n > counts.total() // 12
    ]
    assert rows(make_statistics().hot_keys(Budget.of_tasks(12))) == sorted(hot_keys)
    slot_counts = rows(
        make_statistics().number_slots(Slots(-1, 4)), "key_value", "n_rows"
    )
    assert dict(slot_counts) == {str(n): counts[str(n)] for n in range(-1, 5)}
    audit_df = make_statistics().audit_ranges(RangePlan(("0", "3"), (1, 1, 1)))
    for lo, hi, actual in rows(audit_df, "lo", "hi", "actual"):
        non_null_counts = ((key, n) for key, n in counts.items() if key is not None)
        assert actual == sum(
            n for key, n in non_null_counts if brute_force.holds(key, lo, hi)
        )


def expected_split_points(keys, n_buckets):
    keys = sorted(keys)
    split_points = (
        (n, keys[math.ceil(n * len(keys) / n_buckets) - 1]) for n in range(1, n_buckets)
    )
    return [(n, key, keys.index(key), keys.count(key)) for n, key in split_points]


def test_equal_depth_cuts_read_only_split_point_and_hot_key_boundary_blocks(
    spark, path
):
    records = sorted(NUMBERED_ROWS + [("124", 0)] * 120)
    statistics = SourceStatistics(stored(spark, path, records, [10, 12, 24, 31]), "k")
    assert rows(statistics.equal_depth_cuts(4)) == expected_split_points(
        [key for key, _ in records], 4
    )


def test_histogram_reads_only_first_last_and_multi_bucket_blocks(spark, path):
    records = [(f"x/{key}", n) for key, n in NUMBERED_ROWS[5:100] + NUMBERED_ROWS[200:]]
    statistics = SourceStatistics(
        stored(spark, path, [("x/", 0), *records], [0, 9, 19]), "k"
    )
    histogram = rows(statistics.prefix_histogram(dense=True))
    assert histogram == [("x/", 1), ("x/0", 95), ("x/1", 0), ("x/2", 100)]


def test_splits_and_histograms_are_exact_with_overlapping_blocks_and_truncated_bounds(
    spark, path
):
    rng = random.Random(6)
    keys = [
        "".join(rng.choices("ab\xe9\U0010ffff", k=rng.randrange(6))) for _ in range(900)
    ]
    records = list(
        zip([None] * 15 + sorted(keys[:600]) + sorted(keys[600:]), range(915))
    )
    writer = table(spark, "k string, n int", records).coalesce(1).write
    writer = writer.option("parquet.statistics.truncate.length", 3)
    writer.option("parquet.block.row.count.limit", 10).parquet(path)
    matching_keys = [key for key, n in records if key is not None and n < 888]

    def make_statistics():
        return SourceStatistics(ParquetSource(spark, path), "k", "n < 888")

    statistics = make_statistics()
    assert rows(statistics.equal_depth_cuts(5)) == expected_split_points(
        matching_keys, 5
    )
    assert statistics.effort.blocks_read < statistics.effort.n_blocks / 2
    assert dict(rows(make_statistics().prefix_histogram())) == Counter(
        key[:1] for key in matching_keys
    )
