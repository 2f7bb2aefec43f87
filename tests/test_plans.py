"""Budgets, slots, range plans and read option parsing."""

import pytest

from keyslice import Budget, OptionError, RangePlan, Slots
from keyslice.plans.options import ReadOptions
from tests.support import make_keys_df, get_physical_plan, rows

NUMBER_PARTITIONER_OPTIONS = {
    "collection": "c",
    "partitioner": "numbers",
    "partitionKey": "k",
}
RANGE_PARTITIONER_OPTIONS = {"collection": "c", "partitioner": "ranges"}


def test_budget_uses_floor_division_and_keeps_target_positive():
    assert (Budget().tasks, Budget(1000, 30).tasks, Budget(7, 7).tasks) == (20, 33, 1)
    assert [Budget().target(total) for total in (0, 19, 39, 40)] == [1, 1, 1, 2]


@pytest.mark.parametrize(("rate", "batch_size"), [(1000, 0), (10, 50), (-5, -5)])
def test_budget_below_one_task_is_rejected(rate, batch_size):
    with pytest.raises(ValueError, match="batch size"):
        Budget(rate, batch_size)


@pytest.mark.parametrize("bound", [None, "1", 1.0, True, 2**31])
def test_slot_bounds_must_be_32_bit_integers(bound):
    with pytest.raises(ValueError, match="32-bit"):
        Slots(1, bound)


def test_slots_label_only_canonical_integer_strings(spark):
    keys = ["-2147483648", "2147483647", "0", "-0", "00", "2147483648", "1\n", None]
    labelled = Slots(-(2**31), 2**31 - 1).label(make_keys_df(spark, keys), "k").dropna()
    assert rows(labelled) == [
        ("-2147483648", 0),
        ("0", 2**31),
        ("2147483647", 2**32 - 1),
    ]


@pytest.mark.parametrize(
    ("cuts", "sizes"), [(("b", "a"), (1, 1, 1)), (("a",), (1,)), ((), (1, 1))]
)
def test_range_plan_requires_sorted_boundaries_between_partitions(cuts, sizes):
    with pytest.raises(ValueError, match="one cut"):
        RangePlan(cuts, sizes)


def test_range_plan_has_unbounded_ends_and_inclusive_lower_bounds(spark):
    plan = RangePlan(("b", "d"), (1, 1, 1))
    labelled = plan.label(
        make_keys_df(spark, [None, "", "a", "b", "cz", "d", "\U0010ffff"]), "k"
    )
    assert [partition for _, partition in rows(labelled)] == [None, 0, 0, 1, 1, 2, 2]
    assert [plan.bounds(n) for n in range(3)] == [(None, "b"), ("b", "d"), ("d", None)]


def test_partition_id_filter_does_not_duplicate_boundaries_in_physical_plan(spark):
    boundaries = tuple(f"{n:05d}" for n in range(1, 5000))
    keys = spark.range(9000).selectExpr("lpad(id, 5, 0) AS k")
    filtered = (
        RangePlan(boundaries, (1,) * 5000).label(keys, "k").where("partition_id = 4321")
    )
    assert rows(filtered) == [("04321", 4321)]
    assert get_physical_plan(filtered).count("04321") == 1


def test_option_names_are_case_insensitive_and_last_value_wins():
    options = {"COLLECTION": "c", "Partitioner": "ranges"}
    options |= {"readBatchSize": "0", "READBATCHSIZE": "+010"}
    assert ReadOptions.parse(options) == ReadOptions("c", "_id", Budget(1000, 10))


def test_options_of_the_other_partitioner_are_ignored():
    options = NUMBER_PARTITIONER_OPTIONS | {
        "lowestNumber": "-2",
        "highestNumber": "007",
        "readBatchSize": "none",
    }
    assert ReadOptions.parse(options).strategy == Slots(-2, 7)
    assert (
        ReadOptions.parse(RANGE_PARTITIONER_OPTIONS | {"lowestNumber": "none"}).tasks
        == 20
    )


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ({"partitioner": "ranges"}, "collection is required"),
        (RANGE_PARTITIONER_OPTIONS | {"partitioner": "Ranges"}, "partitioner must be"),
        (RANGE_PARTITIONER_OPTIONS | {"approxDocsPerSecond": "10"}, "batch size"),
        (
            RANGE_PARTITIONER_OPTIONS | {"partitioner": "numbers"},
            "partitionKey is required",
        ),
        (
            NUMBER_PARTITIONER_OPTIONS | {"lowestNumber": "1"},
            "highestNumber is required",
        ),
        *(
            (
                NUMBER_PARTITIONER_OPTIONS | {"lowestNumber": text},
                "lowestNumber must be",
            )
            for text in (
                "",
                "1.0",
                " 1",
                "1\n",
                "1_0",
                "\uff11",
                "2147483648",
                "9" * 5000,
            )
        ),
    ],
)
def test_invalid_options_are_rejected_with_reason(options, reason):
    with pytest.raises(OptionError, match=reason):
        ReadOptions.parse(options)
