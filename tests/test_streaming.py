"""Streaming tests covering late and duplicate change events, restarts and micro-batch retries."""

import random
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from keyslice import Budget, Export, Slots, export_ranges, export_slots
from keyslice.jobs.streams import CHANGE_SCHEMA
from keyslice.operators.range_sets import RangeSet
from keyslice.streaming import results
from keyslice.streaming.copies import ChangeRouter, ExportUpdater
from keyslice.streaming.feed import read_feed
from keyslice.streaming.liveness import stream_liveness_transitions
from keyslice.streaming.monitors import (
    DailyHotKeyMonitor,
    RangeLoadMonitor,
    SlotCountMonitor,
)
from keyslice.streaming.planning import PlanAuditor, Replanner
from tests import brute_force
from tests.support import corrupt_file, rows, table

NOON = datetime(2026, 1, 1, 12)
TWO_TASKS = Budget.of_tasks(2)


def change(change_id, receipt_id, change_type, store, minutes_late=0):
    published_at = NOON + timedelta(minutes=minutes_late)
    return change_id, receipt_id, change_type, NOON, published_at, store, None, None


FIRST_BATCH = [
    change(5, "a", "delete", None),
    change(6, "b", "replace", "1"),
    change(7, "x", "insert", "1"),
]
# One duplicate event, followed by late events that are older than those already applied.
SECOND_BATCH = [
    FIRST_BATCH[2],
    change(1, "a", "replace", "2", minutes_late=10),
    change(2, "b", "replace", "2", minutes_late=5000),
    change(3, "b", "insert", "2", minutes_late=5000),
]


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Return a runner yielding job results per batch. The second batch fails once after writing."""
    input_path = f"{tmp_path}/inbox"
    job_path = f"{tmp_path}/job"
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def flaky_foreach_batch(writer, handler):
        def process_then_fail_once(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise ConnectionError("lost before the batch was marked as done")

        return original_foreach_batch(writer, process_then_fail_once)

    def run_with_retry(job_factory):
        job = job_factory(job_path)
        try:
            job.start(read_feed(spark, input_path, CHANGE_SCHEMA)).awaitTermination()
        except StreamingQueryException as error:
            assert "lost before the batch" in str(error)
            return run_with_retry(job_factory)
        return job.result()

    def run_batches(job_factory, *columns):
        for batch in (FIRST_BATCH, SECOND_BATCH):
            table(spark, CHANGE_SCHEMA, batch).write.mode("append").parquet(input_path)
            yield rows(run_with_retry(job_factory), *columns)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", flaky_foreach_batch)
    return run_batches


@pytest.fixture
def ranges(spark):
    overlapping_ranges = [(9, None, "c"), (4, "b", "x")]
    return RangeSet(
        table(spark, "range_id long, lo string, hi string", overlapping_ranges)
    )


@pytest.fixture
def receipts(spark):
    return table(spark, "_id string, store_id string", zip("abcd", "1223"))


def test_slot_counts(spark, follow):
    first, second = follow(
        lambda path: SlotCountMonitor(spark, path, "store_id", Slots(1, 2))
    )
    assert first == [(0, "1", 2, 1), (1, "2", 0, 0)]
    assert second == [(0, "1", 2, 1), (1, "2", 3, 1)]


def test_late_events_update_range_load(spark, follow, ranges):
    first, second = follow(lambda path: RangeLoadMonitor(spark, path, "_id", ranges))
    assert first == [(NOON, 4, 1, 0, 0), (NOON, 9, 1, -1, 0)]
    assert second == [(NOON, 4, 3, 1, 2), (NOON, 9, 2, -1, 0)]


def test_hot_key_is_retracted_after_late_events(spark, follow):
    first, second = follow(
        lambda path: DailyHotKeyMonitor(spark, path, "store_id", TWO_TASKS)
    )
    assert first == [(date(2026, 1, 1), "1", 2, 1)]
    assert second == [(date(2026, 1, 1), "2", 3, 2)]


def test_changes_are_routed_exactly_once(spark, follow, ranges, tmp_path):
    make_router = partial(
        ChangeRouter, spark, key="_id", ranges=ranges, schema=CHANGE_SCHEMA
    )
    _, second = follow(make_router, "change_id", "range_id")
    assert second == [(1, 9), (2, 4), (3, 4), (5, 9), (6, 4), (7, None)]
    partition_dirs = {path.name for path in tmp_path.glob("job/changes/range=*")}
    assert partition_dirs == {"range=4", "range=9", "range=remainder"}


def test_stale_changes_do_not_overwrite_newer_changes(
    spark, follow, receipts, tmp_path
):
    export = export_slots(
        receipts, "store_id", Slots(1, 2), f"{tmp_path}/copy", keep_remainder=False
    )
    first, second = follow(
        lambda path: ExportUpdater(
            Export(spark, export.path), path, "_id", ["store_id"]
        )
    )
    assert first == second == [("b", "1", 0), ("c", "2", 1), ("x", "1", 0)]


def test_audit_tracks_inserts_and_deletes(follow, receipts, tmp_path):
    baseline = export_ranges(
        receipts.select("_id"), "_id", f"{tmp_path}/ids", TWO_TASKS
    )
    first, second = follow(lambda path: PlanAuditor(baseline, path))
    assert first == second == [(0, 2, 1, False, False), (1, 2, 3, False, True)]


def test_replanner_publishes_plan_after_each_batch(spark, follow):
    make_replanner = partial(Replanner, spark, key="_id", budget=TWO_TASKS)
    first, second = follow(make_replanner, "min_key", "n_rows")
    assert first == [("a", 1), ("b", 1), ("x", 1)]
    assert second == [("a", 2), ("b", 3), ("x", 1)]


def test_running_totals_are_compacted_without_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "MAX_FOLDERS", 2)
    totals = results.RunningTotals(spark, str(tmp_path), "g string", ["n"])
    for batch_id in (0, 1, 2, 2, 3):
        totals.publish(
            table(spark, "g string, n int", [(None, 10**batch_id)]), batch_id
        )
    assert rows(totals.parts()) == [(None, 111), (None, 1000)]
    assert rows(totals.added(2)) == [(None, 100)]
    assert rows(totals.read(1)) == [(None, 11)]


@pytest.mark.parametrize(("chosen", "expected"), [(3, 3), (None, 8)])
def test_state_partitions_use_override_or_session_default(
    spark, tmp_path, chosen, expected
):
    table(spark, CHANGE_SCHEMA, FIRST_BATCH).write.parquet(f"{tmp_path}/inbox")
    job = SlotCountMonitor(spark, f"{tmp_path}/job", "store_id", Slots(1, 2))
    changes_df = read_feed(spark, f"{tmp_path}/inbox", CHANGE_SCHEMA)
    job.start(changes_df, state_partitions=chosen).awaitTermination()
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_liveness_stream_emits_only_transitions(spark, tmp_path):
    batches = [
        [(5, "a", "delete"), (4, "a", "insert"), (6, "b", "insert")],
        [(1, "a", "insert"), (5, "a", "delete"), (7, "b", "replace")],
        [(8, "a", "insert"), (9, "b", "delete"), (10, "b", "insert")],
    ]
    emitted = []
    for batch in batches:
        changes_df = table(
            spark, CHANGE_SCHEMA, [change(*event, store=None) for event in batch]
        )
        changes_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        transitions_df = stream_liveness_transitions(
            read_feed(spark, f"{tmp_path}/inbox", CHANGE_SCHEMA), "_id"
        )
        writer = transitions_df.writeStream.foreachBatch(
            lambda df, _: emitted.append(rows(df))
        )
        writer = writer.trigger(availableNow=True)
        writer.start(checkpointLocation=f"{tmp_path}/state").awaitTermination()
    assert emitted == [
        [("a", False, True), ("b", True, True)],
        [],
        [("a", True, False)],
    ]


def test_state_rows_are_bounded_and_keys_transition_independently(spark, tmp_path):
    ids, emitted = range(10_000), []
    batches = [
        [change(2 * n + 2, f"k{n}", "insert", None) for n in ids],
        # Every other delete is older than its key's insert.
        [
            change(2 * n + (3 if n % 2 else 1), f"k{n}", "delete", None)
            for n in ids[::25]
        ],
    ]
    for batch in batches:
        table(spark, CHANGE_SCHEMA, batch).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        transitions_df = stream_liveness_transitions(
            read_feed(spark, f"{tmp_path}/inbox", CHANGE_SCHEMA), "_id"
        )
        writer = transitions_df.writeStream.foreachBatch(
            lambda df, _: emitted.append(rows(df))
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/state"
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4096
    assert emitted == [
        sorted((f"k{n}", True, True) for n in ids),
        sorted((f"k{n}", False, False) for n in ids[25::50]),
    ]


def test_audit_of_known_keys_does_not_reread_earlier_batches_or_baseline(
    spark, receipts, tmp_path
):
    baseline = export_ranges(
        receipts.select("_id"), "_id", f"{tmp_path}/ids", TWO_TASKS
    )
    for batch_id, (change_type, expected) in enumerate(
        [("delete", 1), ("insert", 2), ("delete", 1)]
    ):
        batch_df = table(
            spark, CHANGE_SCHEMA, [change(batch_id, "a", change_type, None)]
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        job = PlanAuditor(baseline, f"{tmp_path}/job")
        changes_df = read_feed(spark, f"{tmp_path}/inbox", CHANGE_SCHEMA)
        job.start(changes_df, state_partitions=1).awaitTermination()
        assert rows(job.result(), "partition_id", "actual") == [(0, expected), (1, 2)]
        for file in tmp_path.rglob("*.parquet"):
            if f"audit/batch-{batch_id}-" not in str(file):
                corrupt_file(file)


def test_incremental_plan_matches_full_recompute(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "FOLDERS_PER_TIER", 2)
    rng, alphabet, seen = random.Random(3), "ab\0\U0010ffff", []
    job = Replanner(spark, str(tmp_path), "_id", Budget.of_tasks(5))
    batches = [("", 9), ("", 0), (alphabet[-1], 30), ("a", 9), ("", 200)]
    for batch_id, (prefix, count) in enumerate(batches):
        keys = [
            prefix + "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for _ in range(count)
        ]
        job.replan(table(spark, "key string", zip(keys)), batch_id)
        seen += [(key, 1) for key in keys]
        assert [row[:4] for row in rows(job.result())] == [
            p[:4] for p in brute_force.plan(seen, 5)
        ]


def test_replan_reads_earlier_counts_only_for_oversized_leaves(spark, tmp_path):
    job = Replanner(spark, str(tmp_path), "_id", TWO_TASKS)
    job.replan(table(spark, "key string", zip(["a1", "a2", "b1", "b2", "c1", "c2"])), 0)
    for file in tmp_path.glob("counts/*/*.parquet"):
        corrupt_file(file)
    job.replan(table(spark, "key string", zip(["a3", "d"])), 1)
    assert rows(job.result(), "min_key", "n_rows") == [("a1", 3), ("b1", 4), ("d", 1)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job.replan(table(spark, "key string", zip(["a4", "a5", "a6"])), 2)


def test_key_counts_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "FOLDERS_PER_TIER", 3)
    counts = results.KeyCounts(spark, str(tmp_path))
    for batch_id in range(14):
        counts.publish(table(spark, "key string", [("k",)]), batch_id)
    assert rows(counts.read(), "n_rows") == [(1,), (1,), (3,), (9,)]
    assert rows(counts.read(8), "n_rows") == [(1,), (1,), (1,), (3,), (3,)]
