"""Tests for the on-disk state of exports after interruptions, reruns, merges and repairs."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from keyslice import Budget, Export, RangePlan, Slots, export_ranges, export_slots
from keyslice.files import list_names
from keyslice.jobs.replicas import repair_replica
from keyslice.sinks import manifest, writers
from keyslice.sinks.export import REMAINDER_PARTITION_ID, VerificationError
from keyslice.sinks.maintenance import expire, merge_changes, repair
from keyslice.sinks.manifest import DataFile
from keyslice.sinks.reshaping import compact, rebalance
from keyslice.sources.live import scan_live
from keyslice.workspace import get_shared_dir
from tests.odd_tables import write_tables
from tests.support import make_keys_df, rows, table

THREE_TASKS = Budget.of_tasks(3)
DOCUMENTS = [(key, "1", f"note {key}") for key in "bcdefg"]
DOCUMENT_SCHEMA = "k string, store string, note string"
CHANGE_SCHEMA = "change_id long, k string, change_type string, store string"


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/export"


@pytest.fixture
def documents(spark):
    return table(spark, DOCUMENT_SCHEMA, DOCUMENTS)


def get_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def test_crashed_export_resumes_from_stored_plan(spark, documents, path, monkeypatch):
    original_commit = Export.commit

    def crash_before_second_commit(export, written, **progress):
        if export.folders:
            raise ConnectionError
        original_commit(export, written, **progress)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Export, "commit", crash_before_second_commit)
        export_ranges(documents, "k", path, THREE_TASKS, partitions_per_commit=1)
    mtimes_before = get_file_mtimes(path)
    assert rows(Export(spark, path).read(), "k") == [("b",), ("c",)]

    monkeypatch.delattr(writers, "balanced_plan")
    export = export_ranges(documents, "k", path)
    assert rows(export.read(), "k", "store", "note") == DOCUMENTS
    assert [(f.partition_id, f.run_no) for f in export.folders] == [
        (0, 1),
        (1, 2),
        (2, 2),
    ]
    assert [Path(folder).name for folder in export.unused_folders()] == [
        "partition_id=1"
    ]
    mtimes_after = get_file_mtimes(path)
    assert mtimes_before.items() <= mtimes_after.items()
    export_ranges(documents, "k", path)
    assert get_file_mtimes(path) == mtimes_after


def test_export_is_not_committed_if_source_changed_after_planning(
    spark, documents, path
):
    export_ranges(documents, "k", path, THREE_TASKS, stop_before=0)
    with pytest.raises(VerificationError, match="{2: -1}"):
        export_ranges(documents.where("k != 'g'"), "k", path)
    assert Export(spark, path).folders == []


def test_resume_rejects_different_key_or_plan(documents, path):
    export_ranges(documents, "k", path, THREE_TASKS, stop_before=0)
    with pytest.raises(ValueError, match="another"):
        export_ranges(documents, "note", path)
    with pytest.raises(ValueError, match="another"):
        export_slots(documents, "k", Slots(1, 2), path)
    slot_export = Export.create(documents, "store", Slots(1, 2), f"{path}-by-slots")
    with pytest.raises(ValueError, match="another"):
        export_slots(documents, "store", Slots(1, 3), slot_export.path)


def test_range_read_prunes_partitions_and_verify_detects_corruption(documents, path):
    export = export_ranges(documents, "k", path, THREE_TASKS)
    range_df = export.read_range("cc", "f")
    assert rows(range_df, "k") == [("d",), ("e",)]
    assert {Path(file).parent.name for file in range_df.inputFiles()} == {
        "partition_id=1"
    }
    assert export.read_range("ca", "d").isEmpty()

    export.verify()
    file = next(iter(get_file_mtimes(path)))
    shutil.copy(file, file.with_name("twice.parquet"))
    with pytest.raises(VerificationError, match=file.parent.name):
        export.verify()


def test_incremental_export_resumes_from_watermark_and_is_idempotent(spark, path):
    july = datetime(2025, 7, 1)
    october = datetime(2025, 10, 1)
    events_df = table(
        spark, "k string, at timestamp_ntz", [("a", None), ("b", october), ("c", None)]
    )
    for until in (july, july, october, july, None, None, october):
        export = writers.export_increment(events_df, "k", path, "at", until)
    actual = rows(export.read(), "k", "run_no", "partition_id")
    assert actual == [("a", 1, 0), ("b", 3, 0), ("c", 1, 1)]


def test_merge_rewrites_only_changed_partitions_and_can_empty_one(
    spark, documents, path
):
    export = export_ranges(documents, "k", path, THREE_TASKS)
    unchanged_folder = export.folders[1]
    changes = [
        (4, "b", "delete", None),
        (3, "b", "replace", "9"),
        (1, "c", "delete", None),
    ]
    changes += [
        (2, "g", "replace", None),
        (5, "z", "insert", "7"),
        (5, "z", "insert", "7"),
    ]
    for _ in range(2):
        assert merge_changes(
            export, table(spark, CHANGE_SCHEMA, changes), "k", ["store"]
        ) == [0, 2]
        merged = rows(Export(spark, path).read(), "k", "store", "note")
        assert merged == [*DOCUMENTS[2:5], ("g", None, "note g"), ("z", "7", None)]
        assert unchanged_folder in export.folders


def test_merge_moves_documents_between_slots_and_remainder_partition(
    spark, documents, path
):
    export = export_slots(documents.limit(3), "store", Slots(1, 2), path)
    changes = [(1, "b", "replace", "2"), (2, "c", "replace", "02")]
    merge_changes(export, table(spark, CHANGE_SCHEMA, changes), "k", ["store"])
    actual = rows(export.read(), "k", "store", "partition_id")
    assert actual == [("b", "2", 1), ("c", "02", REMAINDER_PARTITION_ID), ("d", "1", 0)]


def test_rejects_merges_that_would_lose_or_duplicate_documents(spark, documents, path):
    changes_df = table(spark, CHANGE_SCHEMA, [(1, "z", "insert", "2")])
    incomplete_export = export_ranges(documents, "k", path, THREE_TASKS, stop_before=0)
    with pytest.raises(ValueError, match="not a finished export"):
        merge_changes(incomplete_export, changes_df, "k", ["store"])
    export_by_note = Export.create(documents, "note", RangePlan(), f"{path}-by-note")
    with pytest.raises(ValueError, match="do not set note"):
        merge_changes(export_by_note, changes_df, "k", ["store"])


def test_repair_rewrites_only_mismatched_partitions(spark, documents, path):
    replica_df = table(
        spark, DOCUMENT_SCHEMA, [*DOCUMENTS[:5], DOCUMENTS[0], ("g", "1", None)]
    )
    export = Export.create(replica_df, "k", RangePlan(("d", "f"), (2, 2, 2)), path)
    export.commit(export.write(export.place(replica_df), run_no=1))
    assert repair(export, documents) == [0, 2]
    assert rows(export.read(), "k", "store", "note") == DOCUMENTS
    assert {f.partition_id: f.run_no for f in export.folders} == {0: 2, 1: 1, 2: 2}


def test_empty_replica_is_fully_recopied(spark, tmp_path):
    members = [(str(n), "Ann", "1", "gold", n) for n in range(3)]
    repaired_df = repair_replica(spark, write_tables(tmp_path, {"members": members}))
    assert rows(repaired_df, "_id", "partition_id", "recopied") == [
        (str(n), n, True) for n in range(3)
    ]


def test_empty_run_increments_run_number(spark, documents, path):
    export = Export.create(documents, "k", RangePlan(), path)
    export.commit(export.write(export.place(documents.limit(0)), export.next_run))
    assert Export(spark, path).next_run == 2


@pytest.mark.parametrize("first_end", [datetime(2025, 7, 1), None])
def test_incremental_export_fails_on_late_arriving_row(spark, path, first_end):
    events_df = table(
        spark, "k string, at timestamp_ntz", zip("ab", [datetime(2025, 6, 30)] * 2)
    )
    writers.export_increment(events_df.where("k = 'a'"), "k", path, "at", first_end)
    with pytest.raises(VerificationError, match="source has 2 rows .* the export 1"):
        writers.export_increment(events_df, "k", path, "at", None)


def test_single_change_rewrites_only_one_file_in_slot(spark, path, monkeypatch):
    monkeypatch.setattr(DataFile, "MAX_ROWS", 5)
    records = [(f"{n:02}", str(1 + n % 2), "note") for n in range(40)]
    export = export_slots(
        table(spark, DOCUMENT_SCHEMA, records), "store", Slots(1, 2), path, row_id="k"
    )
    files_before = set(export.read().inputFiles())
    merge_changes(
        export, table(spark, CHANGE_SCHEMA, [(1, "14", "delete", None)]), "k", ["store"]
    )
    merged = Export(spark, path)
    assert (
        len(files_before) >= 8
        and len(files_before - set(merged.read().inputFiles())) == 1
    )
    assert rows(merged.read(), "k", "store", "note") == records[:14] + records[15:]
    assert len(merged.unused_files()) == 1 and merged.unused_folders() == []
    merged.verify()


def test_id_lookup_prunes_files_by_key_bounds(spark, path, monkeypatch):
    monkeypatch.setattr(DataFile, "MAX_ROWS", 2)
    export = export_ranges(
        make_keys_df(spark, "bdfhjlnp"), "k", path, Budget.of_tasks(1)
    )
    files = export.files_for(make_keys_df(spark, ["a", "d", "e", "j", "z", None]))
    assert rows(export.read_from(files), "k") == list(zip("bdjl"))


def test_rebalance_splits_only_oversized_partition(spark, documents, path):
    export = export_ranges(documents, "k", path, THREE_TASKS)
    changes = [
        (n, key, "insert", "2") for n, key in enumerate(["d1", "d2", "e1", "e2"])
    ]
    merge_changes(
        export,
        table(spark, CHANGE_SCHEMA, [*changes, (9, "d", "delete", None)]),
        "k",
        ["store"],
    )
    unchanged_files = set(export.read([0, 2]).inputFiles())
    assert [
        (part.first, part.piece, part.lo, part.n_rows) for part in rebalance(export)
    ] == [
        (0, 0, None, 2),
        (1, 0, "d", 2),
        (1, 1, "e", 2),
        (1, 2, "e2", 1),
        (2, 0, "f", 2),
    ]
    reopened = Export(spark, path)
    mtimes = get_file_mtimes(path)
    assert set(reopened.read([0, 4]).inputFiles()) == unchanged_files
    assert rows(reopened.read([3, 4]), "k", "partition_id") == [
        ("e2", 3),
        ("f", 4),
        ("g", 4),
    ]
    assert (
        not any(part.is_new for part in rebalance(reopened))
        and get_file_mtimes(path) == mtimes
    )
    merge_changes(
        reopened,
        table(spark, CHANGE_SCHEMA, [(10, "g", "delete", None)]),
        "k",
        ["store"],
    )
    reopened.verify()
    assert reopened.sizes == {0: 2, 1: 2, 2: 2, 3: 1, 4: 1}


def test_expiry_and_compaction_do_not_rewrite_unaffected_partitions(spark, path):
    source_df = table(
        spark, "k string, age int", zip("abcdefgh", [9, 9, 9, None, 9, 1, 1, 1])
    )
    export = export_ranges(source_df, "k", path, Budget.of_tasks(4))
    unchanged_files = export.read([3]).inputFiles()
    assert expire(export, "age > 5") == {0: 2, 1: 1, 2: 1}
    compacted = [(part.first, part.last, part.lo) for part in compact(export)]
    assert compacted == [(0, 2, None), (3, 3, "g")]
    reopened = Export(spark, path)
    assert rows(reopened.read(), "k", "partition_id") == [
        ("d", 0),
        ("f", 0),
        ("g", 1),
        ("h", 1),
    ]
    assert (
        reopened.read([1]).inputFiles() == unchanged_files
        and len(reopened.folders) == 2
    )


class ConcurrentWriteStore:
    """Fake store that applies the next batch of writes after each read of its documents."""

    def __init__(self, spark, writes):
        self.spark, self.writes = spark, iter(writes)
        self.stored = {key: store for key, store, _ in DOCUMENTS}
        self.feed = [(0, "b", "replace", "overwritten before the copy began")]

    def documents(self):
        snapshot_df = table(
            self.spark, "k string, store string", list(self.stored.items())
        )
        self.write(next(self.writes, {}))
        return snapshot_df

    def changes(self):
        return table(self.spark, CHANGE_SCHEMA, self.feed)

    def write(self, updates):
        for key, store in updates.items():
            self.feed.append(
                (len(self.feed), key, "replace" if store else "delete", store)
            )
        self.stored = {
            key: store for key, store in (self.stored | updates).items() if store
        }


def test_live_scan_catches_up_with_concurrent_writes(spark, path):
    writes = [
        {"a": "2", "d": None},
        {"c": None, "z": "3", "aa": "4"},
        {"d": "5"},
        {"g": None},
    ]
    store = ConcurrentWriteStore(spark, writes)
    initial_export = scan_live(
        store, "k", ["store"], path, THREE_TASKS, partitions_per_commit=1
    )
    assert rows(initial_export.read(), "k", "store") == sorted(store.stored.items())

    store.write({"e": "6"})
    updated_export = scan_live(store, "k", ["store"], path)
    assert rows(updated_export.read(), "k", "store") == sorted(store.stored.items())
    assert len(set(updated_export.folders) - set(initial_export.folders)) == 1


@pytest.mark.parametrize(("is_in_key_order", "n_scans"), [(False, 1), (True, 3)])
def test_batches_share_one_scan_unless_sorted(
    spark, documents, path, is_in_key_order, n_scans
):
    export_ranges(documents, "k", path, THREE_TASKS, stop_before=0)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    source_df = documents.mapInArrow(count_rows, DOCUMENT_SCHEMA)
    options = {"partitions_per_commit": 1, "is_in_key_order": is_in_key_order}
    export = export_ranges(source_df, "k", path, **options)
    assert rows(export.read(), "k", "store", "note") == DOCUMENTS
    assert n_rows_read.value == n_scans * len(DOCUMENTS)
    assert not [
        name for name in list_names(spark, get_shared_dir(spark)) if "waves" in name
    ]


def test_commits_write_manifest_deltas_between_snapshots(
    spark, documents, path, monkeypatch
):
    monkeypatch.setattr(manifest, "RECORDS_PER_FULL_ONE", 5)
    export = export_ranges(documents, "k", path, THREE_TASKS, partitions_per_commit=1)
    for replaced in (export.folders[:1], [], export.folders[2:]):
        export.commit([], replacing=replaced, note=len(replaced))
        reopened = Export(spark, path)
        assert (reopened.folders, reopened.plan) == (export.folders, export.plan)
        assert reopened.progress == {"pending": 0, "note": len(replaced)}
    records = [
        json.loads(file.read_text())
        for file in sorted(Path(path).glob("manifest/*.json"))
    ]
    assert [len(record["folders"]) for record in records] == [0, 1, 1, 1, 0, 2, 0]
    assert [version for version, record in enumerate(records) if "plan" in record] == [
        0,
        5,
    ]
    assert rows(reopened.read(), "k") == [("d",), ("e",)]
