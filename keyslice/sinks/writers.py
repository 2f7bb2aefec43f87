"""Resumable export jobs. Rerunning an interrupted job does only the remaining work."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, suppress
from datetime import datetime
from itertools import repeat
from types import NoneType

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from keyslice.files import exists
from keyslice.functions.keys import resolve_string_key
from keyslice.operators.balance import balanced_plan
from keyslice.operators.filters import filter_key_range
from keyslice.operators.joins import Lookup
from keyslice.operators.sieve import BloomFilter
from keyslice.plans import Budget, RangePlan, Slots
from keyslice.sinks.export import Export, Folder, VerificationError, validate_row_counts
from keyslice.sinks.id_filters import IdBloomFilters
from keyslice.workspace import ScratchDirectory


def export_ranges(
    df: DataFrame,
    key: str,
    path: str,
    budget: Budget = Budget(),
    *,
    partitions_per_commit: int = 1024,
    stop_before: int | None = None,
    is_in_key_order: bool = False,
) -> Export:
    """Export a collection as one folder per balanced range, or resume the export at ``path``.

    The plan is persisted before any data and is never recomputed. Partitions are written in key
    order and committed to the manifest as they complete.

    Args:
        partitions_per_commit: The number of partitions per *wave*, a batch that is written
            together and lost together in a crash. With multiple waves, a single scan first stages
            the rows in the shared scratch directory.
        stop_before: Stop this run before the given partition, e.g. to fit a maintenance window.
        is_in_key_order: Whether the source supports data skipping by key. If so, each wave reads
            its key range directly, without staging.

    Raises:
        VerificationError: if the source's row counts no longer match the plan. See ``scan_live``
            for collections that change while being read.
    """
    export = Export.resume(df.sparkSession, path, key, RangePlan)
    if export is None:
        plan = balanced_plan(df, key, budget)
        export = Export.create(df, key, plan, path, pending=plan.count)
    run_no = export.next_run
    waves = pending_waves(export, partitions_per_commit, stop_before)
    with ExitStack() as cleanup:
        wave_dfs: Iterable[DataFrame] = repeat(df)
        if len(waves) > 1 and not is_in_key_order:
            staging_dir = cleanup.enter_context(
                ScratchDirectory(df.sparkSession, "waves")
            )
            wave_dfs = _stage_waves(export, df, waves, staging_dir.new_path())
        for wave, wave_df in zip(waves, wave_dfs):
            written_folders = write_wave(export, wave_df, wave, run_no)
            validate_row_counts(
                written_folders,
                {partition: export.plan.sizes[partition] for partition in wave},
            )
            export.commit(written_folders, pending=export.pending - len(wave))
    return export


def _stage_waves(
    export: Export, df: DataFrame, waves: Sequence[range], path: str
) -> Iterator[DataFrame]:
    """Stage consecutive waves in one folder each, then yield a DataFrame per wave."""
    (lo, _), (_, hi) = export.plan.bounds(waves[0][0]), export.plan.bounds(
        waves[-1][-1]
    )
    wave_plan = RangePlan(
        [export.plan.cuts[wave[0] - 1] for wave in waves[1:]], [0] * len(waves)
    )
    labeled_df = wave_plan.label(filter_key_range(df, export.key, lo, hi), export.key)
    labeled_df.hint("rebalance", "partition_id").write.partitionBy(
        "partition_id"
    ).parquet(path)
    for wave_index in range(len(waves)):
        folders = [
            folder
            for folder in [f"{path}/partition_id={wave_index}"]
            if exists(export.spark, folder)
        ]
        yield export.spark.read.schema(df.schema).parquet(*folders)


def pending_waves(
    export: Export, size: int, stop_before: int | None = None
) -> Sequence[range]:
    """Group the pending partitions of a range export into consecutive waves."""
    pending_ids = range(export.plan.count)[
        export.plan.count - export.pending : stop_before
    ]
    return [
        pending_ids[start : start + size] for start in range(0, len(pending_ids), size)
    ]


def write_wave(export: Export, df: DataFrame, wave: range, run_no: int) -> list[Folder]:
    """Write a wave of partitions without committing, pushing its key range down to the source."""
    (lo, _), (_, hi) = export.plan.bounds(wave[0]), export.plan.bounds(wave[-1])
    return export.write(export.place(filter_key_range(df, export.key, lo, hi)), run_no)


def export_slots(
    df: DataFrame,
    key: str,
    slots: Slots,
    path: str,
    *,
    keep_remainder: bool = True,
    row_id: str | None = None,
) -> Export:
    """Export one folder per non-empty slot, unless the export at ``path`` is already complete.

    Args:
        keep_remainder: Write rows that match no slot to partition ``REMAINDER_PARTITION_ID``.
        row_id: The document ID column, if changes will be merged later. Files within a slot then
            cover disjoint ID ranges, so each change locates and rewrites a single file.
    """
    export = Export.resume(df.sparkSession, path, key, Slots)
    if export is None:
        n_pending = slots.count + keep_remainder
        export = Export.create(
            df,
            key,
            slots,
            path,
            row_id=row_id,
            keep_remainder=keep_remainder,
            pending=n_pending,
        )
    elif export.plan != slots:
        raise ValueError(f"{path} holds an export by another interval, {export.plan}")
    if export.pending:
        labeled_df = export.place(df) if keep_remainder else slots.select(df, key)
        export.commit(export.write(labeled_df, export.next_run), pending=0)
    return export


def export_increment(
    df: DataFrame,
    key: str,
    path: str,
    time_column: str,
    until: datetime | None,
    budget: Budget = Budget(),
) -> Export:
    """Append rows from the export's watermark to ``until``, balancing ranges over only those rows.

    Rows with a null timestamp belong to the first run. A run that does not advance the watermark
    is a no-op.

    Args:
        time_column: The name of a timestamp column.
        until: The exclusive upper bound of this run. None exports all remaining rows and
            finalizes the export.

    Raises:
        VerificationError: if the source's row count before the watermark has changed, e.g. due to
            late-arriving data. Nothing is written in that case. ``export_unseen`` handles late
            rows and can continue such an export.
    """
    export = Export.resume(df.sparkSession, path, key, NoneType)
    if export is None:
        export = Export.create(df, key, None, path)

    def is_before(timestamp: str | None) -> Column:
        cutoff = lit(timestamp).cast(df.schema[time_column].dataType)
        return (
            isnull(time_column) | (col(time_column) < cutoff)
            if timestamp
            else lit(True)
        )

    n_runs = export.progress.get("runs", 0)
    watermark = export.progress.get("reached")
    if n_runs:
        if (n_expected := df.where(is_before(watermark)).count()) != export.n_rows:
            raise VerificationError(
                f"the source has {n_expected} rows in the time exported, but the export {export.n_rows}"
            )
        if watermark is None or (until and until <= datetime.fromisoformat(watermark)):
            return export
        df = df.where(~is_before(watermark))

    new_watermark = until and until.isoformat()
    df = df.where(is_before(new_watermark))
    plan = balanced_plan(df, key, budget)
    written_folders = export.write(plan.label(df, key), n_runs + 1)
    validate_row_counts(written_folders, dict(enumerate(plan.sizes)))
    export.commit(written_folders, runs=n_runs + 1, reached=new_watermark)
    return export


def export_unseen(
    df: DataFrame,
    key: str,
    path: str,
    budget: Budget = Budget(),
    *,
    run_no: int | None = None,
) -> Export:
    """Append rows whose unique key is not yet exported, balancing ranges over only those rows.

    No watermark or offset is used, so each row is written exactly once however late it arrives,
    and reruns are idempotent. Files from earlier runs are not modified.

    ``df`` may be the full collection or any subset containing all new rows. Its keys are probed
    against the bounds and ``IdBloomFilters`` of the existing files. Keys are read only from
    candidate files, for an exact anti-join, so a false positive never drops a row.
    Already exported rows are filtered out during the scan, and almost none are shuffled.
    The keys of ``df`` are scanned once and persisted on executor disks until the join finishes.

    Args:
        run_no: The run number to write under; defaults to the next one. When repeating a run,
            pass that run's number.
    """
    export = Export.resume(df.sparkSession, path, key, NoneType)
    if export is None:
        export = Export.create(df, key, None, path)
    bloom_filters = IdBloomFilters(export)
    source_keys_df = df.select(resolve_string_key(df, key).alias("__id"))
    with ExitStack() as cleanup:
        if export.folders:
            # Persist the keys for reuse: they are counted per file, possibly probed, then joined.
            # The first run only joins them.
            source_keys_df.persist(StorageLevel.DISK_ONLY)
            cleanup.callback(source_keys_df.unpersist)
        stored_keys_df = export.read_from(
            bloom_filters.files_admitting(source_keys_df)
        ).select(col(key).alias("__id"))
        new_keys = Lookup(
            source_keys_df.join(stored_keys_df, "__id", "left_anti"),
            ["__id"],
            n_ids=count("*"),
        )
    plan = balanced_plan(
        new_keys.table, "__id", budget, total=new_keys.measures["n_ids"]
    )
    keyed_df, run_no, written_folders = (
        df.withColumn("__id", col(key)),
        run_no or export.next_run,
        None,
    )

    def write_and_validate(new_rows_df: DataFrame) -> list[Folder]:
        folders = export.write(plan.label(new_rows_df, key), run_no)
        validate_row_counts(folders, dict(enumerate(plan.sizes)))
        return folders

    if not new_keys.is_small:
        # A row added to the source after planning can pass a Bloom filter, but not the join below.
        with suppress(VerificationError):
            written_folders = write_and_validate(
                _sifted(
                    keyed_df,
                    BloomFilter(new_keys.table, "__id", sum(plan.sizes)),
                    stored_keys_df,
                )
            )
    if written_folders is None:
        written_folders = write_and_validate(new_keys.semi_join(keyed_df))
    export.commit(written_folders, **bloom_filters.build(written_folders))
    return export


def _sifted(rows: DataFrame, unseen: BloomFilter, stored: DataFrame) -> DataFrame:
    """Return the rows that pass the Bloom filter and have no exact ``__id`` match in ``stored``."""
    candidates_df = unseen.admitted(rows)
    false_positives = Lookup(unseen.admitted(stored), ["__id"], n_ids=count("*"))
    if false_positives.is_small:
        return false_positives.anti_join(candidates_df)
    false_positive_filter = BloomFilter(
        false_positives.table, "__id", false_positives.measures["n_ids"]
    )
    return false_positive_filter.refused(candidates_df).unionByName(
        false_positives.anti_join(false_positive_filter.admitted(candidates_df))
    )
