"""Incremental export maintenance that rewrites only the affected files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from keyslice.operators.changes import ChangeSet
from keyslice.operators.replica import reconcile
from keyslice.plans import RangePlan
from keyslice.sinks.export import (
    Export,
    VerificationError,
    collect_partition_ids,
    validate_row_counts,
)


def merge_changes(
    export: Export, changes: DataFrame, row_id: str, columns: Sequence[str]
) -> list[int]:
    """Apply upserts and deletes to an export without changing its plan. The merge is idempotent.

    A document whose key changes moves to its new partition. If the plan has no partition for the
    new key, the document moves to the remainder partition, or is dropped if the export has none.

    Only files containing a changed document are rewritten. Small files in the same partitions are
    compacted at the same time so that they do not accumulate.

    Args:
        changes: The changes to merge. A change must not be older than one already merged for the
            same document.
        columns: The columns that a change overwrites.

    Returns:
        The IDs of the changed partitions.
    """
    require_complete(export)
    if export.key.split(".")[0] not in (row_id, *columns):
        raise ValueError(
            f"the changes do not set {export.key}, so inserts could not be placed"
        )
    change_set = ChangeSet(changes, row_id, columns)
    labeled_df = export.place(change_set.table())
    if row_id == export.row_id:
        affected_folders = export.files_holding(change_set.by_document)
    else:
        affected_folders = export.folders_of(
            collect_partition_ids(change_set.by_document.semi_join(export.read()))
        )
    partition_ids = sorted(
        {
            *collect_partition_ids(labeled_df),
            *(folder.partition_id for folder in affected_folders),
        }
    )
    if partition_ids:
        stale_folders = _select_files_to_rewrite(
            affected_folders, export.folders_of(partition_ids)
        )
        merged_df = change_set.apply(
            export.read_from(stale_folders).select(*export.schema.names)
        )
        export.commit(
            export.write(export.place(merged_df), export.next_run),
            replacing=stale_folders,
        )
    return partition_ids


def expire(export: Export, condition: Column | str) -> dict[int, int]:
    """Delete the rows that match a condition. Partitions with no matches are not rewritten.

    Returns:
        The number of deleted rows per affected partition.
    """
    require_complete(export)
    is_expired = expr(condition) if isinstance(condition, str) else condition
    deleted_counts = dict(
        export.read().where(is_expired).groupBy("partition_id").count().collect()
    )
    if deleted_counts:
        retained_df = export.read(deleted_counts).where(~is_expired.eqNullSafe(True))
        written_folders = export.write(retained_df, export.next_run)
        sizes = export.sizes
        validate_row_counts(
            written_folders,
            {
                partition: sizes[partition] - n
                for partition, n in deleted_counts.items()
            },
        )
        export.commit(written_folders, replacing=export.folders_of(deleted_counts))
    return deleted_counts


def repair(export: Export, source_df: DataFrame) -> list[int]:
    """Rewrite the ranges that differ from ``source_df``, then verify the export.

    Returns:
        The IDs of the repaired partitions.

    Raises:
        VerificationError: if any range still differs after the repair.
    """
    require_complete(export)
    corrupt_ids = _find_corrupt_partitions(export, source_df)
    if corrupt_ids:
        replacement_df = export.place(source_df).where(
            col("partition_id").isin(corrupt_ids)
        )
        export.commit(
            export.write(replacement_df, export.next_run),
            replacing=export.folders_of(corrupt_ids),
        )
        if unrepaired_ids := _find_corrupt_partitions(export, source_df):
            raise VerificationError(
                f"partitions {unrepaired_ids} still differ from the source"
            )
    return corrupt_ids


def require_complete(export: Export) -> None:
    """Raise unless the export is complete and has a single plan, as all maintenance requires."""
    if export.plan is None or export.pending:
        raise ValueError(f"{export.path} is not a finished export laid out by one plan")


def _select_files_to_rewrite(
    affected_folders: list[Folder], folders: list[Folder]
) -> list[Folder]:
    """Filter each folder down to its affected files and its small files."""
    affected_files = {
        (folder.name, file) for folder in affected_folders for file in folder.files
    }
    return [
        f.only(lambda file: file.is_small or (f.name, file) in affected_files)
        for f in folders
    ]


def _find_corrupt_partitions(export: Export, source_df: DataFrame) -> list[int]:
    # A plan built from an empty input still assigns any later rows to partition 0.
    plan = export.plan if export.plan.count else RangePlan(sizes=(0,))
    report_df = reconcile(
        source_df, export.read(), export.key, export.schema.names, plan
    )
    return collect_partition_ids(report_df.where("NOT is_equal"))
