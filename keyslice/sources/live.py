"""Consistent copies of a collection under concurrent writes.

No snapshot is taken, so ranges read at different times see different states of the collection.
Two properties keep the copy consistent. First, the ranges are contiguous and unbounded at both
ends, so every existing or new key falls in exactly one range. Second, the change feed offset is
recorded before the first read, so all later changes can be merged in afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keyslice.operators.balance import balanced_plan
from keyslice.plans import Budget, RangePlan
from keyslice.sinks.export import Export
from keyslice.sinks.maintenance import merge_changes
from keyslice.sinks.writers import pending_waves, write_wave


class LiveCollection(Protocol):
    """A store whose change feed publishes changes in ``change_id`` order after they are applied."""

    def documents(self) -> DataFrame:
        """Read the current state of the documents."""

    def changes(self) -> DataFrame:
        """Read the change feed up to its latest offset."""


def scan_live(
    collection: LiveCollection,
    key: str,
    columns: Sequence[str],
    path: str,
    budget: Budget = Budget(),
    *,
    partitions_per_commit: int = 1024,
) -> Export:
    """Copy a live collection by key ranges, then merge changes up to the latest feed offset.

    Calling it again copies any pending ranges and merges any new changes.

    Args:
        key: The immutable document id column.
        columns: The columns that a change overwrites.
    """
    feed_df = collection.changes()
    export = Export.resume(feed_df.sparkSession, path, key, RangePlan)
    if export is None:
        start_offset = _get_max_change_id(feed_df)
        documents_df = collection.documents()
        plan = balanced_plan(documents_df, key, budget)
        export = Export.create(
            documents_df, key, plan, path, pending=plan.count, position=start_offset
        )

    run_no = export.next_run
    for batch in pending_waves(export, partitions_per_commit):
        written = write_wave(export, collection.documents(), batch, run_no)
        export.commit(written, pending=export.pending - len(batch))

    new_changes_df = collection.changes()
    if (start_offset := export.progress["position"]) is not None:
        new_changes_df = new_changes_df.where(col("change_id") > start_offset)
    if (end_offset := _get_max_change_id(new_changes_df)) is not None:
        merge_changes(
            export, new_changes_df.where(col("change_id") <= end_offset), key, columns
        )
        export.commit([], position=end_offset)
    return export


def _get_max_change_id(changes_df: DataFrame) -> int | None:
    return changes_df.agg(F.max("change_id")).first()[0]
