"""Apply a change data capture (CDC) feed to documents.

Each change has a monotonically increasing ``change_id``, a document ID, a ``change_type``, and the
new column values. ``delete`` removes the document; any other type is an upsert. Changes may arrive
out of order and may be duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from keyslice.operators.joins import Lookup


def get_latest_changes(
    changes: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest change for each document. Map-side aggregation handles hot keys."""
    change = struct("change_id", "change_type", *columns)
    latest = changes.groupBy(row_id).agg(max_by(change, "change_id").alias("__change"))
    return latest.select(row_id, "__change.*")


class ChangeSet:
    """The latest change for each document, materialized once and broadcast in joins if small.

    Args:
        columns: The columns that a change overwrites.

    Attributes:
        by_document: The changes as a lookup table keyed by document ID.
    """

    def __init__(self, changes: DataFrame, row_id: str, columns: Sequence[str]) -> None:
        self._row_id, self._columns = row_id, columns
        change = struct("change_type", *columns).alias("__change")
        latest = get_latest_changes(changes, row_id, columns)
        self.by_document = Lookup(latest.select(row_id, change), [row_id])

    def table(self) -> DataFrame:
        """Return each changed document's ID, ``change_type`` and new values."""
        return self.by_document.table.select(self._row_id, "__change.*")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Apply the upserts and deletes. Other columns are preserved, and are null for inserts."""
        change = col("__change")
        merged_columns = {
            name: when(change.isNull(), col(name)).otherwise(change[name])
            for name in self._columns
        }
        return (
            self.by_document.full_join(documents)
            .where(~change["change_type"].eqNullSafe("delete"))
            .withColumns(merged_columns)
            .select(*documents.columns)
        )
