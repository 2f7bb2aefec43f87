"""Split and merge partitions to keep a range export balanced, without changing its target size."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

from keyslice.operators.balance import plan_ranges
from keyslice.plans import FixedTarget, RangePlan
from keyslice.sinks.export import REMAINDER_PARTITION_ID, Export, validate_row_counts
from keyslice.sinks.maintenance import require_complete


@dataclass(frozen=True)
class PartitionLineage:
    """The mapping from a partition in the new plan to its source partitions in the old plan.

    Attributes:
        first: The ID of the first old partition that it fully or partly covers.
        last: The ID of the last such partition.
        piece: Its index among the splits of an old partition, or 0 if there was no split.
        lo: Its lower bound; None for the first partition.
        is_new: Whether its bounds changed, requiring its rows to be rewritten.
    """

    first: int
    last: int
    piece: int
    lo: str | None
    n_rows: int
    is_new: bool

    @property
    def old_ids(self) -> range:
        """The old partition IDs from ``first`` to ``last``, inclusive."""
        return range(self.first, self.last + 1)


def rebalance(export: Export) -> list[PartitionLineage]:
    """Split partitions that exceed the target size, planning each from its own rows.

    Existing boundaries are preserved and other folders are untouched. The operation is idempotent.

    Returns:
        The lineage of each new partition, in order.
    """
    plan, sizes = _range_plan(export), export.sizes
    oversized_ids = [
        partition for partition, n_rows in sizes.items() if n_rows > plan.target
    ]
    splits_by_partition = (
        _plan_partition_splits(export, oversized_ids) if oversized_ids else {}
    )
    lineages = []
    for old_id in range(plan.count):
        splits = splits_by_partition.get(old_id, [(None, sizes[old_id])])
        for split_index, (lo, n_rows) in enumerate(splits):
            lower_bound = lo if split_index else plan.bounds(old_id)[0]
            lineages.append(
                PartitionLineage(
                    old_id,
                    old_id,
                    split_index,
                    lower_bound,
                    n_rows,
                    is_new=len(splits) > 1,
                )
            )
    _apply(export, lineages)
    return lineages


def compact(export: Export) -> list[PartitionLineage]:
    """Merge adjacent partitions, including empty ones, up to the target size.

    Row counts come from the manifest, so only the merged partitions are read or written.

    Returns:
        The lineage of each new partition, in order.
    """
    plan, sizes = _range_plan(export), export.sizes
    lineages: list[PartitionLineage] = []
    for old_id in range(plan.count):
        if lineages and (n_rows := lineages[-1].n_rows + sizes[old_id]) <= plan.target:
            lineages[-1] = replace(
                lineages[-1], last=old_id, n_rows=n_rows, is_new=True
            )
        else:
            lo, _ = plan.bounds(old_id)
            lineages.append(
                PartitionLineage(old_id, old_id, 0, lo, sizes[old_id], is_new=False)
            )
    _apply(export, lineages)
    return lineages


def _plan_partition_splits(
    export: Export, partition_ids: list[int]
) -> dict[int, list[tuple[str | None, int]]]:
    """Return the lower bound and row count of each split of the given partitions, in key order."""
    df = export.read(partition_ids).withColumnRenamed("partition_id", "__old_id")
    ranges_df = plan_ranges(
        df, export.key, FixedTarget(size=export.plan.target), by=["__old_id"]
    )
    splits_by_partition = defaultdict(list)
    for row in sorted(
        ranges_df.select("__old_id", "partition_id", "lo", "n_rows").collect()
    ):
        splits_by_partition[row["__old_id"]].append((row.lo, row.n_rows))
    return splits_by_partition


def _range_plan(export: Export) -> RangePlan:
    require_complete(export)
    if not isinstance(export.plan, RangePlan):
        raise ValueError(
            f"{export.path} is laid out by slots, which have no bounds to move"
        )
    # A plan built from an empty input still assigns any later rows to partition 0.
    return export.plan if export.plan.count else RangePlan(sizes=(0,))


def _apply(export: Export, lineages: list[PartitionLineage]) -> None:
    changed_lineages = {
        new_id: lineage for new_id, lineage in enumerate(lineages) if lineage.is_new
    }
    if not changed_lineages:
        return
    boundaries = [lineage.lo for lineage in lineages[1:]]
    sizes = [lineage.n_rows for lineage in lineages]
    plan = RangePlan(boundaries, sizes, export.plan.target)
    ids_to_rewrite = {
        old_id for lineage in changed_lineages.values() for old_id in lineage.old_ids
    }
    old_to_new_ids = {
        lineage.first: new_id
        for new_id, lineage in enumerate(lineages)
        if not lineage.is_new
    }
    written_folders = export.write(
        plan.label(export.read(ids_to_rewrite), export.key), export.next_run
    )
    validate_row_counts(
        written_folders,
        {new_id: lineage.n_rows for new_id, lineage in changed_lineages.items()},
    )
    export.commit_plan(
        plan,
        written_folders,
        old_to_new_ids | {REMAINDER_PARTITION_ID: REMAINDER_PARTITION_ID},
    )
