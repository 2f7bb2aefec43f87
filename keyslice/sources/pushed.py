"""Shuffle-free Parquet reads: one task per slice, with its predicate pushed down to the source.

Each task opens only the files whose key bounds overlap its slice. This mapping is stored as a table
with one row per file, holding the first and last overlapping slice in key order. Pruning is only
effective for files sorted by key. Otherwise every task opens every file, and ``scan_string_ranges``
is cheaper. Use ``ReadCosts`` to compare the two.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyslice.files import direct_uri, write_json_atomic
from keyslice.functions.conditions import Condition, Field, Junction, NullTest
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.operators.scan import repartition_by_plan, validate_layout
from keyslice.plans import Plan, RangePlan
from keyslice.sources.blocks import file_key_bounds
from keyslice.sources.footers import FileReader, arrow_can_reach
from keyslice.sources.parquet import ParquetSource
from keyslice.sources.sliced_parquet import SLICE_COLUMN, SliceReader
from keyslice.workspace import scratch_folder, get_shared_dir

log = logging.getLogger(__name__)

# Limits on the number of scans in one query plan and the total number of files they list.
MAX_SCANS = 1024
MAX_NAMED_FILES = 50_000
# Every task is sent the whole plan, so beyond this many slices a single scan is faster.
FEW_SCANS = 128

# Small row groups let each task read only the relevant part of the file table.
_FILE_TABLE_BLOCK_BYTES = 2**18


def scan_pushed(
    source: ParquetSource,
    key: str,
    plan: Plan,
    match: MatchCondition = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read each range or slot of a plan in its own task, and add that task's ``partition_id``.

    The result can be reused and filtered further. Bounds are passed as values, so they need no
    escaping. All three read strategies produce the same rows and partitions:

    - One native Spark scan per slice, using the session's file systems and settings.
    - For many slices or files, a single Arrow scan, if Arrow can access the files. Each task looks
      up its own files.
    - If Arrow has no access and the query plan limits are exceeded, Spark reads each file once and
      shuffles the matching rows into the slices. This fallback logs a warning.

    Args:
        columns: The top-level columns to return; all by default. The Arrow scan prunes columns
            only if they are specified here.
    """
    validate_layout(plan)
    scanner = _PushdownRead(source, key, plan, match, columns)
    if (
        files_by_slice := scanner.named_files()
    ) is not None and plan.count <= FEW_SCANS:
        df = scanner.scan_each(files_by_slice)
    elif scanner.is_within_reach_of_arrow():
        df = scanner.scan_all()
    elif files_by_slice is not None:
        df = scanner.scan_each(files_by_slice)
    else:
        log.warning(
            "%s is shuffled into %d slices: Arrow cannot reach it",
            source.path,
            plan.count,
        )
        df = repartition_by_plan(
            plan.label(source.rows(match), key).dropna(subset="partition_id"), plan
        )
    return df.select(*columns, "partition_id") if columns else df


def get_slice_ids_in_key_order(plan: Plan) -> list[int]:
    """Return a plan's slice ids sorted by lower bound."""
    return sorted(
        range(plan.count), key=lambda slice_id: plan.bounds(slice_id)[0] or ""
    )


def prune_to_slices(parts: DataFrame, plan: Plan) -> DataFrame:
    """Keep the files or blocks that overlap at least one slice.

    Adds ``first`` and ``last``, the key-order positions of the first and last overlapping slice.
    ``parts`` must have the key bounds ``lower`` and ``upper``; only ``upper`` may be null.
    """

    def with_rank(
        df: DataFrame, bound_col: str, cuts: list[str], output_col: str
    ) -> DataFrame:
        ranked = RangePlan(cuts, [0] * (len(cuts) + 1)).label(df, bound_col)
        return ranked.withColumnRenamed("partition_id", output_col)

    bounds = list(map(plan.bounds, get_slice_ids_in_key_order(plan)))
    parts = with_rank(
        parts, "lower", [hi for _, hi in bounds if hi is not None], "first"
    )
    parts = with_rank(parts, "upper", [lo or "" for lo, _ in bounds], "last")
    parts = parts.withColumn("last", coalesce("last", lit(len(bounds))) - 1)
    return parts.where("first <= last")


class _PushdownRead:
    """Prunes files to a plan's slices and provides the two shuffle-free read strategies."""

    def __init__(
        self,
        source: ParquetSource,
        key: str,
        plan: Plan,
        match: MatchCondition,
        columns: Sequence[str] | None,
    ) -> None:
        self._source = source
        self._plan = plan
        self._match = match
        self._key = source.key_field(key)
        self._condition = source.condition(match)
        required = {
            *(columns or source.schema.names),
            self._key.path[0],
            *self._condition.columns,
        }
        self._schema = StructType(
            [field for field in source.schema if field.name in required]
        )
        self._in_key_order = get_slice_ids_in_key_order(plan)
        self._files = prune_to_slices(file_key_bounds(source, key, match), plan)

    def named_files(self) -> dict[int, list[str]] | None:
        """Collect file URIs by slice id, or return None if they exceed the query plan limits."""
        if self._plan.count > MAX_SCANS:
            return None
        pairs = self._files.selectExpr("explode(sequence(first, last))", "uri")
        rows = pairs.coalesce(1).take(MAX_NAMED_FILES + 1)
        files_by_slice = defaultdict(list)
        for position, uri in rows:
            files_by_slice[self._in_key_order[position]].append(uri)
        return files_by_slice if len(rows) <= MAX_NAMED_FILES else None

    def is_within_reach_of_arrow(self) -> bool:
        """Return whether Arrow can access both the source files and the shared directory."""
        shared_uri = direct_uri(self._source.spark, get_shared_dir(self._source.spark))
        return all(
            map(
                arrow_can_reach,
                [shared_uri, *(f.direct_uri for f in self._files.take(1))],
            )
        )

    def scan_each(self, files_by_slice: dict[int, list[str]]) -> DataFrame:
        """Return the union of a scan per slice, each of which is one partition."""

        def scan_slice(uris: list[str], slice_id: int) -> DataFrame:
            df = filter_match(self._source.read_files(uris), self._match)
            return df.withColumn("partition_id", lit(slice_id))

        # The optimizer cannot tell that this is empty. A union with it preserves a slice's task
        # when the filter contradicts its bounds, and stops Spark from treating all slices as a
        # single partition.
        empty_df = self._source.read_files([]).withColumn("partition_id", lit(0))
        may_conflict = _may_conflict_with_key_bounds(self._condition, self._key)
        slice_dfs = []
        for slice_id in range(self._plan.count):
            df = scan_slice(files_by_slice[slice_id], slice_id).where(
                self._plan.holds(self._key.column, slice_id)
            )
            slice_dfs.append((df.union(empty_df) if may_conflict else df).coalesce(1))
        return _balanced_union([*slice_dfs, empty_df])

    def scan_all(self) -> DataFrame:
        """Write the file table and slice list to the shared directory and return one Arrow scan."""
        spark = self._source.spark
        scratch_dir = scratch_folder(self._source.spark, "slices")
        writer = self._files.orderBy("first").write
        writer.option("parquet.block.size", _FILE_TABLE_BLOCK_BYTES).parquet(
            f"{scratch_dir}/files"
        )
        # Use a file, since storing the list on the reader would serialize it with every task.
        slices = (
            (n, pos, *self._plan.bounds(n)) for pos, n in enumerate(self._in_key_order)
        )
        write_json_atomic(spark, f"{scratch_dir}/slices.json", sorted(slices))
        reader = SliceReader(
            FileReader(to_arrow_schema(self._schema), self._source.folder_aliases),
            self._key.path,
            self._condition.for_arrow(),
            *(
                direct_uri(spark, f"{scratch_dir}/{name}")
                for name in ("slices.json", "files")
            ),
        )
        format_name = f"keyslice_{uuid.uuid4().hex}"
        spark.dataSource.register(reader.as_source(format_name))
        schema = StructType(list(self._schema)).add(SLICE_COLUMN, "integer")
        df = filter_match(
            spark.read.format(format_name).schema(schema).load(), self._match
        )
        return df.withColumn("partition_id", col(SLICE_COLUMN)).drop(SLICE_COLUMN)


def _may_conflict_with_key_bounds(condition: Condition, key: Field) -> bool:
    """Return whether the optimizer might find the condition unsatisfiable for some key bounds."""
    if isinstance(condition, Junction) and (condition.parts or condition.needs_all):
        return any(_may_conflict_with_key_bounds(part, key) for part in condition.parts)
    is_non_key_filter = condition.columns and key.path[0] not in condition.columns
    return not is_non_key_filter and condition != NullTest(key, is_null=False)


def _balanced_union(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, because each union reanalyzes all of its inputs."""
    mid = len(parts) // 2
    return (
        _balanced_union(parts[:mid]).union(_balanced_union(parts[mid:]))
        if mid
        else parts[0]
    )
