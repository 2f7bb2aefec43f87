"""Self-join of lines on their bucket keys, nearly all of which belong to a single line.

Each line has about 80 keys, and shuffling one row per key would cost far more than the line itself.
Instead, the entries for a block of lines are packed into one binary row (a *parcel*) per bucket
group.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from keyslice.llm.arrays import to_bytes_and_offsets, find_run_starts, hash_integers
from keyslice.llm.line_searches import (
    BucketingFn,
    remainders,
    build_bucketing_functions,
    max_short_line_length,
)
from keyslice.llm.rows import Columns, map_groups, map_texts
from keyslice.llm.scratch import ScratchSpace, MaterializedTable
from keyslice.llm.texts import TextBatch

# Target number of input lines per bucket group.
LINES_PER_GROUP = 5_000

_BLOCK_BYTES = 2**20
# Short lines generate about 60 keys per byte, so they need smaller blocks.
_SHORT_BLOCK_BYTES = 2**14
_ENTRIES_PER_CALL = 2**18
_PACKED_ENTRIES_SCHEMA = "group int, load int, entries binary"


def find_candidate_buckets(
    lines: MaterializedTable, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(bucket, node)`` rows for buckets with two or more lines. Rows may be duplicated.

    ``lines`` holds each distinct ``text`` and its ``node`` id, and ``percent`` is the similarity
    threshold. Bucketing functions run sequentially, so only one uses shuffle space at a time.
    """
    n_groups = lines.n_rows // LINES_PER_GROUP + 1

    def find_collisions(
        df: DataFrame, search: BucketingFn, block_bytes: int
    ) -> DataFrame:
        pack_fn = partial(pack_parcels, search, n_groups)
        packed_df = map_texts(
            df, pack_fn, _PACKED_ENTRIES_SCHEMA, "node", block_bytes=block_bytes
        )
        members_df = map_groups(
            packed_df, open_parcels, "bucket long, node long", _ENTRIES_PER_CALL
        )
        return scratch.store(members_df).df

    short_lines_df = lines.df.where(length("text") <= max_short_line_length(percent))
    candidate_dfs = [
        find_collisions(lines.df, search, _BLOCK_BYTES)
        for search in build_bucketing_functions(percent)
    ]
    candidate_dfs.append(
        find_collisions(
            short_lines_df, partial(remainders, percent), _SHORT_BLOCK_BYTES
        )
    )
    return reduce(DataFrame.union, candidate_dfs)


def pack_parcels(
    search: BucketingFn, n_groups: int, lines: TextBatch, nodes: pa.Array
) -> Columns:
    """Pack a block's (bucket, node) ``entries`` by ``group``, with the entry count as ``load``.

    To avoid skew, a bucket's own group receives only one representative entry per block. A bucket
    with several entries in the block is already known to be shared, so all of those entries are
    sent to a group derived from the block.
    """
    node_ids = nodes.to_numpy()
    chunks = [np.zeros((0, 2), np.int64)]
    for line_indices, keys in search(lines):
        buckets = hash_integers(keys.ravel()).view(np.int64)
        chunks.append(
            np.stack(
                [buckets, np.repeat(node_ids[line_indices], keys.shape[1])], axis=1
            )
        )
    entries = np.concatenate(chunks)
    is_shared = _is_repeated(entries[:, 0])
    shared_entries = entries[is_shared]
    representatives = shared_entries[
        np.unique(shared_entries[:, 0], return_index=True)[1]
    ]

    groups = (
        np.append(
            np.where(is_shared, node_ids[0], entries[:, 0]), representatives[:, 0]
        )
        % n_groups
    )
    order = np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
    starts = find_run_starts(groups[order])
    entries_by_group = np.split(
        np.concatenate([entries, representatives]).take(order, axis=0), starts
    )[1:]
    return {
        "group": groups[order[starts]],
        "load": list(map(len, entries_by_group)),
        "entries": [group_entries.tobytes() for group_entries in entries_by_group],
    }


def open_parcels(parcels: pa.RecordBatch) -> Columns:
    """Unpack a batch of complete groups and return entries whose bucket occurs more than once."""
    buckets, nodes = (
        to_bytes_and_offsets(parcels["entries"])[0].view(np.int64).reshape(-1, 2).T
    )
    is_shared = _is_repeated(buckets)
    return {"bucket": buckets[is_shared], "node": nodes[is_shared]}


def _is_repeated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(False)
