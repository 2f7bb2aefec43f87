"""Word shingle sets, and a lossless prefilter that prunes most documents before pairing."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, octet_length

from keyslice.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
    hash_integers,
)
from keyslice.llm.rows import ROW_KEY, Columns, map_groups, map_texts
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.texts import TextBatch, window_hashes

_BLOCK_BYTES = 2**22
_MIN_SHARDS = 2**11
_TEXT_BYTES_PER_SHARD = 2**23
_SHINGLES_PER_CALL = 2**16


def shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words = texts.words()
    n_windows = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_indices = sizes_to_segment_ids(n_windows)
    shingles = window_hashes(
        texts.lower().hashes(words.starts, words.sizes),
        ranges(sizes_to_offsets(words.counts)[:-1], n_windows),
        np.minimum(words.counts, width)[text_indices],
    )
    offsets = sizes_to_offsets(n_windows).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def candidate_shingle_sets(
    df: DataFrame, width: int, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's key, shingle set ``size``, ``shingles`` and set hash (``node``).

    The last two are null unless at least ``threshold_pct`` percent of the shingles also occur in
    other rows. Below that, the set cannot reach the similarity threshold with any other set.
    """
    owner_id = coalesce("doc_id", "digest").alias("holder")
    texts_df = df.select(*ROW_KEY, "text", owner_id)
    shared_counts = scratch.store(_count_shared_shingles(texts_df, width))

    def build_candidate_sets(
        texts: TextBatch, ids: pa.Array, digests: pa.Array, n_shared: pa.Array
    ) -> Columns:
        shingles, sizes = shingle_sets(texts, width)
        is_pruned = (sizes == 0) | (
            100 * n_shared.fill_null(0).to_numpy() < threshold_pct * sizes
        )
        shingles = shingles[np.repeat(~is_pruned, sizes)]
        offsets = sizes_to_offsets(sizes * ~is_pruned)
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hash_integers(shingles))]
        )
        return {
            "id": ids,
            "digest": digests,
            "size": sizes,
            "node": pa.array(
                np.diff(prefix_sums[offsets]).view(np.int64), mask=is_pruned
            ),
            "shingles": pa.ListArray.from_arrays(
                offsets, shingles.view(np.int64), mask=pa.array(is_pruned)
            ),
        }

    schema = "id long, digest long, size long, node long, shingles array<long>"
    joined_df = texts_df.join(shared_counts.df.hint("merge"), "holder", "left")
    return map_texts(joined_df, build_candidate_sets, schema, *ROW_KEY, "n_shared")


def _count_shared_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Count, for each ``holder`` (document key), the shingles that also occur in another row.

    This is the only step that shuffles every shingle. They are sent as 32-bit fingerprints, in one
    array per text block and shard. Collisions between fingerprints or between ``holder`` values
    can only increase a count, so they never cause a false negative.
    """
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(_MIN_SHARDS, math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD))
    schema = "group long, load int, marks binary, holders binary"
    # Sort so that a retried task forms the same blocks and therefore picks the same shards.
    sorted_df = texts_df.sortWithinPartitions("digest", "id")
    packed_df = map_texts(
        sorted_df,
        partial(_pack_shingles, width, n_shards),
        schema,
        "holder",
        block_bytes=_BLOCK_BYTES,
    )
    owners_df = map_groups(
        packed_df, _find_shared_shingle_owners, "holder long", _SHINGLES_PER_CALL
    )
    return owners_df.groupBy("holder").agg(count("*").alias("n_shared"))


def _pack_shingles(
    width: int, n_shards: int, texts: TextBatch, holders: pa.Array
) -> Columns:
    shingles, sizes = shingle_sets(texts, width)
    holders = np.repeat(holders.to_numpy(), sizes)
    order = np.argsort(shingles)
    shingles, holders = shingles[order], holders[order]
    shards = ((shingles >> 32) * n_shards >> 32).astype(np.int64)

    # Salt hot shingles to avoid skew. If a shingle occurs four or more times in this block, two
    # occurrences go to its usual shard. The rest go to a shard salted by the block's contents,
    # where they match each other and so still count as shared.
    run_starts = find_run_starts(shingles)
    counts = np.diff(run_starts, append=len(shingles))
    salted_indices = ranges(run_starts[counts >= 4] + 2, counts[counts >= 4] - 2)
    shards[salted_indices] = (
        hash_integers(shingles[salted_indices] + shingles.sum()) % n_shards
    )
    order = np.argsort(shards, kind="stable")
    shards, fingerprints, holders = (
        shards[order],
        shingles[order].astype(np.uint32),
        holders[order],
    )

    offsets = np.append(find_run_starts(shards), len(shards))
    shard_spans = list(zip(offsets.tolist(), offsets[1:].tolist()))
    return {
        "group": shards[offsets[:-1]],
        "load": np.diff(offsets),
        "marks": [fingerprints[start:end].tobytes() for start, end in shard_spans],
        "holders": [holders[start:end].tobytes() for start, end in shard_spans],
    }


def _find_shared_shingle_owners(packets: pa.RecordBatch) -> Columns:
    fingerprints = np.frombuffer(b"".join(packets["marks"].to_pylist()), np.uint32)
    holders = np.frombuffer(b"".join(packets["holders"].to_pylist()), np.int64)
    shards = np.repeat(packets["group"].to_numpy(), packets["load"].to_numpy())
    _, inverse, counts = np.unique(
        shards << 32 | fingerprints, return_inverse=True, return_counts=True
    )
    return {"holder": holders[counts[inverse] > 1]}
