"""Remove long duplicate substrings from a corpus by sorting its suffixes in many small buckets.

A *window* is the first ``min_bytes`` of a suffix. Its *bucket* is its minimizer: the smallest hash
among its substrings of half that length. Equal windows share a bucket, so each bucket can be sorted
independently. Adjacent windows usually share a bucket too and are shuffled as one *segment*, which
avoids shuffling the bytes of every window. Identical segments are deduplicated and counted, so each
is sorted only once.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from keyslice.llm.arrays import (
    sizes_to_offsets,
    sliding_int64_view,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
    build_struct_lists,
    find_true_runs,
)
from keyslice.llm.rows import (
    ROW_KEY,
    Columns,
    map_groups,
    map_texts,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.suffix_sort import rank_suffixes
from keyslice.llm.texts import TextBatch

# Buckets with more suffixes than this are split into parts that are sorted separately, then merged.
SUFFIXES_PER_SORT = 200_000
PARTS_PER_MERGE = 10_000

_SEGMENT_KEY = ["bucket", "content"]
_MAX_SEGMENT_WINDOWS = 512
_BYTES_PER_SCAN = 2**16
_SUFFIXES_PER_CALL = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(docs: DataFrame, *, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single document; a match never spans two documents. Duplicates are detected on
    the original input, not on the text that remains after removal.

    Adds or replaces ``removed_spans``, the ``start`` and ``end`` (exclusive) byte offsets of each
    maximal removed span, and ``kept_bytes``, the remaining bytes. A span boundary may split a
    multi-byte character.

    Null is treated as empty text, and texts shorter than ``min_bytes`` are left unchanged. A
    duplicate row counts as another occurrence of its text, regardless of its id. Empty input
    returns an empty result.

    Raises:
        ValueError: if ``min_bytes`` is below 16.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    rows = wrap_rows(docs)
    with ScratchSpace(docs.sparkSession, "repeats") as scratch:
        occurrences_df = _find_candidate_segments(rows, min_bytes, scratch)
        segments_df = _with_segment_bytes(
            _deduplicate_segments(occurrences_df, scratch), rows, min_bytes, scratch
        )
        runs = scratch.store(_find_repeated_runs(segments_df, min_bytes, scratch))
        start = col("start") + col("offset")
        span = struct(
            start.alias("start"), (start + col("run") + min_bytes - 1).alias("end")
        )
        duplicate_spans = scratch.keep(
            occurrences_df.join(runs.df, _SEGMENT_KEY)
            .groupBy(*ROW_KEY)
            .agg(collect_set(span).alias("spans"))
        )
    schema = "removed_spans array<struct<start:int,end:int>>, kept_bytes binary"
    removal_result = make_text_udf(_remove_spans, schema)(
        col("text"), coalesce("spans", array())
    )
    cleaned_df = rows.join(duplicate_spans.df, ROW_KEY, "left").select(
        "row", removal_result.alias("cut")
    )
    return unwrap_rows(cleaned_df.select("row", "cut.*"), "removed_spans", "kept_bytes")


def _find_candidate_segments(
    rows: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments that may contain a duplicate window, without their bytes."""
    schema = "id long, digest long, start int, load int, bucket long, content long, periodic boolean"
    candidate_count = F.sum(1 + col("periodic").cast("int")).alias("claims")
    with ScratchSpace(rows.sparkSession, "segments") as temp_scratch:
        segments_df = temp_scratch.store(
            map_texts(rows, partial(_extract_segments, width), schema, *ROW_KEY)
        ).df
        candidate_buckets_df = temp_scratch.store(
            segments_df.groupBy("bucket").agg(candidate_count).where("claims > 1")
        ).df
        return scratch.store(
            segments_df.join(candidate_buckets_df, "bucket").drop("claims", "periodic")
        ).df


def _extract_segments(
    width: int, texts: TextBatch, ids: pa.Array, digests: pa.Array
) -> Columns:
    buckets = np.zeros(texts.bounds[-1], np.uint64)
    is_periodic = np.zeros(texts.bounds[-1], bool)
    for pos in range(0, texts.bounds[-1] - width, _BYTES_PER_SCAN):
        chunk_buckets, chunk_periodic = _assign_window_buckets(
            texts.raw[pos : pos + _BYTES_PER_SCAN + width], width
        )
        (
            buckets[pos : pos + len(chunk_buckets)],
            is_periodic[pos : pos + len(chunk_periodic)],
        ) = (chunk_buckets, chunk_periodic)

    n_windows = np.maximum(texts.sizes - width + 1, 0)
    window_limits = texts.bounds[:-1] + n_windows
    boundaries = np.union1d(
        find_run_starts(buckets), np.concatenate([texts.bounds, window_limits])
    )
    doc_indices = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    run_lengths = np.where(
        boundaries[:-1] < window_limits[doc_indices], np.diff(boundaries), 0
    )
    is_periodic = np.logical_or.reduceat(is_periodic, boundaries[:-1])

    n_segments = -(-run_lengths // _MAX_SEGMENT_WINDOWS)
    run_indices = sizes_to_segment_ids(n_segments)
    run_offsets = ranges(0, n_segments) * _MAX_SEGMENT_WINDOWS
    starts = boundaries[run_indices] + run_offsets
    window_counts = np.minimum(
        run_lengths[run_indices] - run_offsets, _MAX_SEGMENT_WINDOWS
    )
    content_hashes = [
        xxhash.xxh3_64_intdigest(texts.raw[start:end])
        for start, end in zip(
            starts.tolist(), (starts + window_counts + width - 1).tolist()
        )
    ]
    return {
        "id": ids.take(doc_indices[run_indices]),
        "digest": digests.take(doc_indices[run_indices]),
        "start": starts - texts.bounds[doc_indices[run_indices]],
        "load": window_counts,
        "bucket": buckets[starts].view(np.int64),
        "content": np.array(content_hashes, np.uint64).view(np.int64),
        "periodic": is_periodic[run_indices],
    }


def _assign_window_buckets(raw: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's bucket, and whether the next window gets it from a later substring.

    A segment can contain two equal windows only if its minimizer recurs in this way.
    """
    hashes = sliding_int64_view(raw) * _HASH_MULTIPLIER
    size = 8
    while size < width // 2:
        step = min(size, width // 2 - size)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]) * _HASH_MULTIPLIER
        size = size + step
    min_hashes = hashes
    while size < width:
        step = min(size - width // 2 + 1, width - size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        size = size + step
    is_min_at_start = min_hashes[:-1] == hashes[: len(min_hashes) - 1]
    return min_hashes, is_min_at_start & (min_hashes[1:] == min_hashes[:-1])


def _deduplicate_segments(
    occurrences_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per segment, with its count (``copies``) and its bucket's ``parts`` count."""
    distinct_df = scratch.store(
        occurrences_df.groupBy(*_SEGMENT_KEY).agg(
            count("*").alias("copies"),
            *(first(name).alias(name) for name in (*ROW_KEY, "start", "load")),
        )
    ).df
    n_parts = ceil(F.sum("load") / SUFFIXES_PER_SORT).alias("parts")
    skewed_buckets = scratch.store(
        distinct_df.groupBy("bucket").agg(n_parts).where("parts > 1")
    )
    return distinct_df.join(skewed_buckets.side, "bucket", "left").fillna(1, "parts")


def _with_segment_bytes(
    segments_df: DataFrame, rows: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    fields = [*_SEGMENT_KEY, "copies", "parts", "start", "load"]
    segments_by_doc = scratch.store(
        segments_df.groupBy(*ROW_KEY).agg(
            collect_list(struct(*fields)).alias("segments")
        )
    )

    def extract_bytes(texts: TextBatch, lists: pa.ListArray) -> Columns:
        columns = {name: lists.flatten().field(name).to_numpy() for name in fields}
        starts = columns["start"] + np.repeat(
            texts.bounds[:-1], lists.value_lengths().to_numpy()
        )
        ends = starts + columns["load"] + width - 1
        return columns | {
            "bytes": [
                texts.raw[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        }

    schema = (
        "bucket long, content long, copies long, parts long, load int, bytes binary"
    )
    source_docs_df = (
        rows.select(*ROW_KEY, "text")
        .dropDuplicates(ROW_KEY)
        .join(segments_by_doc.df, ROW_KEY)
    )
    return map_texts(source_docs_df, extract_bytes, schema, "segments")


def _find_repeated_runs(
    segments_df: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``offset`` and length (``run``) of each run of duplicate windows in a segment.

    Each part of a skewed bucket forwards its distinct windows to the next merge round. These are
    partitioned by their full bytes, so duplicates from different parts land in the same small group
    regardless of skew.
    """
    schema = (
        "bucket long, content long, offset int, load int, copies long, part long, parts long, "
        "bytes binary"
    )
    pending_df = segments_df.withColumns(
        {"offset": lit(0), "part": pmod("content", "parts")}
    )
    pending_df = pending_df.withColumn("group", xxhash64("bucket", "part"))
    resolved_dfs = []
    while True:
        results = scratch.store(
            map_groups(
                pending_df, partial(_sort_groups, width), schema, _SUFFIXES_PER_CALL
            ),
            passed_on=count("bytes"),
        )
        resolved_dfs.append(results.df.where("bytes IS NULL"))
        if not results.measures["passed_on"]:
            return reduce(DataFrame.union, resolved_dfs).selectExpr(
                *_SEGMENT_KEY, "offset", "load AS run"
            )
        pending_df = results.df.where("bytes IS NOT NULL").withColumns(
            {
                "part": floor(col("part") / PARTS_PER_MERGE),
                "parts": ceil(col("parts") / PARTS_PER_MERGE),
            }
        )
        pending_df = pending_df.withColumn("group", xxhash64("bytes", "part"))


def _sort_groups(width: int, pieces: pa.RecordBatch) -> Columns:
    """Return runs of duplicate windows (null ``bytes``) and windows to forward (with ``bytes``)."""
    window_counts = pieces["load"].to_numpy()
    raw = b"".join(pieces["bytes"].to_pylist())
    row_indices = sizes_to_segment_ids(window_counts)
    window_offsets = ranges(0, window_counts)
    starts = sizes_to_offsets(window_counts + width - 1)[row_indices] + window_offsets
    group_sizes = np.add.reduceat(
        window_counts, find_run_starts(pieces["group"].to_numpy())
    )
    ranks = rank_suffixes(raw, starts, group_sizes, width)
    copies = np.bincount(ranks, pieces["copies"].to_numpy()[row_indices]).astype(
        np.int64
    )[ranks]

    run_starts, run_ends = find_true_runs(copies > 1, row_indices)
    pending = np.flatnonzero(pieces["parts"].to_numpy()[row_indices] > 1)
    forwarded = pending[np.unique(ranks[pending], return_index=True)[1]]
    output_indices = np.concatenate([run_starts, forwarded])
    source_rows = pieces.drop_columns("bytes").take(row_indices[output_indices])
    return {name: source_rows[name] for name in (*_SEGMENT_KEY, "part", "parts")} | {
        "offset": source_rows["offset"].to_numpy() + window_offsets[output_indices],
        "load": np.concatenate([run_ends - run_starts + 1, np.ones_like(forwarded)]),
        "copies": copies[output_indices],
        "bytes": [None] * len(run_starts)
        + [raw[pos : pos + width] for pos in starts[forwarded].tolist()],
    }


def _remove_spans(texts: TextBatch, lists: pa.ListArray) -> Columns:
    spans = lists.flatten()
    doc_indices = sizes_to_segment_ids(lists.value_lengths().to_numpy())
    starts = np.sort(texts.bounds[doc_indices] + spans.field("start").to_numpy())
    ends = np.sort(texts.bounds[doc_indices] + spans.field("end").to_numpy())
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    doc_indices = doc_indices[is_gap[:-1]]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    doc_offsets = texts.bounds[doc_indices]

    kept_chunks: list[list[bytes]] = [[] for _ in range(len(texts))]
    cursors = texts.bounds[:-1].tolist()
    for doc_index, start, end in zip(
        doc_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        kept_chunks[doc_index].append(texts.raw[cursors[doc_index] : start])
        cursors[doc_index] = end
    tails = (
        texts.raw[start : end - 1] for start, end in zip(cursors, texts.bounds[1:])
    )
    return {
        "removed_spans": build_struct_lists(
            len(texts), doc_indices, start=starts - doc_offsets, end=ends - doc_offsets
        ),
        "kept_bytes": [
            b"".join([*chunks, tail]) for chunks, tail in zip(kept_chunks, tails)
        ],
    }
