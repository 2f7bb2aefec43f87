"""Exact and fuzzy line-level deduplication across a corpus.

Two lines are *candidates* if enough blocks of their SimHash match, or if they share a key from one
of the other ``line_searches``. Candidates with high enough edit similarity are connected by an
edge. One occurrence is kept per connected component.

Candidate pairs can far outnumber the lines, so they are generated and compared in batches. Each
batch uses disk space proportional to the size of the lines and releases it before the next starts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keyslice.llm.arrays import sizes_to_segment_ids, ranges
from keyslice.llm.edit_similarity import keep_similar
from keyslice.llm.graph import (
    connected_components,
    merge_components,
    filter_unresolved_groups,
    with_labels,
)
from keyslice.llm.line_buckets import find_candidate_buckets
from keyslice.llm.rows import (
    ROW_KEY,
    Columns,
    doc_id_from_key,
    map_texts,
    pin,
    unwrap_rows,
    wrap_rows,
)
from keyslice.llm.scratch import ScratchSpace, MaterializedTable
from keyslice.llm.texts import TextBatch

# Approximate number of a candidate group's members joined with its unmatched members per task.
MEMBERS_PER_TASK = 1_000
# Size limit for a batch of pairs: this fraction of the total bytes of all lines, with this minimum.
WAVE_SHARE, MIN_WAVE_BYTES = 0.5, 128 * 2**20

_PAIR_BYTES = 32
_SEPARATORS = (string.whitespace.replace("\n", "") + string.punctuation).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_OCCURRENCE_SCHEMA = "id long, digest long, line_no int, node long, text string"


def dedup_lines(docs: DataFrame, *, min_similarity_percent: int = 80) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence by ``doc_id`` and line number.

    Lines are lowercased, and runs of ASCII punctuation and whitespace are collapsed to one space.
    Similarity is 1 minus the edit distance divided by the longer length. Candidate pairs are found
    by hashing, which can miss pairs with insertions or deletions in most words.

    Adds or replaces these columns:

    - ``n_lines``, and ``kept_text``, the remaining lines in their original form.
    - ``removed_lines``: the zero-based ``line_no`` of each removed line, with the ``kept_doc_id``
      and ``kept_line_no`` of the retained occurrence.

    Lines with no words are always kept; a null or empty text counts as one such line. Duplicates
    within a document are also removed. Rows with a null id rank last. Rows with the same id and
    text are treated as one document and get the same result. Empty input gives empty output.
    """
    rows = wrap_rows(docs)
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        # Lines are extracted twice to avoid materializing another copy of the corpus.
        occurrences = map_texts(
            rows, _extract_normalized_lines, _OCCURRENCE_SCHEMA, *ROW_KEY
        )
        lines = scratch.store(
            occurrences.groupBy("node", "text").agg(count("*").alias("times"))
        )
        exact_duplicates = scratch.store(lines.df.where("times > 1").select("node"))
        labels = _cluster_similar_lines(lines, min_similarity_percent, scratch)
        duplicate_nodes = exact_duplicates.df.union(labels.df.select("node"))
        components = scratch.store(with_labels(duplicate_nodes.distinct(), labels))
        labelled = scratch.store(
            occurrences.drop("text").join(components.side, "node").drop("node")
        )
        removals = scratch.keep(_find_lines_to_remove(labelled.df, scratch))

    removed = coalesce("removed_lines", array())
    joined = rows.join(removals.df, ROW_KEY, "left")
    with_lines = pin(joined, "row", lines=split("text", "\n"), removed_lines=removed)
    kept_line_nos = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines.line_no"
    )
    kept_lines = transform(kept_line_nos, lambda line_no: col("lines")[line_no])
    is_unchanged = size("removed_lines") == 0
    kept_text = array_join(when(is_unchanged, col("lines")).otherwise(kept_lines), "\n")
    return unwrap_rows(
        with_lines, "removed_lines", n_lines=size("lines"), kept_text=kept_text
    )


def _extract_normalized_lines(
    texts: TextBatch, ids: pa.Array, digests: pa.Array
) -> Columns:
    """Return the location, normalized ``text`` and hash (``node``) of each line that has words."""
    cleaned = (
        texts.raw.decode(errors="replace")
        .lower()
        .encode()
        .translate(_SEPARATORS_TO_SPACES)
    )
    normalized = [b" ".join(line.split()) for line in cleaned.split(b"\n")[:-1]]
    lines = TextBatch.of(normalized)
    line_counts = np.array(
        [texts.raw.count(b"\n", *span) for span in pairwise(texts.bounds.tolist())]
    )
    non_empty = np.flatnonzero(lines.sizes)
    doc_indices = sizes_to_segment_ids(line_counts)[non_empty]
    return {
        "id": ids.take(doc_indices),
        "digest": digests.take(doc_indices),
        "line_no": ranges(0, line_counts)[non_empty],
        "node": lines.hashes(lines.bounds[non_empty], lines.sizes[non_empty]).view(
            np.int64
        ),
        "text": list(filter(None, normalized)),
    }


def _cluster_similar_lines(
    lines: MaterializedTable, min_percent: int, scratch: ScratchSpace
) -> MaterializedTable:
    """Return component labels for lines that have a near duplicate. Releases ``lines``."""
    batch_bytes = max(WAVE_SHARE * lines.n_bytes, MIN_WAVE_BYTES)
    members = find_candidate_buckets(lines, min_percent, scratch)
    buckets = members.groupBy("node").agg(collect_set("bucket").alias("buckets"))
    with_length = lines.df.select("node", "text", length("text").alias("length"))
    candidates = scratch.store(with_length.join(buckets, "node"), replacing=lines)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _find_similar_pairs(
            pairs, candidates.df, min_percent, batch_bytes, scratch
        )

    groups = _build_pivot_groups(candidates.df, scratch).df
    pivot_pairs = groups.where("circle <> node").selectExpr(
        "circle a", "node b", "pivot_length length_a", "length length_b"
    )
    labels = connected_components(
        verify_pairs(_filter_pairs_by_length(pivot_pairs, min_percent)), scratch
    )
    unresolved = filter_unresolved_groups(
        groups.select("circle", "node"), labels, scratch
    )
    if unresolved.n_rows:
        enriched = scratch.store(unresolved.df.join(candidates.df.drop("text"), "node"))
        edge_batches = (
            verify_pairs(
                _filter_pairs_by_length(pairs, min_percent).join(
                    pivot_pairs, ["a", "b"], "left_anti"
                )
            )
            for pairs in _generate_candidate_pairs(enriched.df, batch_bytes, scratch)
        )
        edges = reduce(DataFrame.union, edge_batches)
        for endpoint in "ab":
            labelled = with_labels(edges.withColumnRenamed(endpoint, "node"), labels)
            edges = labelled.drop("node").withColumnRenamed("label", endpoint)
        labels = merge_components(labels, edges, scratch)
    scratch.release(candidates)
    return labels


def _build_pivot_groups(
    candidates: DataFrame, scratch: ScratchSpace
) -> MaterializedTable:
    """Assign each bucket's lines to a group (``circle``) keyed by its *pivot*, the minimum node."""
    members = candidates.select("node", "length", explode("buckets").alias("bucket"))
    pivot_aggs = F.min("node").alias("circle"), min_by("length", "node").alias(
        "pivot_length"
    )
    pivots = scratch.store(members.groupBy("bucket").agg(*pivot_aggs))
    groups = members.join(pivots.side, "bucket").drop("bucket").distinct()
    return scratch.store(groups, replacing=pivots)


def _generate_candidate_pairs(
    members: DataFrame, batch_bytes: float, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Pair each unmatched member with the candidates from other components in its group.

    A member is unmatched if it is outside its group's largest component. The join is salted to
    split large groups across tasks. Each batch holds the pairs for a subset of unmatched members.
    """
    is_unmatched = expr("label <> circle")
    n_salts = ceil(count("*") / MEMBERS_PER_TASK).alias("parts")
    max_pairs = (count("*") * count_if(is_unmatched)).alias("meetings")
    group_stats = scratch.store(
        members.groupBy("circle").agg(n_salts, max_pairs), most=F.sum("meetings")
    )
    with_stats = members.join(group_stats.side, "circle")

    def build_join_side(df: DataFrame, endpoint: str, salt: Column) -> DataFrame:
        names = [
            "circle",
            "part",
            endpoint,
            f"label_{endpoint}",
            f"buckets_{endpoint}",
            f"length_{endpoint}",
        ]
        return df.select("circle", salt, "node", "label", "buckets", "length").toDF(
            *names
        )

    unmatched = build_join_side(
        with_stats.where(is_unmatched), "a", expr("explode(sequence(0, parts - 1))")
    )
    all_members = build_join_side(with_stats, "b", pmod("node", "parts"))
    shares_bucket = arrays_overlap("buckets_a", "buckets_b")
    is_canonical = expr("label_b = circle OR label_a < label_b")
    for in_batch in _build_batch_filters(
        group_stats.measures["most"] * _PAIR_BYTES, batch_bytes
    ):
        yield unmatched.where(in_batch).join(all_members, ["circle", "part"]).where(
            is_canonical & shares_bucket
        )


def _filter_pairs_by_length(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return distinct pairs that pass the length filter, as ``a < b`` and the longer ``length``."""
    shorter = least("length_a", "length_b")
    longer = greatest("length_a", "length_b")
    return (
        pairs.where(shorter.cast("long") * 100 >= longer.cast("long") * min_percent)
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.max(longer).alias("length"))
    )


def _find_similar_pairs(
    pairs: DataFrame,
    lines: DataFrame,
    min_percent: int,
    batch_bytes: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``a`` and ``b`` of the pairs from ``_filter_pairs_by_length`` with similar texts."""
    candidates = scratch.store(pairs, n_chars=F.sum("length"))
    nodes = scratch.store(
        candidates.df.select(explode(array("a", "b")).alias("node")).distinct()
    )
    candidate_lines = lines.select("node", "text").join(nodes.side, "node", "left_semi")
    bytes_per_char = F.sum(octet_length("text")) / F.sum(length("text"))
    texts = scratch.store(candidate_lines, replacing=nodes, char_bytes=bytes_per_char)
    text_bytes = (
        candidates.n_rows
        and candidates.measures["n_chars"] * texts.measures["char_bytes"]
    )

    texts_a = texts.df.toDF("a", "x")
    texts_b = texts.df.toDF("b", "y")
    results = []
    for in_batch in _build_batch_filters(
        text_bytes + candidates.n_rows * _PAIR_BYTES, batch_bytes
    ):
        with_texts = (
            candidates.df.where(in_batch)
            .join(texts_a.where(in_batch), "a")
            .join(texts_b, "b")
        )
        results.append(
            scratch.store(
                keep_similar(with_texts.select("a", "b", "x", "y"), min_percent)
            ).df
        )
    scratch.release(candidates, texts)
    return reduce(DataFrame.union, results)


def _build_batch_filters(n_bytes: float, batch_bytes: float) -> list[Column]:
    """Return one predicate per batch, partitioning the pairs by the hash in column ``a``."""
    n_batches = max(1, math.ceil(n_bytes / batch_bytes))
    return [pmod("a", lit(n_batches)) == batch_no for batch_no in range(n_batches)]


def _find_lines_to_remove(occurrences: DataFrame, scratch: ScratchSpace) -> DataFrame:
    location = struct(*ROW_KEY, "line_no")
    first_occurrences = scratch.store(
        occurrences.groupBy("label").agg(F.min(location).alias("keeper"))
    )
    removal = struct(
        "line_no",
        doc_id_from_key(col("keeper.id")).alias("kept_doc_id"),
        col("keeper.line_no").alias("kept_line_no"),
    )
    return (
        occurrences.join(first_occurrences.side, "label")
        .where(location != col("keeper"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set(removal)).alias("removed_lines"))
    )
