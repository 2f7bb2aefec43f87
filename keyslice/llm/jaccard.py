"""An exact, size-aware Jaccard join of word shingle sets, based on Deng, Tao and Li (2018).

With shingles ordered from rarest to most frequent, two similar sets must overlap within a short
*prefix* of each (prefix filtering). Small sets enumerate the two-shingle subsets of their prefix
and are grouped by subset. Large sets have too many subsets, so they are added to the inverted lists
of their prefix shingles instead. The size boundary is chosen to minimize the estimated total cost.

Candidates are verified by scanning their inverted lists in tiles of bounded size. Only edges that
connect separate components are emitted, so a large cluster of near duplicates never expands into
all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from keyslice.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
)
from keyslice.llm.graph import (
    connected_components,
    merge_components,
    filter_unresolved_groups,
    with_labels,
)
from keyslice.llm.rows import (
    ROW_KEY,
    Columns,
    doc_id_from_key,
    map_groups,
    unwrap_rows,
    wrap_rows,
)
from keyslice.llm.scratch import ScratchSpace, MaterializedTable
from keyslice.llm.shingles import candidate_shingle_sets

# Upper limit when choosing the size boundary, which caps the number of subsets per set.
MAX_SMALL_SET_SIZE = 64
# Target sets or shingles per block when splitting a candidate group. A tile is one or two blocks.
BLOCK_SETS = 250
BLOCK_SHINGLES = 500_000
# The first pass needs only a few edges per set, and smaller blocks find them more evenly.
FIRST_BLOCK_SETS = 50

_SHINGLES_PER_BATCH = 2**18


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer
    than ``shingle_words`` words is a single shingle. No match is missed, whatever the cluster size.

    Adds or replaces these columns:

    - ``n_shingles``: the size of the shingle set.
    - ``component_id``: the smallest ``doc_id`` in the row's connected component, including its own.
    - ``component_size``, the component's row count, and ``is_first``, whether this row ranks first.

    A null text or a text with no words matches nothing. Rows with a null id are matched normally
    and rank last. Rows with the same id and text get the same result. Empty input gives empty
    output.

    Args:
        boundary: Maximum size of a small set; by default chosen by estimated cost. Affects only
            performance.
    """
    rows = wrap_rows(docs)
    joined = rows.join(
        _compute_components(rows, shingle_words, min_percent, boundary), ROW_KEY
    )
    return unwrap_rows(
        joined, "n_shingles", "component_id", "component_size", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one unchanged copy of the first row of each component from ``jaccard_components``."""
    rows = wrap_rows(docs)
    first_rows = _compute_components(rows, shingle_words, min_percent, None).where(
        "is_first"
    )
    return unwrap_rows(
        rows.select(*ROW_KEY, "row")
        .dropDuplicates(ROW_KEY)
        .join(first_rows, ROW_KEY, "left_semi")
    )


def _compute_components(
    rows: DataFrame, shingle_words: int, percent: int, boundary: int | None
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the percentage must be 1 to 100"
        )
    with ScratchSpace(rows.sparkSession, "jaccard") as scratch:
        shingled = scratch.store(
            candidate_shingle_sets(rows, shingle_words, percent, scratch)
        ).df
        candidates = shingled.where("node IS NOT NULL").select(
            "node", "size", "shingles"
        )
        sets = scratch.store(candidates.dropDuplicates(["node"])).df
        labels = _link(
            _build_candidate_groups(sets, percent, boundary, scratch),
            sets,
            percent,
            scratch,
        )

        members = with_labels(
            shingled.groupBy(*ROW_KEY, "size", "node").count(), labels
        )
        labelled = members.where("node IS NOT NULL")
        singletons = members.where("node IS NULL")
        key = struct(*ROW_KEY)
        component_stats = scratch.store(
            labelled.groupBy("label").agg(
                F.min(key).alias("first"), F.sum("count").alias("n_rows")
            )
        )
        with_stats = labelled.join(component_stats.side, "label").unionByName(
            singletons.withColumns({"first": key, "n_rows": col("count")})
        )
        return scratch.keep(
            with_stats.select(
                *ROW_KEY,
                col("size").alias("n_shingles"),
                doc_id_from_key(col("first.id")).alias("component_id"),
                col("n_rows").alias("component_size"),
                (key == col("first")).alias("is_first"),
            )
        ).df


def _build_candidate_groups(
    sets: DataFrame, percent: int, boundary: int | None, scratch: ScratchSpace
) -> DataFrame:
    """Return ``circle`` (group id), ``node`` and ``size``. Any two similar sets share a group."""
    prefixes = scratch.store(_prefixes(sets, percent, scratch)).df
    boundary = _choose_size_boundary(prefixes) if boundary is None else boundary
    is_large = col("size") > boundary

    def hash_shingle_pairs(shingle: Column, index: Column) -> Column:
        following = F.slice("prefix", index + 2, size("prefix"))
        return transform(following, lambda other: xxhash64(shingle, other))

    subsets = explode(flatten(transform("prefix", hash_shingle_pairs))).alias("list")
    postings = explode(F.slice("prefix", 1, col("n_probes"))).alias("list")
    # A small set is also indexed if it could match a large one, or if one shared shingle suffices.
    needs_index = is_large | (col("size") * percent <= 100)
    is_indexed = needs_index | (col("size") * 100 >= (boundary + 1) * percent)
    entries = (
        prefixes.where(~is_large)
        .select("node", "size", subsets, lit(True).alias("seeks"))
        .union(prefixes.where(is_indexed).select("node", "size", postings, needs_index))
    )
    pivots = scratch.store(
        entries.groupBy("list")
        .agg(
            F.min("node").alias("circle"),
            ((count("*") > 1) & F.max("seeks")).alias("is_met"),
        )
        .where("is_met")
    )
    members = (
        entries.join(pivots.side, "list").select("circle", "node", "size").distinct()
    )
    return scratch.store(members).df


def _prefixes(sets: DataFrame, percent: int, scratch: ScratchSpace) -> DataFrame:
    """Return each set's ``prefix``, excluding shingles that occur in only one set.

    A similar set has two of these shingles in its own prefix, and one of the first ``n_probes``.
    ``scan_cost`` is the total length of the set's inverted lists.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = scratch.store(postings.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = postings.join(frequencies.side, "shingle").withColumns(
        {
            "rest": row_number().over(frequency_window),
            "scan_cost": F.sum("count").over(full_window),
        }
    )
    min_overlap = ceil(col("size") * percent / 100)
    rarest_first = sort_array(collect_list(struct("rest", "shingle")), asc=False)
    return (
        ranked.where(col("rest") >= min_overlap - 1)
        .groupBy("node", "size", "scan_cost")
        .agg(
            rarest_first["shingle"].alias("prefix"),
            count_if(col("rest") >= min_overlap).cast("int").alias("n_probes"),
        )
        .where("n_probes > 0")
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the size boundary that maximizes the savings of subset enumeration over list scans."""
    subset_cost = size("prefix") * (size("prefix") - 1)
    by_size = prefixes.where(col("size") <= MAX_SMALL_SET_SIZE).groupBy("size")
    savings_by_size = by_size.agg(F.sum(col("scan_cost") - subset_cost))
    sizes, savings = zip((0, 0), *sorted(savings_by_size.collect()))
    return sizes[int(np.argmax(np.cumsum(savings)))]


def _link(
    members: DataFrame, sets: DataFrame, percent: int, scratch: ScratchSpace
) -> MaterializedTable:
    """Compare the sets within each candidate group and return component labels for the matches."""

    def find_edges(seats: DataFrame) -> DataFrame:
        tiles = seats.select("group", "node", "label").join(sets, "node")
        with_load = tiles.withColumnRenamed("size", "load")
        return map_groups(
            with_load,
            partial(_find_tile_edges, percent),
            "a long, b long",
            _SHINGLES_PER_BATCH,
        )

    n_blocks = _n_blocks(lit(True), min(FIRST_BLOCK_SETS, BLOCK_SETS)).alias("blocks")
    large_groups = scratch.store(
        members.groupBy("circle").agg(n_blocks).where("blocks > 1")
    )
    # Hash-partition each large group twice with different seeds, to connect matches across blocks.
    seeds = sequence(lit(0), col("blocks").isNotNull().cast("int"))
    replicated = members.join(large_groups.side, "circle", "left").withColumn(
        "deal", explode(seeds)
    )
    tile_id = xxhash64(
        "circle", "deal", pmod(xxhash64("circle", "node", "deal"), "blocks")
    )
    assignments = replicated.withColumns({"group": tile_id, "label": col("node")})
    labels = connected_components(find_edges(assignments), scratch)
    if not large_groups.n_rows:
        return labels
    unresolved = filter_unresolved_groups(
        members.join(large_groups.side, "circle", "left_semi"), labels, scratch
    )
    return merge_components(
        labels, find_edges(_build_comparison_tiles(unresolved.df, scratch)), scratch
    )


def _n_blocks(counts: Column, sets_per_block: int) -> Column:
    n_shingles = F.sum(when(counts, col("size")))
    return ceil(
        greatest(count_if(counts) / sets_per_block, n_shingles / BLOCK_SHINGLES)
    )


def _build_comparison_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each block of unmatched sets with every block in its group, numbering them first."""
    is_unmatched = col("label") != col("circle")
    block_counts = members.groupBy("circle").agg(
        _n_blocks(is_unmatched, BLOCK_SETS).alias("strays"),
        _n_blocks(~is_unmatched, BLOCK_SETS).alias("hosts"),
    )
    with_counts = members.join(scratch.store(block_counts).side, "circle")
    block_id = when(is_unmatched, pmod("node", "strays")).otherwise(
        expr("strays + pmod(node, hosts)")
    )
    n_paired_blocks = col("strays") + when(is_unmatched, col("hosts")).otherwise(0)
    replicated = with_counts.withColumn(
        "partner", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    tile_id = xxhash64(
        "circle", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return replicated.withColumn("group", tile_id)


def _find_tile_edges(percent: int, seats: pa.RecordBatch) -> Columns:
    labels = seats["label"].to_numpy()
    sizes = seats["load"].to_numpy()
    shingles = seats["shingles"].flatten().to_numpy()
    offsets = sizes_to_offsets(sizes)
    edges = []
    for lo, hi in itertools.pairwise(
        [*find_run_starts(seats["group"].to_numpy()), len(seats)]
    ):
        tile = labels[lo:hi], sizes[lo:hi], shingles[offsets[lo] : offsets[hi]]
        for first, *others in map(sorted, _find_tile_components(percent, *tile)):
            edges += [(first, other) for other in others]
    return {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def _find_tile_components(
    percent: int, labels: np.ndarray, sizes: np.ndarray, shingles: np.ndarray
) -> Iterator[set[int]]:
    """Yield the labels of each component in a tile. Sets sharing a label are already connected.

    Each visited set scans the inverted lists of the unvisited sets to count its exact overlap with
    all of them. The lists are pruned as sets are visited.
    """
    order = np.argsort(shingles, kind="stable")
    offsets = sizes_to_offsets(sizes)
    index_keys = shingles[order]
    set_ids = sizes_to_segment_ids(sizes)[order]
    unvisited = np.ones(len(labels), bool)
    while unvisited.any():
        unique_labels, counts = np.unique(labels[unvisited], return_counts=True)
        component = set()
        stack = []
        matches = [unique_labels[counts.argmax()]]
        while True:
            for label in set(matches):
                component.add(int(label))
                stack.extend(np.flatnonzero(labels == label))
                unvisited[labels == label] = False
            if not stack or not unvisited.any():
                break
            if len(index_keys) > 2 * sizes[unvisited].sum():
                index_keys = index_keys[unvisited[set_ids]]
                set_ids = set_ids[unvisited[set_ids]]
            probe_id = stack.pop()
            probe_set = shingles[offsets[probe_id] : offsets[probe_id + 1]]
            starts = np.searchsorted(index_keys, probe_set)
            hits = set_ids[
                ranges(starts, np.searchsorted(index_keys, probe_set, "right") - starts)
            ]
            overlaps = np.bincount(hits, minlength=len(labels))
            matches = labels[
                unvisited
                & (100 * overlaps >= percent * (sizes + len(probe_set) - overlaps))
            ]
        yield component
