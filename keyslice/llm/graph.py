"""Join-based connected components of similar items, avoiding an all-pairs comparison.

The near-duplicate operators assign items to *candidate groups* (the ``circle`` column), which cover
every potentially similar pair. They first check a few edges per item. Items connected by those
edges need no further comparison, so only the *unmatched* members, those still outside their group's
largest component, are compared with the rest of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from keyslice.llm.scratch import ScratchSpace, MaterializedTable

_ROUNDS_PER_ORDER = 2


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> MaterializedTable:
    """Return each ``node`` in the edges (``a``, ``b``) with the ``label`` of its component.

    The label is one of the component's nodes. In each round, every node is labelled with the
    minimum of itself and its neighbours, and nodes with the same label are contracted. The node
    ordering is rehashed every other round, so long chains shrink by a constant factor, as stars do.
    """
    label_maps: list[MaterializedTable] = []
    remaining = scratch.store(_deduplicate_edges(edges))
    while remaining.n_rows or not label_maps:
        label_map = scratch.store(_min_neighbour_labels(remaining.df, len(label_maps)))
        label_maps.append(label_map)
        contracted = _relabel(_relabel(remaining.df, "a", label_map), "b", label_map)
        remaining = scratch.store(_deduplicate_edges(contracted))
    labels = label_maps.pop()
    while label_maps:
        labels = scratch.store(_relabel(label_maps.pop().df, "label", labels))
    return labels


def merge_components(
    labels: MaterializedTable, edges: DataFrame, scratch: ScratchSpace
) -> MaterializedTable:
    """Update the result of ``connected_components`` with edges between its labels or new nodes."""
    new_edges = scratch.store(edges)
    if not new_edges.n_rows:
        return labels
    merged = connected_components(new_edges.df, scratch)
    return scratch.store(
        _relabel(labels.df, "label", merged).unionByName(merged.df).distinct()
    )


def with_labels(df: DataFrame, labels: MaterializedTable) -> DataFrame:
    """Add the component ``label`` of each row's ``node``. An isolated node is its own label."""
    return _relabel(df.withColumn("label", col("node")), "label", labels)


def filter_unresolved_groups(
    members: DataFrame, labels: MaterializedTable, scratch: ScratchSpace
) -> MaterializedTable:
    """Keep the candidate groups that span multiple components, and add each member's ``label``.

    ``members`` has a ``circle`` (the group id), a ``node`` and any node attributes. Each group id
    is replaced with the label of the group's largest component. Unmatched members are then those
    whose ``label`` differs from ``circle``, and groups with the same largest component are merged.
    """
    labelled = with_labels(members, labels)
    largest_label = F.max(struct("count", "label"))["label"]
    largest_components = scratch.store(
        labelled.groupBy("circle", "label")
        .count()
        .groupBy("circle")
        .agg(largest_label.alias("host"), count("*").alias("n_groups"))
        .where("n_groups > 1")
        .drop("n_groups")
    )
    rekeyed = (
        labelled.join(largest_components.side, "circle")
        .drop("circle")
        .withColumnRenamed("host", "circle")
    )
    return scratch.store(rekeyed.distinct())


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where("a <> b").select(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, round_no: int) -> DataFrame:
    seed = round_no // _ROUNDS_PER_ORDER
    rank_a, rank_b = (
        xxhash64(endpoint, lit(seed)) if seed else col(endpoint) for endpoint in "ab"
    )
    candidate_labels = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("label"),
        least(rank_a, rank_b).alias("place"),
    )
    return candidate_labels.groupBy("node").agg(min_by("label", "place").alias("label"))


def _relabel(df: DataFrame, column: str, labels: MaterializedTable) -> DataFrame:
    label_map = labels.side.select(
        col("node").alias(column), col("label").alias("new_name")
    )
    relabelled = df.join(label_map, column, "left").withColumn(
        column, coalesce("new_name", column)
    )
    return relabelled.select(*df.columns)
