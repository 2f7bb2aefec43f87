"""Size-limited, stratified samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from keyslice.llm.rows import wrap_rows


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_per_class`` documents per label.

    ``labels`` must have ``doc_id`` and a binary (0 or 1) ``label_col``. Other label values, null
    ids and ids with conflicting labels are ignored. If an id has several texts, the minimum is
    used. Sampling depends only on the ids, so it is deterministic across runs.
    """
    label = col(label_col).cast("int")
    consistent_labels = (
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
    )
    negatives, positives = (
        consistent_labels.where(col("label") == value)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    sampled_df = wrap_rows(docs).join(broadcast(negatives.union(positives)), "doc_id")
    return sampled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
