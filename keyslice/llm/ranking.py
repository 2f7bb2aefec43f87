"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's *strength* is a weighted sum of its features: text metrics, and hashed word and
character n-gram frequencies. The log-odds that one document is preferred over another equal the
difference between their strengths.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from keyslice.llm.grams import (
    GRAM_DTYPE,
    N_GRAM_FEATURES,
    gram_features,
    randomize_letters,
    weighted_gram_sum,
)
from keyslice.llm.labelled import labelled_sample
from keyslice.llm.measures import add_text_metrics
from keyslice.llm.vectors import as_matrix, from_binary_records

# Strengths are clipped and rounded so that exact quantiles can be computed from a small histogram.
_MAX_STRENGTH = 30.0
_STRENGTH_DECIMALS = 3
_NEWTON_STEPS = 30
_GRADIENT_STEPS = 25
_GRADIENT_TOLERANCE = 1e-6

# Maps each denominator metric to the metrics that are normalized by it.
_RATIO_FEATURES = {
    "word_chars": (
        "n_symbols",
        "n_capitals",
        "n_digits",
        "n_stops",
        "n_exclamations",
        "n_words",
    ),
    "n_words": ("n_distinct_words", "n_repeat_words", "n_dup_lines"),
}
_KNOTS = (0, 0.03, 0.1, 0.3, 0.6, 1)


@dataclass(frozen=True)
class Ranker:
    """Feature weights, and an offset that puts the boundary between winners and losers at 0."""

    weights: dict[str, float]
    gram_weights: np.ndarray
    offset: float


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    *,
    rows_per_class: int = 5_000,
    rivals: int = 4,
) -> DataFrame:
    """Build pairs of ``winner`` (label 1) and ``loser`` (label 0) ids for ``fit_ranker``.

    ``labelled_sample`` draws at most ``rows_per_class`` documents per label. Each winner is paired
    with ``rivals`` losers, assigned round-robin.
    """
    label_window = Window.partitionBy("label")
    indexed_df = labelled_sample(docs, labels, column, rows_per_class).select(
        "doc_id",
        "label",
        (row_number().over(label_window.orderBy(xxhash64("doc_id"))) - 1).alias("seat"),
        F.sum(1 - col("label")).over(Window.partitionBy()).alias("n_losers"),
    )
    pair_indices = sequence(col("seat") * rivals, (col("seat") + 1) * rivals - 1)
    winners_df = indexed_df.where("label = 1 AND n_losers > 0").select(
        col("doc_id").alias("winner"),
        explode(transform(pair_indices, lambda i: i % col("n_losers"))).alias("seat"),
    )
    losers_df = indexed_df.where("label = 0").select(
        col("doc_id").alias("loser"), "seat"
    )
    return winners_df.join(broadcast(losers_df), "seat").select("winner", "loser")


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    *,
    max_pairs: int = 20_000,
    max_scrambled: int = 1_000,
    ridge: float = 1e-4,
) -> Ranker:
    """Fit a ranker by minimizing logistic loss on the feature differences of preference pairs.

    Args:
        pairs: The ``doc_id`` of each ``winner`` and ``loser``. Pairs are deduplicated, and those
            with an unknown id are ignored. If there are none, every document gets strength 0. If
            an id has multiple texts, the lexicographically smallest is used.
        max_pairs: Maximum number of pairs to sample. Only their features are collected.
        max_scrambled: Maximum number of winners to also pair with a synthetic negative: a copy with
            scrambled letters, which only the n-gram features can distinguish from the original.
        ridge: L2 penalty on the weights of the standardized features.
    """
    distinct_pairs_df = pairs.select("winner", "loser").dropna().distinct()
    sampled_pairs = (
        distinct_pairs_df.orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
        .collect()
    )
    scrambled_ids = set(
        list(dict.fromkeys(winner for winner, _ in sampled_pairs))[:max_scrambled]
    )
    row_index, features = _sample_features(
        docs, {doc_id for pair in sampled_pairs for doc_id in pair}, scrambled_ids
    )
    valid_pairs = [
        pair
        for pair in sampled_pairs
        if all((doc_id, False) in row_index for doc_id in pair)
    ]
    if not valid_pairs:
        return Ranker(
            dict.fromkeys(_feature_columns(), 0.0), np.zeros(N_GRAM_FEATURES), 0.0
        )
    index_pairs = [
        (row_index[winner, False], row_index[loser, False])
        for winner, loser in valid_pairs
    ]
    index_pairs += [
        (row_index[winner, False], i)
        for (winner, is_copy), i in row_index.items()
        if is_copy
    ]
    winners, losers = np.array(index_pairs).T

    # Clip the scale so that a metric with near-zero variance in the sample cannot get a huge weight.
    metrics = features[:, N_GRAM_FEATURES:]
    scales = np.sqrt(np.mean((metrics[winners] - metrics[losers]) ** 2, axis=0)).clip(
        0.01
    )
    metrics /= scales
    weights = fit_bradley_terry(features, winners, losers, ridge)
    strengths = (features @ weights).astype(float)
    threshold = _find_decision_threshold(
        strengths[winners[: len(valid_pairs)]], strengths[losers[: len(valid_pairs)]]
    )
    metric_weights = dict(
        zip(_feature_columns(), (weights[N_GRAM_FEATURES:] / scales).tolist())
    )
    return Ranker(metric_weights, weights[:N_GRAM_FEATURES], -threshold)


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize the mean of log(1 + exp(loser strength - winner strength)) plus the ridge penalty.

    ``winners`` and ``losers`` are row indices into ``features``. Each Newton step is solved by
    conjugate gradients, so neither the pairwise differences nor the Hessian are materialized.
    """

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def mean_feature_diff(pair_weights: np.ndarray) -> np.ndarray:
        winner_sums, loser_sums = (
            np.bincount(indices, pair_weights, len(features))
            for indices in (winners, losers)
        )
        return (
            (winner_sums - loser_sums).astype(features.dtype)
            @ features
            / len(pair_weights)
        )

    weights = np.zeros_like(features[0])
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        direction = residual = mean_feature_diff(error_probs) - ridge * weights
        if (gradient_norm := np.linalg.norm(residual)) < _GRADIENT_TOLERANCE:
            break
        for _ in range(_GRADIENT_STEPS):
            hessian_product = (
                mean_feature_diff(
                    error_probs * (1 - error_probs) * compute_margins(direction)
                )
                + ridge * direction
            )
            residual_norm_sq = residual @ residual
            step_size = residual_norm_sq / (direction @ hessian_product)
            weights, residual = (
                weights + step_size * direction,
                residual - step_size * hessian_product,
            )
            if np.linalg.norm(residual) < gradient_norm / 10:
                break
            direction = residual + residual @ residual / residual_norm_sq * direction
    return weights


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add or replace the ``add_text_metrics`` columns and each document's ``strength``.

    The strength depends only on the document's full text and is finite, even for null or empty text.
    """
    terms = (
        feature * ranker.weights[name] for name, feature in _feature_columns().items()
    )
    metrics_df = add_text_metrics(docs)
    metrics_df = metrics_df.withColumn(
        "strength", weighted_gram_sum(col("text"), ranker.gram_weights)
    )
    strength = least(sum(terms, col("strength") + ranker.offset), lit(_MAX_STRENGTH))
    rounded_strength = F.round(
        greatest(strength, lit(-_MAX_STRENGTH)), _STRENGTH_DECIMALS
    )
    return metrics_df.withColumn("strength", rounded_strength)


def negative_label_fraction(labels: DataFrame, column: str = "quality") -> float:
    """Return the fraction of 0/1 labels that are 0, for use as a cutoff quantile (0 if none)."""
    label = col(column).cast("int")
    return labels.where(label.isin(0, 1)).agg(avg(1 - label)).first()[0] or 0.0


def apply_quantile_threshold(
    ranked_df: DataFrame, quantile: float | None = None, *, score_at_cut: float = 0.5
) -> DataFrame:
    """Flag documents as kept or rejected using an exact quantile of ``strength`` as the threshold.

    Adds or replaces ``score`` and ``kept``. The score increases with strength from 0 to 1, and a
    document is kept if its score is at least ``score_at_cut``. Ties at the threshold are all kept,
    so duplicate rows get the same result. Empty input returns an empty result. ``ranked_df`` is
    scanned twice.

    Args:
        quantile: Fraction of rows to reject. Defaults to the fraction with negative strength, that
            is, below the model's decision boundary.
    """
    histogram = np.array(
        sorted(ranked_df.groupBy("strength").count().collect())
    ).reshape(-1, 2)
    strengths, counts = histogram.T
    reject_fractions = strengths < 0 if quantile is None else quantile
    n_rejected = round(float(np.sum(counts * reject_fractions)))
    cutoff_index = np.searchsorted(np.cumsum(counts), n_rejected, "right")
    padded_strengths = [
        strengths.min(initial=0) - 1,
        *strengths,
        strengths.max(initial=0) + 1,
    ]
    threshold = (
        float(padded_strengths[cutoff_index] + padded_strengths[cutoff_index + 1]) / 2
    )
    log_odds = col("strength") - threshold + math.log(score_at_cut / (1 - score_at_cut))
    return ranked_df.withColumns(
        {"score": 1 / (1 + exp(-log_odds)), "kept": col("strength") > threshold}
    )


def _feature_columns() -> dict[str, Column]:
    """Return length features and a piecewise-linear encoding of each ratio between adjacent knots.

    This lets a ratio have a nonlinear effect, and keeps an outlier from dominating other features.
    """
    features = {"log_words": log1p("n_words"), "brevity": 1 / sqrt(col("n_words") + 1)}
    for denominator, numerators in _RATIO_FEATURES.items():
        for numerator, (low, high) in itertools.product(
            numerators, itertools.pairwise(_KNOTS)
        ):
            scaled_ratio = (
                f"({numerator} / ({denominator} + 1) - {low}D) / {high - low}D"
            )
            features[f"{numerator} / {denominator} from {low}"] = expr(
                f"least(greatest({scaled_ratio}, 0D), 1D)"
            )
    return features


def _sample_features(
    docs: DataFrame, ids: set[int], scrambled_ids: set[int]
) -> tuple[dict[tuple[int, bool], int], np.ndarray]:
    """Return a row index by ``(doc_id, is_copy)`` and the feature matrix: n-grams, then metrics."""
    keys = [(doc_id, False) for doc_id in ids] + [
        (doc_id, True) for doc_id in scrambled_ids
    ]
    keys_df = docs.sparkSession.createDataFrame(keys, "doc_id long, is_copy boolean")
    texts_df = docs.select("doc_id", "text").join(broadcast(keys_df), "doc_id")
    texts_df = texts_df.groupBy("doc_id", "is_copy").agg(F.min("text").alias("text"))
    text = when(col("is_copy"), randomize_letters(col("text"))).otherwise(col("text"))
    features_df = add_text_metrics(texts_df.withColumn("text", text)).select(
        "doc_id",
        "is_copy",
        gram_features(col("text")),
        array(*_feature_columns().values()),
    )
    sorted_table = features_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("is_copy", "ascending")]
    )
    doc_ids, copy_flags, ngrams, metrics = sorted_table.columns
    metrics = as_matrix(metrics.combine_chunks(), len(_feature_columns()))
    feature_blocks = from_binary_records(ngrams, GRAM_DTYPE, N_GRAM_FEATURES), metrics
    matched_keys = zip(doc_ids.to_pylist(), copy_flags.to_pylist())
    return dict(zip(matched_keys, itertools.count())), np.hstack(
        feature_blocks, dtype=np.float32
    )


def _find_decision_threshold(winners: np.ndarray, losers: np.ndarray) -> float:
    """Bisect for the strength at which expected false negatives equal expected false positives."""
    low = min(winners.min(), losers.min())
    high = max(winners.max(), losers.max())
    while high - low > 10**-_STRENGTH_DECIMALS:
        mid = (low + high) / 2
        if np.tanh((np.concatenate([winners, losers]) - mid) / 2).sum() > 0:
            low = mid
        else:
            high = mid
    return float(low + high) / 2
