"""Tests for Bradley-Terry ranking and quantile thresholding. All texts are synthetic."""

import math
import random
import re
import string

import numpy as np
import pytest

from keyslice.llm.ranking import (
    apply_quantile_threshold,
    fit_bradley_terry,
    fit_ranker,
    build_preference_pairs,
    rank_documents,
    negative_label_fraction,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import rows, table


def make_noisy_text(seed, noise_tenths):
    words = make_random_words(seed, 40 + seed % 7 * 30)
    return " ".join(
        word + "###" * (n % 10 < noise_tenths) for n, word in enumerate(words)
    )


def make_pairs_df(spark, pairs):
    return table(spark, "winner long, loser long", pairs)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark, [(n, make_noisy_text(n, 0 if n % 6 else 9)) for n in range(240)]
    )
    return docs, table(
        spark, "doc_id long, quality int", [(n, int(n % 6 > 0)) for n in range(120)]
    )


@pytest.fixture(scope="module")
def ranker(labelled):
    return fit_ranker(labelled[0], build_preference_pairs(*labelled))


def test_ranker_trained_on_adjacent_noise_levels_orders_unseen_documents(spark):
    docs = documents(spark, [(n, make_noisy_text(n, 3 * (n % 4))) for n in range(240)])
    adjacent_pairs_df = make_pairs_df(
        spark, [(n, n + 1) for n in range(160) if n % 4 < 3]
    )
    ranked_df = rank_documents(
        docs.where("doc_id >= 160"), fit_ranker(docs, adjacent_pairs_df)
    )
    noise_levels = [doc_id % 4 for _, doc_id in rows(ranked_df, "strength", "doc_id")]
    assert noise_levels == sorted(noise_levels, reverse=True)


def test_strength_difference_equals_log_odds_of_winning(spark):
    docs = documents(spark, [(n, make_noisy_text(0, 5 * (n % 2))) for n in range(80)])
    three_to_one_pairs = [(n, n + 1) if n % 8 else (n + 1, n) for n in range(0, 80, 2)]
    ranker = fit_ranker(
        docs, make_pairs_df(spark, [*three_to_one_pairs, (None, 1), (0, 999)])
    )
    (low_strength,), (high_strength,) = rows(
        rank_documents(docs, ranker).select("strength").distinct()
    )
    assert high_strength - low_strength == pytest.approx(math.log(3), abs=0.01)


def test_bradley_terry_fit_matches_gradient_descent():
    rng = np.random.default_rng(0)
    features, (winners, losers) = rng.normal(size=(40, 6)), rng.integers(0, 40, (2, 90))
    differences = features[winners] - features[losers]
    weights = np.zeros(6)
    for _ in range(2000):
        gradients = differences.T / (1 + np.exp(differences @ weights))
        weights += 0.5 * (gradients.mean(axis=1) - 0.01 * weights)
    assert fit_bradley_terry(features, winners, losers, 0.01) == pytest.approx(
        weights, abs=1e-5
    )


def test_rejects_texts_with_randomized_letters(spark, ranker):
    rng, texts = random.Random(0), [
        make_noisy_text(seed, 0) for seed in range(300, 350)
    ]
    # Add deliberately corrupted copies that preserve length, whitespace and punctuation.
    texts += [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in texts
    ]
    scored_df = apply_quantile_threshold(
        rank_documents(documents(spark, enumerate(texts)), ranker)
    )
    assert rows(scored_df.where("kept"), "doc_id") == list(zip(range(50)))


def test_computes_negative_label_fraction(labelled):
    assert negative_label_fraction(labelled[1]) == pytest.approx(1 / 6)
    assert negative_label_fraction(labelled[1].limit(0)) == 0


def test_builds_bounded_number_of_preference_pairs(labelled):
    pairs = rows(build_preference_pairs(*labelled, rows_per_class=10, rivals=3))
    assert len(set(pairs)) == 30 and all(
        winner % 6 and not loser % 6 for winner, loser in pairs
    )


def test_default_quantile_rejects_only_low_quality_documents(labelled, ranker):
    scored_df = apply_quantile_threshold(
        rank_documents(labelled[0], ranker), score_at_cut=0.3
    )
    for doc_id, kept, score in rows(scored_df, "doc_id", "kept", "score"):
        assert kept == (score >= 0.3) == (doc_id % 6 > 0)


@pytest.mark.parametrize(
    ("quantile", "n_kept"), [(0, 10), (0.2, 8), (0.4, 8), (0.6, 4), (1, 0)]
)
def test_explicit_quantile_is_exact_and_keeps_ties(spark, quantile, n_kept):
    strengths = [
        (value,) for value in (-2.0, -1.0, 3.0, 3.0, 3.0, 3.0, 3.001, 4.0, 5.0, 6.0)
    ]
    scored_df = apply_quantile_threshold(
        table(spark, "strength double", strengths), quantile
    )
    assert rows(scored_df.where("kept"), "strength") == strengths[10 - n_kept :]


def test_scores_every_edge_case_row(spark, ranker):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "strength", "score", "n_words"
    )
    scored_df = apply_quantile_threshold(rank_documents(docs, ranker))
    assert_passes_columns_through(scored_df, "strength", "score")
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOCS)


def test_single_class_ranker_keeps_all_rows_and_handles_empty_input(spark, labelled):
    docs, labels = labelled
    untrained = fit_ranker(
        docs, build_preference_pairs(docs, labels.where("quality = 1"))
    )
    assert (
        apply_quantile_threshold(rank_documents(docs, untrained)).where("kept").count()
        == 240
    )
    assert (
        apply_quantile_threshold(
            rank_documents(documents(spark, []), untrained)
        ).collect()
        == []
    )
