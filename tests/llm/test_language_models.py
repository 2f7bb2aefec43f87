"""Tests for the context-mixing model and the unigram baseline. All test data is synthetic."""

import math
import random

import numpy as np
import pytest

from keyslice.llm import context_mixing, unigram
from keyslice.llm.bit_model import ContextConfig
from keyslice.llm.context_mixing import STEP_BYTES, fit_context_mixer, score_texts
from keyslice.llm.unigram import score_unigrams
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, rows

TRAINING_DOCS = [(n, make_random_text(n, 200)) for n in range(100, 250)]
CONTEXTS = ContextConfig(table_bits=20)
RANDOM_TEXT = "".join(random.Random(0).choices("abdefghiklmnop ", k=4000))


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixer(documents(spark, TRAINING_DOCS), CONTEXTS)


def compute_bits_sequentially(model, text, learning_rate):
    padded = (
        b"\n" * 4
        + " ".join(brute_force.words(brute_force.lower(text))).encode()
        + b"\n"
    )
    events = [
        int.from_bytes(padded[pos : pos + 5], "little")
        for pos in range(len(padded) - 4)
    ]
    weights = np.array([1.0, 0, 0, 0, 0])
    gradient = np.zeros(5)
    bits = 0.0
    for n, inputs in enumerate(
        model.evidence(np.array(events, np.uint64)).reshape(-1, 5), 1
    ):
        likelihood = 1 / (1 + math.exp(-weights @ inputs))
        bits -= math.log2(likelihood)
        gradient += (1 - likelihood) * inputs
        if n % (8 * STEP_BYTES) == 0:
            weights[1:] += learning_rate * np.clip(gradient[1:], -100, 100)
            gradient[:] = 0
    return bits


@pytest.mark.parametrize("context", [b"bade", b"go h", b"\n\n\n\n", b"QQQQ"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    log_odds = model.evidence(np.array(events, np.uint64))[..., 0]
    assert (1 / (1 + np.exp(-log_odds))).prod(1).sum() == pytest.approx(1, abs=1e-4)


def test_scores_match_sequential_reference(spark, model):
    records = [
        *EDGE_CASE_DOCS[:-1],
        (20, RANDOM_TEXT),
        *((n, "x" * n) for n in (62, 63, 64)),
    ]
    for row in score_texts(
        documents(spark, records), model, learning_rate=0.001
    ).collect():
        assert row.bits == pytest.approx(
            compute_bits_sequentially(model, row.text, 0.001), rel=1e-3
        )
        assert row.score == pytest.approx(-row.bits * math.log10(2))


def test_bits_per_byte_is_near_entropy_for_unseen_prose_and_higher_for_noise(
    spark, model
):
    text = make_random_text(1, 3000)
    # Each word has 1 to 4 syllables, drawn from a set of 18.
    entropy = 3000 * (2 + 2.5 * math.log2(18)) / len(text.encode())
    scored = score_texts(documents(spark, [(1, text), (2, RANDOM_TEXT)]), model)
    (_, prose_bpb), (_, noise_bpb) = rows(scored, "doc_id", "bits_per_byte")
    assert 0.97 * entropy < prose_bpb < 1.12 * entropy and noise_bpb > 1.7 * prose_bpb


def test_mixer_adapts_online_to_out_of_distribution_text(spark, model):
    docs = documents(spark, [(1, RANDOM_TEXT)])
    frozen_bits = score_texts(docs, model, learning_rate=0).first().bits
    assert score_texts(docs, model).first().bits < 0.9 * frozen_bits


def test_merged_mixers_approximate_single_mixer(spark, model, monkeypatch):
    monkeypatch.setattr(context_mixing, "EVENTS_PER_MIXER", 3000)
    merged_model = fit_context_mixer(documents(spark, TRAINING_DOCS, 7), CONTEXTS)
    docs = documents(spark, [(1, make_random_text(1, 2000))])
    bits = [score_texts(docs, mixer).first().bits for mixer in (model, merged_model)]
    assert bits[1] == pytest.approx(bits[0], rel=0.03)


def test_fits_and_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "score", "bits")
    scored = score_texts(
        docs, fit_context_mixer(docs, ContextConfig((0, 2, 7), table_bits=18))
    )
    assert_passes_columns_through(scored, "score", "bits")
    assert scored.where("score < 0 AND bits_per_byte < 40").count() == len(
        EDGE_CASE_DOCS
    )


def test_untrained_model_scores_eight_bits_per_byte_and_handles_empty_input(spark):
    untrained = fit_context_mixer(documents(spark, []), CONTEXTS)
    assert score_texts(
        documents(spark, [(1, "a  b")]), untrained
    ).first().bits == pytest.approx(32)
    assert score_texts(documents(spark, []), untrained).collect() == []


@pytest.mark.parametrize("orders", [(3,), (2, 1), (1, 1), (1, 8)])
def test_rejects_invalid_context_orders(orders):
    with pytest.raises(ValueError):
        ContextConfig(orders)


@pytest.mark.parametrize(
    ("n_frequent", "n_training"), [(10**6, 7), (40, 7), (0, 7), (40, 0)]
)
def test_unigram_scores_match_brute_force_for_any_broadcast_size(
    spark, monkeypatch, n_frequent, n_training
):
    monkeypatch.setattr(unigram, "MAX_FREQUENT_WORDS", n_frequent)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "n_known", "logs")
    scored = score_unigrams(docs, documents(spark, EDGE_CASE_DOCS[:n_training]))
    assert_passes_columns_through(scored, "n_known")
    ids, texts = zip(*EDGE_CASE_DOCS)
    scores = brute_force.unigram_scores(texts, texts[:n_training])
    expected = in_order((doc_id, *values) for doc_id, values in zip(ids, scores))
    actual = rows(scored, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert actual == [
        (*counts, pytest.approx(score, rel=1e-9, abs=1e-6))
        for *counts, score in expected
    ]


def test_score_unigrams_returns_no_rows_for_empty_input(spark):
    assert score_unigrams(documents(spark, []), documents(spark, [])).collect() == []
