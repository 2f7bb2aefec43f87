"""Tests for the CRF and toxic span detection. All texts and toxic words are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest

from keyslice.llm import toxicity
from keyslice.llm.crf import FEATURE_SLOTS, ChainCrf, TokenSequences
from keyslice.llm.texts import TextBatch
from keyslice.llm.toxicity import AnnotatedText, fit_tagger, label_tokens, tag_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    make_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import rows, table

TOXIC_WORDS = ["wrunkle", "wrunkish", "wrunkoid", "jibbet"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = make_random_words(seed, 60)
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_labels_df(spark, records):
    return table(spark, "doc_id long, toxic int", records)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [
            (n, make_random_text(n, 60) if n % 5 else make_toxic_text(n))
            for n in range(300)
        ],
    )
    return docs, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(label_tokens(*labelled))


def brute_force_marginals(log_odds, transition_weight):
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(log_odds))))
    potentials = np.exp(
        tag_sequences @ log_odds
        + transition_weight * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(1)
    )
    return potentials @ tag_sequences / potentials.sum()


def test_marginals_match_brute_force():
    weights = np.zeros(FEATURE_SLOTS + 1, np.float32)
    weights[:20], weights[-1] = np.random.default_rng(0).normal(7, 2, 20), 1.5
    model = ChainCrf(weights)
    tokens = TokenSequences(np.arange(20)[None], np.array([7, 0, 1, 4, 8]))
    log_odds_per_text = np.split(model.log_odds(tokens), np.cumsum(tokens.counts)[:-1])
    expected = np.concatenate(
        [brute_force_marginals(log_odds, 1.5) for log_odds in log_odds_per_text]
    )
    assert model.marginals(tokens)[0] == pytest.approx(expected)


def test_scores_and_spans_match_brute_force(spark):
    weights = (
        np.random.default_rng(1).normal(1.2, 0.8, FEATURE_SLOTS + 1).astype(np.float32)
    )
    tagger = ChainCrf(weights)
    texts = [", ".join(make_random_words(n, 1 + n % 9)) for n in range(60)]
    actual = tag_toxicity(documents(spark, enumerate(texts)), tagger).collect()
    for row in actual:
        _, tokens = toxicity._tokenize(TextBatch.of([row.text.encode()]))
        marginals = brute_force_marginals(tagger.log_odds(tokens), weights[-1])
        words = zip(re.finditer(r"\w+", row.text), marginals)
        runs = (
            list(run)
            for is_toxic, run in itertools.groupby(words, lambda w: w[1] >= 0.3)
            if is_toxic
        )
        assert row.spans == [
            (
                run[0][0].start(),
                run[-1][0].end(),
                pytest.approx(max(p for _, p in run), rel=1e-4),
            )
            for run in runs
        ]
        expected = 1 - np.prod(1 - marginals**8), marginals.mean()
        assert (row.score, row.toxic_share) == pytest.approx(expected, rel=1e-4)
    assert {0, 1, 2} <= {len(row.spans) for row in actual}


def test_benign_word_is_tagged_only_in_toxic_context(spark):
    examples = [
        AnnotatedText(f"a grub face, {make_random_text(n, 9)}", [(2, 11)])
        for n in range(3000)
    ]
    examples += [
        AnnotatedText(f"a kind face, {make_random_text(n, 9)}", []) for n in range(3000)
    ]
    docs = documents(spark, [(1, "É, GRUB face!"), (2, "one face")])
    spans = dict(rows(tag_toxicity(docs, fit_tagger(examples)), "doc_id", "spans"))
    assert [(span.start, span.end) for span in spans[1]] == [(3, 12)] and spans[2] == []


def test_tagger_trained_on_document_labels_detects_toxic_words_in_unseen_texts(
    spark, tagger
):
    texts = [
        (n, "😀 " + (make_toxic_text(n) if n % 2 else make_random_text(n, 400)))
        for n in range(1000, 1060)
    ]
    for row in tag_toxicity(documents(spark, texts), tagger).collect():
        tagged_words = [
            word
            for span in row.spans
            for word in row.text[span.start : span.end].split()
        ]
        assert tagged_words == [
            word for word in row.text.split() if word in TOXIC_WORDS
        ]
        assert (row.score >= 0.3) == (row.doc_id % 2 == 1)


def test_sampling_respects_limits_and_ignores_invalid_labels(spark, labelled):
    docs, labels = labelled
    assert len(label_tokens(docs, labels, rows_per_class=7)) == 14
    byte_limited_sample = label_tokens(docs, labels, bytes_per_class=2000)
    assert (
        0 < sum(len(example.text.encode()) for example in byte_limited_sample) <= 4000
    )
    edge_case_labels = make_labels_df(
        spark, [(1, None), (None, 1), (2, 0), (2, 1), (3, 0), (3, 0), (4, 7), (-1, 1)]
    )
    assert [example.text for example in label_tokens(docs, edge_case_labels)] == [
        make_random_text(3, 60)
    ]


def test_flags_toxic_word_after_long_text_but_not_edge_case_rows(spark, tagger):
    long_text = EDGE_CASE_DOCS[-1][1]
    docs = documents(spark, [*EDGE_CASE_DOCS, (9, long_text + " jibbet")])
    tagged_df = tag_toxicity(with_conflicting_columns(docs, "score", "spans"), tagger)
    assert_passes_columns_through(tagged_df, "score", "spans")
    assert tagged_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOCS) + 1
    toxic_rows = rows(tagged_df.where("score >= 0.3"), "doc_id", "spans.start")
    assert toxic_rows == [(9, [len(long_text) + 1])]


def test_untrained_tagger_flags_nothing_and_handles_empty_input(spark):
    untrained = fit_tagger(
        label_tokens(documents(spark, EDGE_CASE_DOCS), make_labels_df(spark, []))
    )
    assert (
        tag_toxicity(documents(spark, [(1, "jibbet")]), untrained).first().score < 0.01
    )
    assert tag_toxicity(documents(spark, []), untrained).collect() == []
