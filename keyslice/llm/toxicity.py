"""Toxic span detection with a conditional random field (CRF), and document toxicity scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from keyslice.llm.arrays import (
    sizes_to_offsets,
    spans_to_mask,
    batch_slices,
    hash_integers,
    build_struct_lists,
    find_true_runs,
)
from keyslice.llm.crf import FEATURE_SLOTS, ChainCrf, TokenSequences
from keyslice.llm.labelled import labelled_sample
from keyslice.llm.rows import Columns, annotate
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.texts import ALPHANUMERIC, TextBatch, WordSpans

_STEM_BYTES = (4, 5, 6, 7)
_BATCH_BYTES = 2**15
# Minimum toxic to non-toxic frequency ratio of a cue, and minimum toxic documents containing it.
_MIN_CUE_LIFT = 10
_MIN_CUE_DOCUMENTS = 2
# Expected number of false-positive cues allowed across the vocabulary (Bonferroni correction).
_CUE_SIGNIFICANCE_LEVEL = 0.05
# Exponent applied to token probabilities before they are combined into a document score.
_SHARPNESS = 8


@dataclass(frozen=True)
class AnnotatedText:
    """A text and the half-open code point ranges of its toxic tokens."""

    text: str
    spans: Sequence[tuple[int, int]]


def fit_tagger(examples: Sequence[AnnotatedText]) -> ChainCrf:
    """Fit the CRF tagger, labelling a token as toxic if it starts inside an annotated span."""
    shuffled = [
        examples[index] for index in np.random.default_rng(0).permutation(len(examples))
    ]
    sizes = np.array([len(example.text) for example in shuffled])
    return ChainCrf.fit(
        [
            _tokenize_with_labels(shuffled[batch])
            for batch in batch_slices(sizes, _BATCH_BYTES)
        ]
    )


def label_tokens(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    *,
    rows_per_class: int = 5_000,
    bytes_per_class: int = 4 * 2**20,
) -> list[AnnotatedText]:
    """Derive token-level labels for ``fit_tagger`` from document-level labels.

    A word or stem is a *cue* if it is far more frequent in toxic documents and the difference is
    statistically significant. Tokens in toxic documents that match a cue are labelled toxic.

    Args:
        labels: ``doc_id`` and ``column``, in the format expected by ``labelled_sample``.
        rows_per_class: Maximum number of documents to sample per label.
        bytes_per_class: Maximum bytes of text to collect per label. Documents are not truncated.
    """
    sample = _collect_within_budget(
        labelled_sample(docs, labels, column, rows_per_class), bytes_per_class
    )
    texts = TextBatch.of([text.encode() for text, _ in sample]).lower()
    words = texts.words(ALPHANUMERIC)
    in_toxic_doc = np.repeat(
        np.array([label for _, label in sample], bool), words.counts
    )
    toxic_indices = np.flatnonzero(in_toxic_doc & _has_cue(texts, words, in_toxic_doc))
    doc_indices = words.owners[toxic_indices]
    starts = texts.characters_before(words.starts[toxic_indices], doc_indices)
    spans = list(
        zip(
            starts.tolist(),
            texts.characters_before(words.ends[toxic_indices], doc_indices).tolist(),
        )
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(sample) + 1))
    return [
        AnnotatedText(text, spans[lo:hi])
        for (text, _), lo, hi in zip(sample, offsets, offsets[1:])
    ]


def tag_toxicity(
    docs: DataFrame, tagger: ChainCrf, *, threshold: float = 0.3
) -> DataFrame:
    """Score and tag each document by running forward-backward on its full text, without a shuffle.

    Adds or replaces these columns:

    - ``score``: a noisy-OR of the token toxicity probabilities. They are sharpened first, so one
      certain token or a few likely ones raise the score, but many unlikely ones in a long text do not.
    - ``toxic_share``: the expected fraction of toxic tokens.
    - ``spans``: the runs of tokens whose probability is at least ``threshold``, each with code
      point offsets ``start`` and ``end`` (exclusive) and its own ``score``.

    A null text or a text without tokens scores 0 and has no spans. Rows are tagged independently,
    so duplicate rows get the same result and empty input gives empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tagger.weights)

    def tag_batch(texts: TextBatch) -> Columns:
        words, tokens = _tokenize(texts)
        doc_indices = words.owners
        toxic_probs, _ = ChainCrf(broadcast_weights.value).marginals(tokens)
        log_non_toxic = np.log1p(-np.minimum(toxic_probs**_SHARPNESS, 1 - 1e-12))
        scores = np.abs(np.expm1(np.bincount(doc_indices, log_non_toxic, len(texts))))
        first_tokens, last_tokens = find_true_runs(
            toxic_probs >= threshold, doc_indices
        )
        spans = build_struct_lists(
            len(texts),
            doc_indices[first_tokens],
            start=texts.characters_before(
                words.starts[first_tokens], doc_indices[first_tokens]
            ),
            end=texts.characters_before(
                words.ends[last_tokens], doc_indices[first_tokens]
            ),
            score=np.maximum.reduceat(toxic_probs, first_tokens),
        )
        toxic_shares = np.bincount(doc_indices, toxic_probs, len(texts)) / np.maximum(
            words.counts, 1
        )
        return {"score": scores, "toxic_share": toxic_shares, "spans": spans}

    schema = "score double, toxic_share double, spans array<struct<start:int,end:int,score:double>>"
    return annotate(docs, tag_batch, schema)


def _collect_within_budget(
    sample: DataFrame, bytes_per_class: int
) -> list[tuple[str, int]]:
    """Collect the texts and labels that fit the byte budget, fetching only their sizes first."""
    with ScratchSpace(sample.sparkSession, "toxicity") as scratch:
        stored_df = scratch.store(sample).df
        sizes_df = stored_df.select(
            xxhash64("doc_id"), "doc_id", "label", octet_length("text")
        )
        remaining_bytes = [bytes_per_class] * 2
        selected_ids = []
        for _, doc_id, label, size in sorted(sizes_df.collect()):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_ids.append((doc_id,))
        selected_df = broadcast(
            sample.sparkSession.createDataFrame(selected_ids, "doc_id long")
        )
        return [
            (row.text, row.label)
            for row in sorted(stored_df.join(selected_df, "doc_id").collect())
        ]


def _hash_word_features(texts: TextBatch, words: WordSpans) -> Iterator[np.ndarray]:
    """Yield the hashes of the full words, then of their stems for each stem length."""
    yield texts.hashes(words.starts, words.sizes)
    for size in _STEM_BYTES:
        yield hash_integers(
            texts.hashes(words.starts, np.minimum(words.sizes, size)) + size
        )


def _tokenize(texts: TextBatch) -> tuple[WordSpans, TokenSequences]:
    words = texts.words(ALPHANUMERIC)
    slots = [
        (hashes % FEATURE_SLOTS).astype(np.int32)
        for hashes in _hash_word_features(texts.lower(), words)
    ]
    return words, TokenSequences(np.stack(slots), words.counts)


def _tokenize_with_labels(
    examples: Sequence[AnnotatedText],
) -> tuple[TokenSequences, np.ndarray]:
    texts = TextBatch.of([example.text.encode() for example in examples])
    words, tokens = _tokenize(texts)
    offsets = sizes_to_offsets(np.array([len(example.text) for example in examples]))
    spans = np.array(
        [
            np.add(span, offset)
            for example, offset in zip(examples, offsets)
            for span in example.spans
        ],
        np.int64,
    ).reshape(-1, 2)
    starts = offsets[words.owners] + texts.characters_before(words.starts, words.owners)
    return tokens, spans_to_mask(offsets[-1], spans[:, 0], spans[:, 1])[starts]


def _has_cue(
    texts: TextBatch, words: WordSpans, in_toxic_doc: np.ndarray
) -> np.ndarray:
    has_cue = np.zeros(len(in_toxic_doc), bool)
    # Deduplicate occurrences by word, adjacent words and label, so copied passages count once.
    hashes = texts.hashes(words.starts, words.sizes)
    context_hashes = (
        hash_integers(hash_integers(np.roll(hashes, 1)) + np.roll(hashes, -1))
        + hashes
        + in_toxic_doc
    )
    unique_indices = np.unique(context_hashes, return_index=True)[1]
    is_toxic = in_toxic_doc[unique_indices]
    if is_toxic.all() or not is_toxic.any():
        return has_cue
    toxic_doc_indices = words.owners[unique_indices][is_toxic]
    for features in _hash_word_features(texts, words):
        values, feature_ids, n_total = np.unique(
            features[unique_indices], return_inverse=True, return_counts=True
        )
        n_toxic = np.bincount(feature_ids[is_toxic], minlength=len(values))
        doc_feature_ids = np.unique(
            feature_ids[is_toxic] * len(texts) + toxic_doc_indices
        ) // len(texts)
        is_significant = (
            _chernoff_bound(n_toxic, n_total, is_toxic.mean()) * len(values)
            < _CUE_SIGNIFICANCE_LEVEL
        )
        has_min_docs = (
            np.bincount(doc_feature_ids, minlength=len(values)) >= _MIN_CUE_DOCUMENTS
        )
        has_min_lift = n_toxic / is_toxic.sum() >= _MIN_CUE_LIFT * (
            n_total - n_toxic
        ) / np.sum(~is_toxic)
        has_cue |= np.isin(
            features, values[is_significant & has_min_docs & has_min_lift]
        )
    return has_cue


def _chernoff_bound(
    successes: np.ndarray, trials: np.ndarray, rate: float
) -> np.ndarray:
    """Return the Chernoff bound on the probability of at least ``successes`` in ``trials``."""
    observed = np.clip(successes / trials, rate, 1 - 1e-12)
    kl_divergence = observed * np.log(observed / rate) + (1 - observed) * np.log(
        (1 - observed) / (1 - rate)
    )
    return np.exp(-trials * kl_divergence)
