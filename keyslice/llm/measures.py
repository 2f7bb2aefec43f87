"""Per-document text metrics, used by quality rules and as features for quality models."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame

from keyslice.llm.arrays import sizes_to_offsets, spans_to_mask, ranges, hash_integers
from keyslice.llm.rows import Columns, annotate
from keyslice.llm.texts import (
    STARTS_WORD_CHARACTER,
    TextBatch,
    WordSpans,
    byte_class,
    window_hashes,
)

REPEAT_WINDOW_WORDS = 5

_BYTE_CLASSES_BY_METRIC = {
    "word_chars": STARTS_WORD_CHARACTER,
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_stops": byte_class(b".,;:"),
    "n_exclamations": byte_class(b"!?"),
}
_METRIC_COLUMNS = [
    "n_words",
    *_BYTE_CLASSES_BY_METRIC,
    "n_distinct_words",
    "n_dup_lines",
    "n_repeat_words",
]
_NOT_NEWLINE = byte_class(bytes(range(256)).replace(b"\n", b""))


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metric columns computed over each full text. Words are delimited by ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words).
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A to Z), ``n_digits``, ``n_stops`` (``.,;:``)
      and ``n_exclamations`` (``!?``).
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in 5-grams that occur more than once in the text.

    All metrics are 0 for a null or empty text. Rows are processed independently, and existing
    columns with these names are replaced.
    """
    return annotate(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )


def _compute_metrics(texts: TextBatch) -> Columns:
    words = texts.words()
    text_indices = words.owners
    # Salt each hash with its text index so that words never match across texts.
    hashes = texts.hashes(words.starts, words.sizes) + hash_integers(~text_indices)
    return {
        name: texts.count(byte_mask)
        for name, byte_mask in _BYTE_CLASSES_BY_METRIC.items()
    } | {
        "n_words": words.counts,
        "n_distinct_words": _count_distinct_per_text(hashes, text_indices, len(texts)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": np.bincount(
            text_indices[_repeated_word_mask(hashes, words)], minlength=len(texts)
        ),
    }


def _count_distinct_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(
        text_indices[np.unique(hashes, return_index=True)[1]], minlength=n_texts
    )


def _count_duplicate_lines(texts: TextBatch, words: WordSpans) -> np.ndarray:
    lines = texts.words(_NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners[has_words]
    hashes = texts.hashes(
        lines.starts[has_words], lines.sizes[has_words]
    ) + hash_integers(~text_indices)
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines - _count_distinct_per_text(hashes, text_indices, len(texts))


def _repeated_word_mask(hashes: np.ndarray, words: WordSpans) -> np.ndarray:
    n_windows = np.maximum(words.counts - REPEAT_WINDOW_WORDS + 1, 0)
    window_starts = ranges(sizes_to_offsets(words.counts)[:-1], n_windows)
    ngram_hashes = window_hashes(hashes, window_starts, REPEAT_WINDOW_WORDS)
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = window_starts[counts[inverse] > 1]
    return spans_to_mask(
        len(hashes), repeated_starts, repeated_starts + REPEAT_WINDOW_WORDS
    )
