"""Hashed word and byte trigram frequencies, used as features for a linear model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column

from keyslice.llm.arrays import sizes_to_segment_ids
from keyslice.llm.rows import Columns, make_text_udf
from keyslice.llm.texts import ALPHANUMERIC, TextBatch
from keyslice.llm.vectors import to_binary_records

_RUN_BITS, _WORD_BITS = 10, 9
N_GRAM_FEATURES = 2**_RUN_BITS + 2**_WORD_BITS
GRAM_DTYPE = "<f2"

# Constant for Knuth's 32-bit multiplicative hash.
_GOLDEN_RATIO = 2654435761


def gram_features(text: Column) -> Column:
    """Return a text's ``N_GRAM_FEATURES`` features, packed as ``GRAM_DTYPE``."""

    def compute_features(texts: TextBatch) -> Columns:
        features = np.zeros((len(texts), N_GRAM_FEATURES))
        for text_ids, feature_ids, scale in _extract_grams(texts):
            counts = np.bincount(
                text_ids * N_GRAM_FEATURES + feature_ids, minlength=features.size
            )
            features += counts.reshape(features.shape) * scale[:, None]
        return {"features": to_binary_records(features, GRAM_DTYPE)}

    return make_text_udf(compute_features, "features binary")(text)["features"]


def weighted_gram_sum(text: Column, weights: np.ndarray) -> Column:
    """Return the dot product of a text's features and ``weights``, without building the vector."""

    def compute_sum(texts: TextBatch) -> Columns:
        grams = _extract_grams(texts)
        return {
            "sum": sum(
                np.bincount(rows, weights[cols], len(texts)) * scale
                for rows, cols, scale in grams
            )
        }

    return make_text_udf(compute_sum, "sum double")(text)["sum"]


def randomize_letters(text: Column) -> Column:
    """Replace each letter from a to z with a random one. Deterministic for a given text."""

    def randomize(raw: bytes) -> bytes:
        data = np.frombuffer(raw, np.uint8)
        rng = np.random.default_rng(zlib.crc32(raw))
        letters = rng.integers(ord("a"), ord("z") + 1, len(data), np.uint8)
        return np.where(
            (data >= ord("a")) & (data <= ord("z")), letters, data
        ).tobytes()

    randomize_udf = make_text_udf(
        lambda texts: {"raw": list(map(randomize, texts.each()))}, "raw binary"
    )
    return randomize_udf(text)["raw"].cast("string")


def _extract_grams(
    texts: TextBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, feature indices and per-text scale factors for trigrams, then for words.

    The scale factors give prose a feature norm near 2, and less for texts too short to be reliable.
    """
    texts = texts.lower()
    trigrams = np.ndarray(texts.bounds[-1], "<u4", texts.raw, strides=(1,)) << 8
    # The last trigram of a text includes its trailing newline.
    is_complete = np.ones(len(trigrams), bool)
    is_complete[texts.bounds[1:] - 1] = is_complete[texts.bounds[1:] - 2] = False
    n_trigrams = np.maximum(texts.sizes - 1, 0)
    hashes = trigrams[is_complete] * np.uint32(_GOLDEN_RATIO) >> 32 - _RUN_BITS
    yield sizes_to_segment_ids(n_trigrams), hashes, 30 / (n_trigrams + 50)

    words = texts.words(ALPHANUMERIC)
    hashes = (texts.hashes(words.starts, words.sizes) >> 64 - _WORD_BITS).astype(
        np.int64
    )
    yield words.owners, hashes + 2**_RUN_BITS, 10 / (words.counts + 10)
