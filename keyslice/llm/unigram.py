"""A smoothed unigram model, used as the baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, log10, log2

from keyslice.llm.arrays import build_struct_lists
from keyslice.llm.rows import ROW_KEY, Columns, map_texts, unwrap_rows, wrap_rows
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.texts import TextBatch

# Maximum number of word counts to broadcast. Less frequent words are looked up with a join.
MAX_FREQUENT_WORDS = 500_000

_BLOCK_BYTES = 2**22


def score_unigrams(
    docs: DataFrame, training: DataFrame, *, smoothing: float = 0.5
) -> DataFrame:
    """Score each document using exact token counts from the ``training`` texts.

    A text is tokenized into words, with ASCII letters lowercased, followed by an end-of-text
    token. Given ``N`` training tokens, ``V`` of them distinct, a token seen ``c`` times has
    probability ``(c + smoothing) / (N + smoothing * (V + 1))``.

    Adds or replaces ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (``N``)
    and ``base_score``, the sum of the tokens' log10 probabilities.

    A null or empty text has only the end-of-text token. Duplicate training rows are all counted.
    With no training rows, every token is unknown and the score is 0. Empty input gives empty output.
    """
    wrapped_df = wrap_rows(docs)
    with ScratchSpace(docs.sparkSession, "unigrams") as scratch:
        partial_counts = map_texts(
            training, _count, "word long, n long", block_bytes=_BLOCK_BYTES
        )
        vocabulary = scratch.store(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
            n_words=F.sum("n"),
        )
        sums = scratch.keep(
            _sum_log_counts(wrapped_df, vocabulary.df, smoothing, scratch)
        )
    n_end_tokens = training.count()
    n_train_tokens = (vocabulary.measures["n_words"] or 0) + n_end_tokens
    normalizer = n_train_tokens + smoothing * (
        vocabulary.n_rows + (n_end_tokens > 0) + 1
    )
    n_tokens = col("n_words") + 1
    return unwrap_rows(
        wrapped_df.join(sums.df, ROW_KEY),
        n_tokens=n_tokens,
        n_known=col("n_known") + int(n_end_tokens > 0),
        train_tokens=lit(n_train_tokens).cast("long"),
        base_score=col("logs")
        + math.log10(n_end_tokens + smoothing)
        - n_tokens * math.log10(normalizer),
    )


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return texts.lower().hashes(words.starts, words.sizes).view(np.int64), words.owners


def _count(texts: TextBatch) -> Columns:
    words, counts = np.unique(_hash_words(texts)[0], return_counts=True)
    return {"word": words, "n": counts}


def _collect_frequent_words(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent words and their counts, sorted by word hash.

    The count cutoff is the lowest power of two that keeps at most ``MAX_FREQUENT_WORDS`` words.
    """
    log2_count = floor(log2("n"))
    n_words, min_log2_count = 0, 0
    for exponent, count in sorted(
        vocabulary.groupBy(log2_count).count().collect(), reverse=True
    ):
        n_words += count
        if n_words > MAX_FREQUENT_WORDS:
            min_log2_count = exponent + 1
            break
    frequent = vocabulary.where(log2_count >= min_log2_count).toArrow().sort_by("word")
    return frequent["word"].to_numpy(), frequent["n"].to_numpy()


def _sum_log_counts(
    df: DataFrame, vocabulary: DataFrame, smoothing: float, scratch: ScratchSpace
) -> DataFrame:
    """Return ``n_words``, ``n_known`` and ``logs`` (sum of log10 smoothed counts) per row key."""
    broadcast_counts = df.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(vocabulary)
    )

    def look_up_counts(texts: TextBatch, ids: pa.Array, digests: pa.Array) -> Columns:
        frequent_words, frequent_counts = broadcast_counts.value
        words, doc_indices = _hash_words(texts)
        unique_words, inverse = np.unique(words, return_inverse=True)
        positions = np.searchsorted(frequent_words, unique_words)
        is_found = np.searchsorted(frequent_words, unique_words, "right") > positions
        log_counts = np.zeros(len(unique_words))
        log_counts[is_found] = np.log10(
            frequent_counts[positions[is_found]] + smoothing
        )
        is_rare = ~is_found[inverse]
        return {
            "id": ids,
            "digest": digests,
            "n_frequent": np.bincount(doc_indices[~is_rare], minlength=len(texts)),
            "logs": np.bincount(doc_indices, log_counts[inverse], len(texts)),
            "rare": build_struct_lists(
                len(texts), doc_indices[is_rare], word=words[is_rare]
            ),
        }

    schema = "id long, digest long, n_frequent long, logs double, rare array<struct<word:long>>"
    lookup_results = map_texts(
        df, look_up_counts, schema, *ROW_KEY, block_bytes=_BLOCK_BYTES
    )
    partial_sums = scratch.store(lookup_results.dropDuplicates(ROW_KEY)).df
    rare_df = (
        partial_sums.select(*ROW_KEY, inline("rare"))
        .join(vocabulary, "word", "left")
        .fillna(0)
    )
    terms_df = partial_sums.selectExpr(
        *ROW_KEY, "n_frequent n_words", "n_frequent n_known", "logs"
    ).union(
        rare_df.select(
            *ROW_KEY, lit(1), (col("n") > 0).cast("int"), log10(col("n") + smoothing)
        )
    )
    # Sum as decimals so that the result does not depend on row order.
    log_sum = F.sum(col("logs").cast("decimal(24,12)")).cast("double").alias("logs")
    return terms_df.groupBy(*ROW_KEY).agg(
        log_sum, *(F.sum(name).alias(name) for name in ("n_words", "n_known"))
    )
