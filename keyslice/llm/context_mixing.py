"""Score texts by how well a context-mixing model trained on the corpus would compress them.

Texts are normalized by lowercasing ASCII letters, collapsing whitespace and appending a newline as
the end-of-text marker. Training shuffles only byte n-gram counts, never the texts themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from keyslice.llm.arrays import sliding_int64_view, batch_slices, ranges, hash_integers
from keyslice.llm.bit_model import BitModel, ContextConfig, OnlineMixer
from keyslice.llm.rows import Columns, annotate, map_groups, map_texts
from keyslice.llm.scratch import ScratchSpace, MaterializedTable
from keyslice.llm.texts import TextBatch

# Approximate number of distinct events used to train each online mixer.
EVENTS_PER_MIXER = 100_000
# Number of bytes between updates of the per-text weights during scoring.
STEP_BYTES = 64

_BLOCK_BYTES = 2**22
_EVENTS_PER_BATCH = 2**20
_EVENTS_PER_LOOKUP = 2**10
_STRIPE_VALUES = 2**14
# Capped so that the product of two odds still fits in float32.
_MAX_LOG_ODDS = 40
_MAX_GRADIENT = 100
# The second round warm-starts from the merged weights and fits the APM to them.
_MIXER_ROUNDS = 2


def fit_context_mixer(
    train_df: DataFrame, contexts: ContextConfig = ContextConfig()
) -> BitModel:
    """Train a model on every byte of the texts in ``train_df``, including duplicate rows.

    Events are counted exactly, aggregated into the bit count table, and then sharded across online
    mixers whose states are merged. Empty input gives a model that predicts 0.5 for every bit.
    """
    count_fn = partial(_count_events, contexts)
    with ScratchSpace(train_df.sparkSession, "context-mixing") as scratch:
        block_counts = map_texts(
            train_df, count_fn, "event long, n long", block_bytes=_BLOCK_BYTES
        )
        events = scratch.store(block_counts.groupBy("event").agg(F.sum("n").alias("n")))
        counts = _aggregate_bit_counts(events.df, contexts)
        mixer_state = _train_mixers(events, contexts, counts) if events.n_rows else None
    return OnlineMixer(contexts, counts, mixer_state).freeze()


def score_texts(
    docs: DataFrame, model: BitModel, *, learning_rate: float = 0.0005
) -> DataFrame:
    """Score each full text without a shuffle.

    The mixer adapts online: each text starts from the model's weights and updates them by gradient
    descent with ``learning_rate``, always after predicting. No state is shared between texts, so
    duplicate rows get the same result. Empty input gives empty output.

    Adds or replaces ``score``, the log10 probability of the text; ``bits``, its code length; and
    ``bits_per_byte``, relative to the normalized text. A null or empty text is scored on the
    end-of-text marker alone.
    """
    contexts = model.contexts
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(astuple(model)[1:])

    def score(texts: TextBatch) -> Columns:
        padded = _normalize_and_pad(texts, contexts)
        nats = _compute_code_lengths(
            padded, BitModel(contexts, *broadcast_tables.value), learning_rate
        )
        bits = nats / math.log(2)
        bits_per_byte = bits / _n_events(padded, contexts)
        return {
            "score": -nats / math.log(10),
            "bits": bits,
            "bits_per_byte": bits_per_byte,
        }

    return annotate(
        docs, score, "score double, bits double, bits_per_byte double", _BLOCK_BYTES
    )


def _normalize_and_pad(texts: TextBatch, contexts: ContextConfig) -> TextBatch:
    """Normalize texts and left-pad each with newlines to provide context for its first bytes."""
    padding = b"\n" * contexts.orders[-1]
    return TextBatch.of(
        [padding + b" ".join(text.split()) for text in texts.lower().each()]
    )


def _n_events(read: TextBatch, contexts: ContextConfig) -> np.ndarray:
    return read.sizes + 1 - contexts.orders[-1]


def _events_at(
    read: TextBatch, contexts: ContextConfig, positions: np.ndarray | slice
) -> np.ndarray:
    return sliding_int64_view(read.raw)[positions] & 256**contexts.event_bytes - 1


def _count_events(contexts: ContextConfig, texts: TextBatch) -> Columns:
    padded = _normalize_and_pad(texts, contexts)
    events = _events_at(padded, contexts, slice(padded.bounds[-1]))
    cross_boundary = padded.bounds[1:, None] - np.arange(1, contexts.event_bytes)
    events, counts = np.unique(
        np.delete(events, cross_boundary.ravel()), return_counts=True
    )
    return {"event": events.view(np.int64), "n": counts}


def _aggregate_bit_counts(events: DataFrame, contexts: ContextConfig) -> np.ndarray:
    """Build a bit count table per partition, then sum the tables by stripe."""
    n_values = 2 << contexts.table_bits
    stripe_size = min(_STRIPE_VALUES, n_values)

    def to_stripes(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        for stripe_id, stripe in enumerate(table.reshape(-1, stripe_size)):
            if stripe.any():
                yield pa.record_batch(
                    {"stripe": [stripe_id], "counts": [stripe.astype("f4").tobytes()]}
                )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_values)
        for batch in batches:
            ngrams = batch["event"].to_numpy().view(np.uint64)
            freqs = batch["n"].to_numpy()
            cells = 2 * contexts.slots(ngrams) + contexts.bits_of(ngrams)
            np.add.at(
                table,
                cells.ravel(),
                np.resize(np.repeat(freqs, 8), cells.size).astype("f8"),
            )
        yield from to_stripes(table)

    def sum_stripes(batches: Iterable[pa.RecordBatch], dtype: str) -> np.ndarray:
        table = np.zeros((n_values // stripe_size, stripe_size), dtype)
        for batch in batches:
            for stripe_id, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                table[stripe_id] += np.frombuffer(counts.as_buffer(), "f4")
        return table

    schema = "stripe long, counts binary"
    partial_counts = events.mapInArrow(count_partition, schema).repartition("stripe")
    totals = partial_counts.mapInArrow(
        lambda batches: to_stripes(sum_stripes(batches, "f8")), schema
    )
    return sum_stripes(totals.toArrow().to_batches(), "f4").reshape(-1, 2)


def _train_mixers(
    events: MaterializedTable, contexts: ContextConfig, counts: np.ndarray
) -> np.ndarray:
    """Train one mixer per hash shard of the events, in pseudo-random order, and sum the states."""
    broadcast_counts = events.df.sparkSession.sparkContext.broadcast(counts)

    def train_shard(initial_state: np.ndarray | None, shard: pa.RecordBatch) -> Columns:
        ngrams = shard["event"].to_numpy().view(np.uint64)
        freqs = shard["n"].to_numpy()
        mixer = OnlineMixer(contexts, broadcast_counts.value, initial_state)
        for batch in np.array_split(
            np.argsort(hash_integers(ngrams)), min(len(ngrams), 100)
        ):
            mixer.learn(ngrams[batch], freqs[batch])
        return {"place": np.arange(len(mixer.experience)), "value": mixer.experience}

    n_mixers = math.ceil(events.n_rows / EVENTS_PER_MIXER)
    shard_id = pmod(xxhash64("event"), lit(n_mixers))
    sharded_df = events.df.withColumns({"group": shard_id, "load": lit(1)})
    state = None
    for _ in range(_MIXER_ROUNDS):
        states_df = map_groups(
            sharded_df, partial(train_shard, state), "place int, value double", 1
        )
        totals = states_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        state = totals.sort_by("place")["value"].to_numpy()
    broadcast_counts.destroy()
    return state


def _compute_code_lengths(
    read: TextBatch, model: BitModel, learning_rate: float
) -> np.ndarray:
    """Return the code length of each text in nats, processing all texts in lockstep."""
    sizes = _n_events(read, model.contexts)
    sort_order = np.argsort(-sizes, kind="stable")
    sizes = sizes[sort_order]
    text_starts = read.bounds[sort_order]
    offsets = np.arange(0, sizes[0], STEP_BYTES)
    active_counts = np.searchsorted(-sizes, -offsets)

    weights = np.zeros((len(sizes), 1 + len(model.contexts.orders), 1), np.float32)
    weights[:, 0] = 1
    nats = np.zeros(len(sizes))
    for steps in batch_slices(active_counts * STEP_BYTES, _EVENTS_PER_BATCH):
        text_ids = ranges(0, active_counts[steps])[:, None]
        positions = np.repeat(offsets[steps], active_counts[steps])[
            :, None
        ] + np.arange(STEP_BYTES)
        log_odds, rows = _lookup_predictions(
            read, model, text_starts[text_ids] + positions, positions < sizes[text_ids]
        )
        for step_rows in np.split(rows, np.cumsum(active_counts[steps])[:-1]):
            n_active = len(step_rows)
            inputs = log_odds.take(step_rows, 0).reshape(n_active, 8 * STEP_BYTES, -1)
            nats[:n_active] += _predict_and_update(
                inputs, weights[:n_active], learning_rate
            )
    return nats[np.argsort(sort_order)]


def _predict_and_update(
    inputs: np.ndarray, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Compute each text's log loss in nats for one step, then update its weights in place."""
    odds_against = (inputs @ -weights).reshape(len(inputs), 1, -1)
    np.exp(np.minimum(odds_against, _MAX_LOG_ODDS, out=odds_against), out=odds_against)
    inv_probs = 1 + odds_against
    gradients = np.divide(odds_against, inv_probs, out=odds_against) @ inputs
    weights[:, 1:, 0] += learning_rate * gradients[:, 0, 1:].clip(
        -_MAX_GRADIENT, _MAX_GRADIENT
    )
    # Multiply pairs first to halve the number of log evaluations.
    half = inv_probs.shape[-1] // 2
    return np.log(inv_probs[:, 0, :half] * inv_probs[:, 0, half:]).sum(1)


def _lookup_predictions(
    read: TextBatch, model: BitModel, positions: np.ndarray, is_valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of log odds with one row per distinct event, and each position's row index.

    Positions past the end of their text map to a padding row of maximum confidence, which
    contributes no loss or gradient.
    """
    all_events = _events_at(read, model.contexts, positions[is_valid])
    codes, unique_events = pd.factorize(all_events, size_hint=len(all_events) // 8)
    log_odds = np.zeros(
        (len(unique_events) + 1, 8, 1 + len(model.contexts.orders)), np.float32
    )
    log_odds[-1, :, 0] = _MAX_LOG_ODDS
    for start in range(0, len(unique_events), _EVENTS_PER_LOOKUP):
        batch = unique_events[start : start + _EVENTS_PER_LOOKUP]
        log_odds[start : start + len(batch)] = model.evidence(batch)
    rows = np.full(positions.shape, len(unique_events))
    rows[is_valid] = codes
    return log_odds, rows
