"""Logistic mixing of bit predictors (Mahoney, 2005), vectorized over byte n-grams.

An *event* is a target byte and its preceding context, packed into one integer with the target as
the most significant byte. Each of its eight bits is predicted from the preceding bits:

1. For each context order, a hash table counts the zeros and ones that followed that context.
2. A mixer takes a weighted sum of the log odds of these counts. Its weights are *gated*: selected
   by the bit position and by the frequency of the two longest contexts.
3. An adaptive probability map (APM) corrects the mixed log odds, indexed by their quantized value
   and the preceding bits of the byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from keyslice.llm.arrays import hash_integers

_N_CONFIDENCE_LEVELS = 6
N_GATES = _N_CONFIDENCE_LEVELS**2 * 8
_APM_BINS = 24
N_APM_CELLS = 256 * _APM_BINS

_PSEUDO_COUNT = 0.4
_APM_PRIOR = 5.0
_MAX_STEP = 0.05

# Indexed by byte and bit position: the bit value, and the preceding bits prefixed with a 1.
_BYTE_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_BIT_PREFIXES = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)


@dataclass(frozen=True)
class ContextConfig:
    """The context orders used to predict a bit, and the layout of their count table.

    Attributes:
        orders: Two or more strictly increasing context lengths, each at most seven bytes.
        table_bits: The hash table shared by all orders holds ``2**table_bits`` count pairs.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 22

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != sorted(
            {*self.orders} & {*range(8)}
        ):
            raise ValueError("give two or more rising orders from 0 to 7")
        if not 8 <= self.table_bits <= 26:
            raise ValueError("table_bits must be from 8 to 26")

    @property
    def event_bytes(self) -> int:
        """The length of an event in bytes."""
        return self.orders[-1] + 1

    def bytes_of(self, events: np.ndarray) -> np.ndarray:
        """Return the target byte of each event."""
        return (events >> 8 * self.orders[-1]).astype(np.intp)

    def bits_of(self, events: np.ndarray) -> np.ndarray:
        """Return the eight bits of each event's target byte."""
        return _BYTE_BITS.take(self.bytes_of(events), 0)

    def slots(self, events: np.ndarray) -> np.ndarray:
        """Return table slots indexed by order, event and bit. A context's slots are adjacent."""
        max_order = self.orders[-1]
        contexts = np.stack(
            [
                (events >> 8 * (max_order - order) & 256**order - 1) | 256**order
                for order in self.orders
            ]
        )
        base_slots = (hash_integers(contexts) >> 64 - self.table_bits).astype(np.intp)
        return base_slots[..., None] ^ _BIT_PREFIXES.take(self.bytes_of(events), 0)


@dataclass(frozen=True)
class BitModel:
    """A trained bit prediction model. Its size depends only on ``contexts``.

    Attributes:
        log_odds: The log odds of a 1 bit for each table slot.
        levels: The count-based confidence level of each slot, used to select the gate.
        weights: Mixer weights, indexed by order and gate.
        corrections: The log odds correction for each APM cell.
    """

    contexts: ContextConfig
    log_odds: np.ndarray
    levels: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def evidence(self, events: np.ndarray) -> np.ndarray:
        """Return the log odds of each event's observed bits: the model's, then each order's."""
        slots = self.contexts.slots(events)
        target_bytes = self.contexts.bytes_of(events)
        inputs = self.log_odds.take(slots)
        mixed = (
            self.weights.take(_gate_indices(self.levels.take(slots[-2:])), 1) * inputs
        ).sum(0)
        refined = mixed + self.corrections.take(_apm_cell_indices(target_bytes, mixed))
        signs = (2 * _BYTE_BITS - 1).astype(np.float32).take(target_bytes, 0)
        return np.stack([refined * signs, *(inputs * signs)], -1)


def summarize_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert (zeros, ones) count pairs to smoothed log odds and confidence levels."""
    zeros, ones = counts[..., 0], counts[..., 1]
    levels = np.minimum(
        np.ceil(np.log2(1 + zeros + ones) / 2), _N_CONFIDENCE_LEVELS - 1
    )
    return np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)), levels.astype(
        np.uint8
    )


class OnlineMixer:
    """Trains the gated weights and the APM online, predicting before each update.

    Weights are updated by Newton steps on the accumulated curvature. This needs no learning rate
    and lets mixers trained on different events be merged by summing their state (``experience``).
    A new mixer can warm-start from that sum. Its APM statistics are reset, because the APM must
    correct the current weights.
    """

    def __init__(
        self,
        contexts: ContextConfig,
        counts: np.ndarray,
        initial_state: np.ndarray | None = None,
    ) -> None:
        n_orders = len(contexts.orders)
        self._contexts, self._counts = contexts, counts
        self._weights = np.full((N_GATES, n_orders), 1 / n_orders)
        self._curvature = np.tile(np.eye(n_orders), (N_GATES, 1, 1))
        self._map_sums = np.zeros((2, N_APM_CELLS))
        self._corrections = np.zeros(N_APM_CELLS)
        if initial_state is not None:
            offsets = np.cumsum([N_APM_CELLS, N_APM_CELLS, self._weights.size])
            errors, variances, rhs, curvature = np.split(initial_state.copy(), offsets)
            self._curvature = curvature.reshape(self._curvature.shape)
            self._weights = np.linalg.solve(
                self._curvature, rhs.reshape(N_GATES, -1, 1)
            )[..., 0]
            self._corrections = errors / (variances + _APM_PRIOR)

    def learn(self, events: np.ndarray, freqs: np.ndarray) -> None:
        """Train on a batch of events, weighted by their frequencies in the counted corpus."""
        bits = self._contexts.bits_of(events)
        # Leave-one-out: subtract the event's own count so that it behaves like held-out data.
        counts = self._counts[self._contexts.slots(events)] - np.stack(
            [1 - bits, bits], -1
        )
        inputs, levels = summarize_counts(np.maximum(counts, 0))
        gates = _gate_indices(levels[-2:])
        mixed = (self._weights.T.take(gates, 1) * inputs).sum(0)
        probs = (1 + np.tanh(mixed / 2)) / 2
        errors = freqs[:, None] * (bits - probs)
        # Include the squared error in the curvature so a confident mistake can't cause a huge step.
        variances = freqs[:, None] * (probs * (1 - probs) + (bits - probs) ** 2) / 2

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.bincount(gates.ravel(), values.ravel(), N_GATES)

        products = [[sum_by_gate(x * y) for x in inputs] for y in variances * inputs]
        self._curvature += np.array(products).T
        gradients = np.array([sum_by_gate(x) for x in errors * inputs]).T
        steps = np.linalg.solve(self._curvature, gradients[..., None])[..., 0]
        # Limit the step size to avoid overfitting a gate's first few events with extreme weights.
        self._weights += steps / np.maximum(
            np.abs(steps).max(1, keepdims=True) / _MAX_STEP, 1
        )
        cells = _apm_cell_indices(self._contexts.bytes_of(events), mixed).ravel()
        self._map_sums += [
            np.bincount(cells, x.ravel(), N_APM_CELLS) for x in (errors, variances)
        ]

    @property
    def experience(self) -> np.ndarray:
        """The training state as a flat vector that can be summed across mixers."""
        rhs = self._curvature @ self._weights[..., None]
        return np.concatenate(
            [self._map_sums.ravel(), rhs.ravel(), self._curvature.ravel()]
        )

    def freeze(self) -> BitModel:
        """Return the ``BitModel`` for the state that the mixer was initialized with."""
        weights = np.ascontiguousarray(self._weights.T, np.float32)
        corrections = self._corrections.astype(np.float32)
        return BitModel(
            self._contexts, *summarize_counts(self._counts), weights, corrections
        )


def _gate_indices(levels: np.ndarray) -> np.ndarray:
    return (
        levels[0] * _N_CONFIDENCE_LEVELS + levels[1]
    ) + _N_CONFIDENCE_LEVELS**2 * np.arange(8)


def _apm_cell_indices(target_bytes: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    bins = np.clip(mixed + _APM_BINS / 2, 0, _APM_BINS - 1).astype(np.intp)
    return (_BIT_PREFIXES * _APM_BINS).take(target_bytes, 0) + bins
