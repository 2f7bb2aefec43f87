"""A keyed pseudorandom permutation of an integer range that needs no lookup table or sort."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from keyslice.llm.arrays import hash_integers

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` for shuffling training data. Not cryptographically secure.

    A Feistel network permutes integers with an even bit width. Out-of-range outputs are passed
    through the network again (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, -(-(self.size - 1).bit_length() // 2))
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ hash_integers(right + round_key) & mask
            # Swap the halves back so that running the rounds in reverse order inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
