"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort sorts each bucket's suffixes up to a shallow depth, which resolves most of them.
Each group of tied suffixes is then inserted into a blind (Patricia) trie. The trie stores only the
bit positions where suffixes differ, so a long common prefix is compared once per suffix rather than
at every level. Both phases process all buckets together using array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keyslice.llm.arrays import sizes_to_offsets, sliding_int64_view

# The quicksort treats eight bytes as one character.
SHALLOW_BYTES = 24

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def rank_suffixes(
    raw: bytes, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first ``depth`` bytes (at least eight).

    Sorting ``starts`` by rank gives the suffix array. Two ranks are equal if and only if the
    suffixes are in the same bucket and have the same first ``depth`` bytes.

    Args:
        starts: The start offsets of the suffixes in ``raw``, grouped by bucket.
    """
    shallow_depth = min(SHALLOW_BYTES, depth // 8 * 8)
    ranks, tied = _multikey_quicksort(raw, starts, bucket_sizes, shallow_depth)
    if len(tied) and depth > shallow_depth:
        tails = sliding_window_view(np.frombuffer(raw, np.uint8), depth - shallow_depth)
        ranks[tied] += _PatriciaTries(
            tails[starts[tied] + shallow_depth], ranks[tied]
        ).ranks()
    return ranks


def _multikey_quicksort(
    raw: bytes, starts: np.ndarray, bucket_sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest rank in each suffix's range, and the suffixes tied at ``max_depth``."""
    characters = sliding_int64_view(raw, ">")
    ranks = np.repeat(sizes_to_offsets(bucket_sizes)[:-1], bucket_sizes)
    is_tied = np.zeros(len(starts), bool)
    pivots = np.empty(len(starts), np.uint64)
    # The last suffix in each range is its pivot, so shuffling the order gives random pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    depths = np.zeros(len(starts), np.int64)
    while len(active):
        range_starts = ranks[active]
        keys = characters[starts[active] + depths].astype(np.uint64)
        pivots[range_starts] = keys
        pivot = pivots[range_starts]
        is_equal, is_greater = keys == pivot, keys > pivot
        partition_ids = 3 * range_starts + is_equal + 2 * is_greater
        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        n_smaller = (is_equal | is_greater) * sizes[
            3 * range_starts
        ] + is_greater * sizes[partition_ids - 1]
        ranks[active] = range_starts + n_smaller
        depths += 8 * is_equal
        is_unresolved = sizes[partition_ids] > 1
        is_tied[active[is_unresolved & (depths == max_depth)]] = True
        remaining = np.flatnonzero(is_unresolved & (depths < max_depth))
        active = active[remaining]
        depths = depths[remaining]
    return ranks, np.flatnonzero(is_tied)


class _PatriciaTries:
    """One binary Patricia trie per group of equal-length strings, stored in flat arrays.

    Inserting string ``i`` may create internal node ``i``, whose children are in slots ``2i`` and
    ``2i + 1``. The root slots follow all the child slots. A slot holds either an internal node
    index or ``~i`` for the leaf of string ``i``.
    """

    def __init__(self, strings: np.ndarray, group_ids: np.ndarray) -> None:
        n_strings = len(strings)
        _, first_indices, trie_ids = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        self._strings = strings
        self._roots = 2 * n_strings + trie_ids
        self._slots = np.concatenate(
            [np.zeros(2 * n_strings, np.int64), ~first_indices]
        )
        self._branch_bits = np.zeros(n_strings, np.int64)
        self._left_leaves = np.zeros(n_strings, np.int64)
        self._leaf_of = np.arange(n_strings)
        pending = np.setdiff1d(self._leaf_of, first_indices, assume_unique=True)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank in its trie: the number of leaves to the left of its leaf."""
        leaves = np.flatnonzero(self._leaf_of == np.arange(len(self._leaf_of)))
        path: list[tuple[np.ndarray, np.ndarray]] = []
        self._descend(leaves, path=path)
        ranks = np.zeros(len(self._leaf_of), np.int64)
        for _, slots in path:
            np.add.at(self._left_leaves, slots[slots % 2 == 0] // 2, 1)
        for string_ids, slots in path:
            ranks[string_ids] += slots % 2 * self._left_leaves[slots // 2]
        return ranks[self._leaf_of]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert at most one pending string per slot, and return those that must be retried."""
        nearest = ~self._slots[self._descend(pending)]
        mismatch_pos = (self._strings[pending] != self._strings[nearest]).argmax(1)
        byte_xor = (
            self._strings[pending, mismatch_pos] ^ self._strings[nearest, mismatch_pos]
        )
        is_new = byte_xor != 0
        self._leaf_of[pending[~is_new]] = nearest[~is_new]

        pending = pending[is_new]
        bit_positions = (8 * mismatch_pos + _LEADING_ZEROS[byte_xor])[is_new]
        slots, selected = np.unique(
            self._descend(pending, bit_positions), return_index=True
        )
        nodes = pending[selected]
        bit_positions = bit_positions[selected]
        sides = self._bit(nodes, bit_positions)
        self._branch_bits[nodes] = bit_positions
        self._slots[2 * nodes + sides] = ~nodes
        self._slots[2 * nodes + 1 - sides] = self._slots[slots]
        self._slots[slots] = nodes
        return np.delete(pending, selected)

    def _descend(
        self,
        string_ids: np.ndarray,
        bit_limits: np.ndarray | None = None,
        path: list | None = None,
    ) -> np.ndarray:
        """Return the slot each string reaches, following only branches before its bit limit."""
        slots = self._roots[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            active = active[self._slots[slots[active]] >= 0]
            if bit_limits is not None:
                active = active[
                    self._branch_bits[self._slots[slots[active]]] < bit_limits[active]
                ]
            nodes = self._slots[slots[active]]
            slots[active] = 2 * nodes + self._bit(
                string_ids[active], self._branch_bits[nodes]
            )
            if path is not None:
                path.append((string_ids[active], slots[active]))
        return slots

    def _bit(self, string_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, bit_positions // 8] >> (7 - bit_positions % 8) & 1
        )
