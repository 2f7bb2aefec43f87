"""A word-to-token-id dictionary, stored as a minimal acyclic finite-state transducer (FST).

A word is consumed byte by byte, followed by an end-of-word label. Each arc emits the longest id
prefix common to all words reachable through it, so ids are emitted as early as possible. The
remaining bytes and ids of different words are then often identical and are stored once, so words
share suffixes as well as prefixes.

The FST is a single flat, memory-mapped file, so all workers on a machine share one copy and no
parsing is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from keyslice.llm.arrays import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    build_id_lists,
    ranges,
)

# Limits recursion depth, since compilation recurses once per byte.
MAX_WORD_BYTES = 200

_END_LABEL = 256
_NUM_LABELS = 257
_VALUE_DTYPE = "<i8"

_Entry = tuple[bytes, tuple[int, ...]]


@dataclass(frozen=True)
class Lexicon:
    """An FST stored as arrays of arcs, sorted by state and label.

    Attributes:
        keys: Lookup key of each arc, ``state * 257 + label``.
        targets: Target state of each arc.
        id_bounds: Start offset of each arc's output in ``ids``, followed by the final end offset.
    """

    start: int
    keys: np.ndarray
    targets: np.ndarray
    id_bounds: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Lexicon:
        """Build the minimal FST that maps each word to its ids. Words must be distinct."""
        states: dict[tuple, int] = {(): 0}
        start = _build_state(
            sorted((word, tuple(ids)) for word, ids in entries), 0, 0, states
        )
        keys, targets, sizes, ids = [], [], [], []
        for state_id, arcs in enumerate(states):
            for label, output, target in arcs:
                keys.append(state_id * _NUM_LABELS + label)
                targets.append(target)
                sizes.append(len(output))
                ids.extend(output)
        arrays = (
            np.array(values, _VALUE_DTYPE)
            for values in (keys, targets, sizes_to_offsets(sizes), ids)
        )
        return cls(start, *arrays)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a local file in the format produced by ``to_bytes``."""
        values = np.asarray(np.memmap(path, _VALUE_DTYPE, mode="r"))
        start, n_arcs = values[:2].tolist()
        return cls(start, *np.split(values[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def to_bytes(self) -> bytes:
        """Serialise the start state and the arc count, followed by the arrays."""
        parts = [
            [self.start, len(self.keys)],
            self.keys,
            self.targets,
            self.id_bounds,
            self.ids,
        ]
        return np.concatenate(parts).astype(_VALUE_DTYPE).tobytes()

    @property
    def n_states(self) -> int:
        """The number of states. States are numbered in post-order, so the start state is last."""
        return self.start + 1

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word in a batch, or null for words not in the lexicon."""
        data, offsets = to_bytes_and_offsets(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self.start)
        is_found = np.zeros(len(words), bool)
        output_words = [active[:0]]
        output_arcs = [active[:0]]
        while len(active):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, lookup_keys).clip(max=len(self.keys) - 1)
            has_arc = self.keys[arcs] == lookup_keys
            is_end = labels[positions] == _END_LABEL
            has_output = has_arc & (self.id_bounds[arcs + 1] > self.id_bounds[arcs])
            output_words.append(active[has_output])
            output_arcs.append(arcs[has_output])
            is_found[active[has_arc & is_end]] = True
            remaining = np.flatnonzero(has_arc & ~is_end)
            active = active[remaining]
            positions = positions[remaining] + 1
            states = self.targets[arcs[remaining]]

        word_indices = np.concatenate(output_words)
        arcs = np.concatenate(output_arcs)
        order = np.argsort(word_indices, kind="stable")
        order = order[is_found[word_indices[order]]]
        starts = self.id_bounds[arcs[order]]
        sizes = self.id_bounds[arcs[order] + 1] - starts
        counts = np.bincount(
            np.repeat(word_indices[order], sizes), minlength=len(words)
        )
        return build_id_lists(
            self.ids[ranges(starts, sizes)], counts, is_null=~is_found
        )


def _build_state(
    entries: list[_Entry], depth: int, n_emitted: int, states: dict[tuple, int]
) -> int:
    """Return the state that sorted ``entries`` reach after ``depth`` bytes and ``n_emitted`` ids.

    States are keyed by their outgoing arcs, so equivalent states are deduplicated.
    """
    arcs = []
    for next_byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
        group_entries = list(group)
        common_prefix = (
            group_entries[0][1]
            if len(group_entries) == 1
            else commonprefix([ids for _, ids in group_entries])
        )
        target = (
            _build_state(group_entries, depth + 1, len(common_prefix), states)
            if next_byte
            else 0
        )
        arcs.append(
            (
                next_byte[0] if next_byte else _END_LABEL,
                common_prefix[n_emitted:],
                target,
            )
        )
    return states.setdefault(tuple(sorted(arcs)), len(states))
