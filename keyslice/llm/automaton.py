"""An Aho-Corasick automaton over word IDs, stored in flat arrays that can be memory-mapped.

Each state represents a pattern prefix. States are ordered by depth, then by parent and word ID, so
their keys are sorted and a state's ID is the index of its key. The automaton uses 24 bytes per
state, with at most one state for each word of each pattern.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from keyslice.llm.arrays import ranges

# ID shared by all words that appear in no pattern.
UNKNOWN_WORD_ID = -1

_WORD_BITS = 32
# Text is scanned as many chunks in lockstep. Each chunk first reads a few preceding words, so that
# matches spanning a chunk boundary are found.
_CHUNK_WORDS = 128


@dataclass(frozen=True)
class AhoCorasickAutomaton:
    """Automaton arrays, each indexed by state ID. State 0 is the root (the empty prefix).

    Attributes:
        keys: The parent state and last word ID, packed into one integer.
        fallbacks: The failure link, i.e. the state of the longest proper suffix.
        matches: The state of the longest suffix (including itself) that is a full pattern, or 0.
        lengths: The prefix length in words.
        labels: The labels of the patterns equal to this prefix.
    """

    keys: np.ndarray
    fallbacks: np.ndarray
    matches: np.ndarray
    lengths: np.ndarray
    labels: pa.ListArray

    @classmethod
    def build(
        cls,
        word_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> AhoCorasickAutomaton:
        """Build the automaton one trie level at a time. Patterns are spans of ``word_ids``."""
        levels = [np.array([-1])]
        pattern_states = np.zeros(len(starts), np.int64)
        n_states = 1
        for depth in range(sizes.max(initial=0)):
            active = np.flatnonzero(sizes > depth)
            transition_keys = (
                pattern_states[active] << _WORD_BITS | word_ids[starts[active] + depth]
            )
            keys, inverse = np.unique(transition_keys, return_inverse=True)
            pattern_states[active] = n_states + inverse
            n_states += len(keys)
            levels.append(keys)
        states, state_labels = np.divmod(
            np.unique(pattern_states << _WORD_BITS | labels), 1 << _WORD_BITS
        )
        offsets = np.searchsorted(states, np.arange(n_states + 1)).astype(np.int32)
        automaton = cls(
            np.concatenate(levels),
            *np.zeros((2, n_states), np.int32),
            np.repeat(np.arange(len(levels), dtype=np.int32), list(map(len, levels))),
            pa.ListArray.from_arrays(offsets, state_labels.astype(np.int32)),
        )
        automaton.matches[states] = states
        for depth in range(2, len(levels)):
            automaton._link(np.flatnonzero(automaton.lengths == depth))
        return automaton

    @classmethod
    def open(cls, path: str) -> AhoCorasickAutomaton:
        """Memory-map a local file of ``to_bytes`` output, so workers on a host share one copy."""
        *arrays, labels = pa.ipc.open_file(pa.memory_map(path)).get_batch(0).columns
        return cls(*(array.to_numpy() for array in arrays), labels)

    def to_bytes(self) -> memoryview:
        """Serialize the arrays in the Arrow IPC file format."""
        batch = pa.record_batch(
            {field.name: getattr(self, field.name) for field in fields(self)}
        )
        with pa.ipc.new_file(sink := pa.BufferOutputStream(), batch.schema) as writer:
            writer.write_batch(batch)
        return memoryview(sink.getvalue())

    def scan(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the last word and the matching state for each pattern occurrence."""
        overlap = int(self.lengths[-1])
        n_chunks = -(-len(word_ids) // _CHUNK_WORDS)
        padded = np.pad(
            word_ids, (overlap, _CHUNK_WORDS), constant_values=UNKNOWN_WORD_ID
        )
        states, visited = np.zeros(n_chunks, np.int64), []
        for step in range(overlap + _CHUNK_WORDS):
            states = self._advance(states, padded[step::_CHUNK_WORDS][:n_chunks])
            visited.append(states)
        longest_matches = self.matches[np.stack(visited[overlap:], axis=1).ravel()]

        positions = [np.flatnonzero(longest_matches)]
        match_states = [longest_matches[longest_matches > 0]]
        while len(match_states[-1]):
            suffix_matches = self.matches[self.fallbacks[match_states[-1]]]
            positions.append(positions[-1][suffix_matches > 0])
            match_states.append(suffix_matches[suffix_matches > 0])
        return np.concatenate(positions), np.concatenate(match_states)

    def labels_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated labels of ``states`` and the label count per state."""
        offsets = self.labels.offsets.to_numpy()
        counts = offsets[states + 1] - offsets[states]
        return self.labels.values.to_numpy()[ranges(offsets[states], counts)], counts

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links while there is no transition."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
        states = states[pending]
        while len(pending):
            transition_keys = states.astype(np.int64) << _WORD_BITS | word_ids[pending]
            candidates = np.searchsorted(self.keys[:-1], transition_keys)
            has_transition = self.keys[candidates] == transition_keys
            next_states[pending[has_transition]] = candidates[has_transition]
            needs_fallback = ~has_transition & (states > 0)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states

    def _link(self, states: np.ndarray) -> None:
        """Set failure links and matches for ``states``. Shallower states must be linked first."""
        parents, word_ids = np.divmod(self.keys[states], 1 << _WORD_BITS)
        self.fallbacks[states] = self._advance(self.fallbacks[parents], word_ids)
        suffix_matches = self.matches[self.fallbacks[states]]
        self.matches[states] = np.maximum(self.matches[states], suffix_matches)
