"""Exact byte-pair encoding (BPE) merges, applied lowest rank first and leftmost first on ties."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from keyslice.llm.arrays import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    build_id_lists,
    merge_by_indices,
)

# Words up to this size use the vectorized path, which needs up to one pass per byte of the longest.
_SIDE_BY_SIDE_BYTES = 64
_ID_BITS = 32


@dataclass(frozen=True)
class BpeMerges:
    """Merge rules for a byte-level BPE vocabulary, in which every byte is a token.

    Attributes:
        byte_ids: Token id of each byte: row 0 for non-final bytes, row 1 for word-final bytes.
        pairs: Left and right token ids of each rule, packed into one integer and ordered by rank.
        joined: Merged token id of each rule, ordered by rank.
    """

    byte_ids: np.ndarray
    pairs: pd.Index
    joined: np.ndarray

    @classmethod
    def of(cls, byte_ids: np.ndarray, rules: np.ndarray) -> BpeMerges:
        """Build from rows of (left, right, merged) ids, keeping the last rule for each pair."""
        pairs = pd.Index(rules[:, 0] << _ID_BITS | rules[:, 1])
        keep_mask = ~pairs.duplicated(keep="last")
        return cls(byte_ids, pairs[keep_mask], rules[keep_mask, 2])

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = to_bytes_and_offsets(words)
        ids = self.byte_ids[0, data]
        sizes = np.diff(offsets)
        ids[offsets[1:] - 1] = self.byte_ids[1, data[offsets[1:] - 1]]
        is_short = sizes <= _SIDE_BY_SIDE_BYTES
        long_indices = np.flatnonzero(~is_short)
        long_tokens = [
            self._merge_one(ids[offsets[i] : offsets[i + 1]]) for i in long_indices
        ]
        short_tokens = self._merge_many(
            ids[np.repeat(is_short, sizes)], sizes[is_short]
        )
        parts = [short_tokens, pa.array(long_tokens, short_tokens.type)]
        return merge_by_indices([np.flatnonzero(is_short), long_indices], parts)

    def _merge_many(self, ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Merge a batch of words, applying one rule to every unfinished word per pass."""
        sentinel_rank = len(self.joined)
        word_indices = np.arange(len(sizes))
        done_indices = [word_indices[:0]]
        results = [build_id_lists(ids[:0], sizes[:0])]
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            ranks = np.append(self._ranks(ids), -1)
            ranks[offsets[1:] - 1] = -1
            ranks[ranks < 0] = sentinel_rank
            best = np.minimum.reduceat(
                ranks << _ID_BITS | np.arange(len(ids)), offsets[:-1]
            )
            ranks, positions = np.divmod(best, 1 << _ID_BITS)
            is_done = ranks == sentinel_rank
            drop_mask = np.repeat(is_done, sizes)
            done_indices.append(word_indices[is_done])
            results.append(build_id_lists(ids[drop_mask], sizes[is_done]))

            ids[positions[~is_done]] = self.joined[ranks[~is_done]]
            drop_mask[positions[~is_done] + 1] = True
            ids = ids[~drop_mask]
            sizes = sizes[~is_done] - 1
            word_indices = word_indices[~is_done]
        return merge_by_indices(done_indices, results)

    def _merge_one(self, word: np.ndarray) -> list[int]:
        """Merge one word of any length using a linked list and a min-heap of candidate merges."""
        heap = [
            (rank, pos)
            for pos, rank in enumerate(self._ranks(word).tolist())
            if rank >= 0
        ]
        heapq.heapify(heap)
        # -1 marks positions removed by a merge, and the sentinel shared by both ends of the word.
        ids = [*word.tolist(), -1]
        pairs = self.pairs.to_numpy()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))

        def pair_at(pos: int) -> int:
            return -1 if ids[pos] < 0 else ids[pos] << _ID_BITS | ids[next_pos[pos]]

        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_at(pos) == pairs[rank]:
                ids[pos], ids[next_pos[pos]] = int(self.joined[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (pair := pair_at(changed_pos)) in self.pairs:
                        heapq.heappush(heap, (self.pairs.get_loc(pair), changed_pos))
        return [token_id for token_id in ids if token_id >= 0]

    def _ranks(self, ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each adjacent token pair, or -1 if no rule matches."""
        return self.pairs.get_indexer(ids[:-1] << _ID_BITS | ids[1:])
