"""Batches of texts stored as one UTF-8 buffer, so that word-level operations can be vectorized."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from keyslice.llm.arrays import (
    sizes_to_offsets,
    sliding_int64_view,
    sizes_to_segment_ids,
    ranges,
    hash_integers,
)


def byte_class(members: bytes) -> bytes:
    """Return a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(value in members for value in range(256))


WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(range(256)).translate(None, string.whitespace.encode())
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

NOT_SPACE = byte_class(_NOT_SPACE)
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
STARTS_WORD_CHARACTER = byte_class(_NOT_SPACE.translate(None, _CONTINUATION_BYTES))
_CONTINUES_CHARACTER = byte_class(_CONTINUATION_BYTES)

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of the words in a batch, and the word count of each text."""

    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each word."""
        return self.starts + self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_segment_ids(self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer, each followed by a newline.

    Attributes:
        raw: The buffer, padded so that eight bytes can be read from any position in a text.
        bounds: The start offset of each text, followed by the offset after the last newline.
    """

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextBatch:
        """Build a batch from a sequence of byte strings."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(b"\n".join([*texts, b" " * 8]), sizes_to_offsets(sizes + 1))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds) - 1

    def each(self) -> list[bytes]:
        """Return the texts as a list of byte strings."""
        return [
            self.raw[start : end - 1]
            for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, preserving all byte offsets."""
        return TextBatch(self.raw.lower(), self.bounds)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.raw.translate(table), bool, self.bounds[-1])

    def count(self, table: bytes) -> np.ndarray:
        """Count each text's bytes that match a ``byte_class`` table, which must exclude newline."""
        return np.add.reduceat(self.flags(table), self.bounds[:-1], dtype=np.int32)

    def words(self, table: bytes = NOT_SPACE) -> WordSpans:
        """Find maximal runs of bytes that match a ``byte_class`` table, which must exclude newline."""
        edges = np.flatnonzero(np.diff(self.flags(table), prepend=False))
        starts = edges[0::2].copy()
        return WordSpans(
            starts, edges[1::2] - starts, np.diff(np.searchsorted(starts, self.bounds))
        )

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans may have any length."""
        int64_view = sliding_int64_view(self.raw)
        hashes = hash_integers(
            int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        hashes += sizes.astype(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        chunks = (
            int64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
        )
        np.add.at(hashes, span_ids, hash_integers(chunks + hash_integers(offsets)))
        return hashes

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within their texts."""
        continuations = np.flatnonzero(self.flags(_CONTINUES_CHARACTER))
        text_starts = self.bounds[text_indices]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_continuations


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash the windows of ``widths`` words that begin at the word indices ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(widths, initial=0) if len(starts) else 0):
        next_hashes = word_hashes.take(starts + offset, mode="clip")
        combined = np.where(
            offset < widths, hash_integers(combined + next_hashes), combined
        )
    return combined
