"""Byte-level BPE with a pretrained vocabulary, encoding each distinct word once per batch."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from keyslice.llm.arrays import sizes_to_offsets, batch_slices, ranges

# The pre-tokenization pattern used by byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No match spans a visible character and a following space, so texts can be split there into pieces
# that are encoded independently. No piece can contain this string, which makes it a safe separator.
_PIECE_SEPARATOR = "! !"
_PIECES_PER_BATCH = 2**16


def load_encoding(path: str) -> tiktoken.Encoding:
    """Load a local ``.tiktoken`` file, using the first id after its tokens as the end-of-text id."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {_PIECE_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        Path(path).name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_texts(
    encoding: tiktoken.Encoding, texts: Sequence[bytes]
) -> Iterator[np.ndarray]:
    """Yield the token ids of each text, followed by the end-of-text id.

    Nothing in a text is treated as a special token. Invalid UTF-8 becomes replacement characters.
    """
    raw = b"".join(texts)
    end_id = encoding.max_token_value
    text_offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    piece_offsets = _piece_bounds(np.frombuffer(raw, np.uint8), text_offsets)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(raw)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    distinct_pieces = _PIECE_SEPARATOR.encode().join(
        [*pieces.dictionary.to_numpy(False), b""]
    )
    token_ids = encoding.encode_to_numpy(
        distinct_pieces.decode(errors="replace"), allowed_special="all"
    )
    piece_ends = np.flatnonzero(token_ids == end_id)
    n_tokens = np.diff(piece_ends, prepend=-1) - 1

    piece_ids = pieces.indices.to_numpy()
    text_piece_offsets = np.searchsorted(piece_offsets, text_offsets)
    for text_slice in batch_slices(np.diff(text_piece_offsets), _PIECES_PER_BATCH):
        batch_offsets = text_piece_offsets[text_slice.start : text_slice.stop + 1]
        batch_pieces = piece_ids[batch_offsets[0] : batch_offsets[-1]]
        text_ends = sizes_to_offsets(n_tokens[batch_pieces])[
            batch_offsets[1:] - batch_offsets[0]
        ]
        tokens = np.insert(
            token_ids[
                ranges(
                    piece_ends[batch_pieces] - n_tokens[batch_pieces],
                    n_tokens[batch_pieces],
                )
            ],
            text_ends,
            end_id,
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(tokens == end_id) + 1).tolist()]
        ):
            yield tokens[start:end]


def _piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
