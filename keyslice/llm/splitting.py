"""Pre-tokenize batches of texts into the words that a tokenizer's merge rules operate on.

The tokenizer's own normalizer and pre-tokenizer define the words, down to the Unicode tables they
use, but they are slow. Each text is therefore first split into *pieces* at guaranteed word
boundaries, and the pieces are deduplicated. A piece that is a plain run of letters is already one
word and takes a fast path. Only the other pieces are passed to the tokenizer, once per batch.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from keyslice.llm.arrays import sizes_to_offsets, merge_by_indices, ranges
from keyslice.llm.texts import byte_class

# Prefix for added tokens, such as the end-of-text token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    n for n in range(256) if not chr(n).isprintable() or chr(n) == " "
]
BYTE_TO_UNICODE = [
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
]
_TO_LATIN_1 = {ord(char): n for n, char in enumerate(BYTE_TO_UNICODE)}

# Scripts in which no letter composes with the preceding one: Latin, Greek, Cyrillic, kana and Han.
_PLAIN_SCRIPTS = (range(0xC0, 0x250), range(0x370, 0x530), range(0x3041, 0xA000))

_SPACE = byte_class(b" ")
_VISIBLE = byte_class(bytes(range(ord("!"), ord("~") + 1)))
_LETTER = byte_class(string.ascii_letters.encode())
_DELIMITER = byte_class(b'.,;:!?\n"#$%&()*+/=@')

_PROBE_TEXT = "It's  WE'LL a.b, McCoy's 1234 x!?\n\n\ty.\n z  \n é. Été (q) 'd 3.5 ..w u.\nV a#b c/d"


def token_to_bytes(token: str) -> bytes:
    """Decode a token written in a byte-level vocabulary's alphabet to raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


@dataclass(frozen=True)
class PreTokenizedTexts:
    """A batch of texts as dictionary-encoded words.

    Attributes:
        distinct: The distinct words.
        numbers: The index into ``distinct`` of each word in the batch, in order.
        bounds: The start offset of each text in ``numbers``, followed by the final end offset.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """A tokenizer's normalizer and pre-tokenizer, with a fast path for plain runs of letters.

    Attributes:
        added: Pattern matching the added tokens, which are extracted before any other step.
        plain_piece: Pattern matching an entire piece that is a single word.
    """

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    added: re.Pattern
    plain_piece: str = ""
    lowers: bool = False
    drops_space: bool = False

    @classmethod
    def of(
        cls,
        normalizer: Normalizer | None,
        pre_tokenizer: PreTokenizer,
        added_tokens: list[str],
    ) -> Splitter:
        """Build a splitter by probing how the tokenizer handles letters.

        Raises:
            ValueError: if the tokenizer's words or added tokens cross piece boundaries.
        """
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        reference = cls(
            normalizer, pre_tokenizer, re.compile(f"({added_pattern or '(?!)'})")
        )
        candidates = map(chr, chain(*_PLAIN_SCRIPTS))
        letters = "".join(
            c for c in candidates if reference.words_of(f"a{c}") == [f"a{c}".encode()]
        )
        sample = b"".join(reference.words_of(" Ab"))
        splitter = replace(
            reference,
            plain_piece=rf"\A ?[A-Za-z{_to_char_class_ranges(letters)}]+\z",
            lowers=sample.islower(),
            drops_space=b" " not in sample,
        )
        probe = _PROBE_TEXT + "x".join(added_tokens)
        actual = splitter.split([probe.encode()])
        if actual.distinct.take(actual.numbers).to_pylist() != reference.words_of(
            probe
        ):
            raise ValueError(
                "this tokenizer's words do not end at spaces and punctuation"
            )
        return splitter

    def words_of(self, text: str) -> list[bytes]:
        """Split one text into words using the tokenizer's own normalizer and pre-tokenizer."""
        words = []
        for i, part in enumerate(self.added.split(text)):
            if i % 2:
                words.append(ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                pre_tokens = self.pre_tokenizer.pre_tokenize_str(normalized)
                words.extend(token_to_bytes(word) for word, _ in pre_tokens if word)
        return words

    def split(self, texts: list[bytes]) -> PreTokenizedTexts:
        """Split a batch of texts into words. Invalid UTF-8 becomes replacement characters."""
        raw = b"".join(texts)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        piece_offsets = _piece_bounds(raw, text_offsets)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(raw)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        piece_words = self._words_of_pieces(pieces.dictionary)
        piece_ids = pieces.indices.to_numpy()
        words = piece_words.flatten().dictionary_encode()
        word_offsets = piece_words.offsets.to_numpy()
        word_counts = np.diff(word_offsets)[piece_ids]
        word_ids = words.indices.to_numpy()[
            ranges(word_offsets[piece_ids], word_counts)
        ]
        text_word_offsets = sizes_to_offsets(word_counts)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return PreTokenizedTexts(words.dictionary, word_ids, text_word_offsets)

    def _words_of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(pieces, self.plain_piece).to_numpy(False)
        plain = pieces.filter(is_plain)
        plain = pc.ascii_lower(plain) if self.lowers else plain
        plain = pc.ascii_ltrim(plain, " ") if self.drops_space else plain
        plain_words = pa.ListArray.from_arrays(
            np.arange(len(plain) + 1), plain.cast(pa.large_binary())
        )
        fallback_pieces = (
            pieces.filter(~is_plain).cast(pa.large_binary()).to_numpy(False)
        )
        fallback_words = [
            self.words_of(piece.decode(errors="replace")) for piece in fallback_pieces
        ]
        indices = [np.flatnonzero(is_plain), np.flatnonzero(~is_plain)]
        return merge_by_indices(
            indices, [plain_words, pa.array(fallback_words, plain_words.type)]
        )


def _piece_bounds(raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the piece boundaries.

    Splits between a visible character and a space, and between an ASCII letter and a delimiter.
    Also splits before a line that starts with an ASCII letter, unless more whitespace precedes it.
    """

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(raw.translate(table), bool)

    data = np.frombuffer(raw, np.uint8)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_visible = byte_mask(_VISIBLE).copy()
    # The only two-byte whitespace characters have the lead byte 0xC2.
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_letter = byte_mask(_LETTER)
    is_boundary[1:-1] = (
        is_visible[:-1] & byte_mask(_SPACE)[1:]
        | is_letter[:-1] & byte_mask(_DELIMITER)[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_char_class_ranges(chars: str) -> str:
    """Format characters in ascending order as the ranges of a regex character class."""
    code_points = np.array(list(map(ord, chars)), np.int64)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
