"""Bucketing functions that generate keys such that near-duplicate lines share at least one.

- SimHash: each line's 64-bit fingerprint is split into six blocks, with one key per combination of
  three. By the pigeonhole principle, two lines share a key if at most three bits differ. Most near
  duplicates differ in more bits, so three further methods are used.
- Deletion neighbourhood: a very short line gets one key per way of deleting characters within the
  allowed edit distance. Two similar short lines always share such a variant.
- MinHash LSH: longer lines are keyed by MinHash bands of their character n-grams. Two lines with
  Jaccard similarity ``s`` collide with a probability of about ``1 - (1 - s**3) ** 32``.
- Position sampling: substitutions, such as OCR errors, change many n-grams but shift no characters.
  Each line is therefore also keyed by its length and its characters at 12 sampled positions. Two
  lines of equal length that match at a fraction ``s`` of their positions collide with a probability
  of about ``1 - (1 - s**12) ** 24``.

Each bucketing function takes a batch of normalised, non-empty lines.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np

from keyslice.llm.arrays import sizes_to_offsets, to_code_points, ranges, hash_integers
from keyslice.llm.texts import TextBatch

# Yields (line indices within the batch, key matrix with one row per index).
BucketKeyBatches = Iterator[tuple[np.ndarray, np.ndarray]]
BucketingFn = Callable[[TextBatch], BucketKeyBatches]

_BLOCKS, _AGREEING_BLOCKS = 6, 3
# Shorter words are too common to distinguish lines, so they are hashed together with the next word.
_MIN_INFORMATIVE_BYTES = 5
# Bands are processed in several passes to bound the shuffle space in use.
_BANDS = 32
_BANDS_PER_SEARCH = 16
_MINIMA_PER_BAND = 3
_NUM_BINS = _BANDS_PER_SEARCH * _MINIMA_PER_BAND
_EMPTY_BIN = 2**32 - 1
_SAMPLES, _PLACES_PER_SAMPLE = 24, 12
# A line within both limits has at most 1,160 deletion variants.
_SHORT_CHARS, _SHORT_EDITS = 19, 3
# Multipliers from the MurmurHash3 finaliser.
_HASH_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)


def max_short_line_length(percent: int) -> int:
    """Return the maximum length of lines bucketed by deletion variants (see ``remainders``)."""
    return max(
        n for n in range(_SHORT_CHARS + 1) if n * (100 - percent) // 100 <= _SHORT_EDITS
    )


def build_bucketing_functions(percent: int) -> list[BucketingFn]:
    """Return the bucketing functions for ``percent`` similarity, excluding ``remainders``."""
    seeds = range(_BANDS // _BANDS_PER_SEARCH)
    return [
        simhash_blocks,
        sampled_places,
        *(partial(gram_bands, percent, seed) for seed in seeds),
    ]


def simhashes(lines: TextBatch) -> np.ndarray:
    """Return each line's SimHash, in which every bit is the majority vote of its word hashes."""
    words = lines.words()
    hashes = lines.hashes(words.starts, words.sizes)
    offsets = sizes_to_offsets(words.counts)
    next_hashes = np.roll(hashes, -1)
    next_hashes[offsets[1:] - 1] = 0
    feature_hashes = np.where(
        words.sizes >= _MIN_INFORMATIVE_BYTES,
        hashes,
        hash_integers(3 * hashes + next_hashes),
    )
    # A single 64-bit sum counts the votes for one bit in both 32-bit halves.
    halves = np.zeros(2 * len(lines), np.uint32)
    thresholds = np.repeat(words.counts // 2, 2)
    for bit in range(32):
        votes = np.add.reduceat(
            (feature_hashes >> bit) & (2**32 + 1), offsets[:-1]
        ).view(np.uint32)
        halves |= (votes > thresholds).astype(np.uint32) << bit
    return halves.view(np.uint64)


def simhash_blocks(lines: TextBatch) -> BucketKeyBatches:
    """Key each line by every combination of three blocks of its SimHash."""
    block_combinations = combinations(range(_BLOCKS), _AGREEING_BLOCKS)
    mask_values = [
        sum(1 << bit for bit in range(64) if bit % _BLOCKS in blocks)
        for blocks in block_combinations
    ]
    masks = np.array(mask_values, np.uint64)
    yield np.arange(len(lines)), (simhashes(lines)[:, None] & masks) + hash_integers(
        masks
    )


def sampled_places(lines: TextBatch) -> BucketKeyBatches:
    """Key each line by its length and one randomly sampled character from each of 12 segments."""
    strings, lengths = _decode_lines(lines)
    code_points = to_code_points("".join(strings))
    starts = sizes_to_offsets(lengths)[:-1, None]
    rand = random.Random(0).random
    segments = range(_PLACES_PER_SAMPLE)
    fractions = np.array(
        [
            [(segment + rand()) / len(segments) for segment in segments]
            for _ in range(_SAMPLES)
        ]
    )
    keys = hash_integers(lengths[:, None] * _SAMPLES + np.arange(_SAMPLES))
    for fraction in fractions.T:
        keys = (
            keys * _HASH_MULTIPLIERS[0]
            + code_points[starts + (lengths[:, None] * fraction).astype(np.int64)]
        )
    yield np.arange(len(lines)), keys


def gram_bands(percent: int, seed: int, lines: TextBatch) -> BucketKeyBatches:
    """Key lines by n-gram MinHash bands if they can match a line above the short-line limit.

    Long lines share small n-grams by chance, so the n-gram size is log2 of the longer length in a
    pair. Each line is shingled at every size it may need as either the longer or the shorter line.
    """
    strings, lengths = _decode_lines(lines)
    min_len = np.maximum(lengths, max_short_line_length(percent) + 1)
    max_len = lengths * 100 // max(percent, 1)
    for ngram_size in range(int(max_len.max()).bit_length()):
        line_indices = np.flatnonzero(
            (min_len <= max_len)
            & (min_len < 2 << ngram_size)
            & (max_len >= 1 << ngram_size)
        )
        if len(line_indices):
            ngram_hashes, ngram_counts = _hash_char_ngrams(
                [strings[i].ljust(ngram_size) for i in line_indices.tolist()],
                ngram_size,
            )
            signatures = _one_permutation_minhash(
                ngram_hashes, ngram_counts, random.Random(seed * 64 + ngram_size)
            )
            yield line_indices, hash_integers(signatures).reshape(
                len(line_indices), _MINIMA_PER_BAND, -1
            ).sum(axis=1)


def remainders(percent: int, lines: TextBatch) -> BucketKeyBatches:
    """Key short lines by every variant produced by up to the allowed number of deletions."""
    strings, lengths = _decode_lines(lines)
    for length in np.unique(lengths).tolist():
        line_indices = np.flatnonzero(lengths == length)
        code_points = to_code_points("".join(strings[i] for i in line_indices)).reshape(
            -1, length
        )
        for variant_length in range(
            length - length * (100 - percent) // 100, length + 1
        ):
            kept_positions = np.array(
                list(combinations(range(length), variant_length)), np.int64
            )
            weights = np.zeros((len(kept_positions), length), np.uint64)
            np.put_along_axis(
                weights,
                kept_positions,
                hash_integers(np.arange(1, variant_length + 1)),
                axis=1,
            )
            keys = np.sort((code_points + 1) @ weights.T, axis=1)
            is_distinct = np.diff(keys, axis=1, prepend=~keys[:, :1]) != 0
            yield np.repeat(line_indices, is_distinct.sum(axis=1)), keys[is_distinct][
                :, None
            ]


def _decode_lines(lines: TextBatch) -> tuple[list[str], np.ndarray]:
    strings = lines.raw.decode().split("\n")[:-1]
    return strings, np.fromiter(map(len, strings), np.int64, len(strings))


def _hash_char_ngrams(
    strings: Sequence[str], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all character n-grams and the n-gram count of each string."""
    code_points = to_code_points("".join(strings))
    lengths = np.fromiter(map(len, strings), np.int64)
    ngram_hashes = np.zeros(len(code_points) - ngram_size + 1, np.uint32)
    ngram_counts = lengths - ngram_size + 1
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIERS[0]
        ngram_hashes += code_points[offset : offset + len(ngram_hashes)]
    return (
        ngram_hashes[ranges(sizes_to_offsets(lengths)[:-1], ngram_counts)],
        ngram_counts,
    )


def _one_permutation_minhash(
    ngrams: np.ndarray, ngram_counts: np.ndarray, rng: random.Random
) -> np.ndarray:
    """Hash each line's n-grams into bins and return the minimum hash in each bin.

    This needs only one hash per n-gram for the whole signature. Lines with empty bins are rehashed
    with a new salt to fill them (densification). All lines use the same sequence of salts.
    """
    signatures = np.full((len(ngram_counts), _NUM_BINS), _EMPTY_BIN, np.uint32)
    pending = np.arange(len(ngram_counts))
    while len(pending):
        hashes = ngrams ^ rng.getrandbits(32)
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> 16
        bin_minima = np.full(len(pending) * _NUM_BINS, _EMPTY_BIN, np.uint32)
        bin_offsets = np.repeat(np.arange(0, len(bin_minima), _NUM_BINS), ngram_counts)
        np.minimum.at(
            bin_minima, bin_offsets + ((hashes & 0xFFFF) * _NUM_BINS >> 16), hashes
        )
        current = signatures[pending]
        signatures[pending] = current = np.where(
            current == _EMPTY_BIN, bin_minima.reshape(current.shape), current
        )
        has_empty_bin = (current == _EMPTY_BIN).any(axis=1)
        ngrams = ngrams[np.repeat(has_empty_bin, ngram_counts)]
        ngram_counts = ngram_counts[has_empty_bin]
        pending = pending[has_empty_bin]
    return signatures
