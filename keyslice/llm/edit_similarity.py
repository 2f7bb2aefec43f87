"""Exact, vectorized edit similarity checks for batches of line pairs.

A *diagonal* of the edit distance matrix contains the cells with a fixed offset between the two
lines. The diagonal-transition algorithm tracks only the furthest cell reached on each diagonal
after 0, 1, 2, ... edits, skipping matching characters at no cost. A pair at edit distance ``d``
therefore costs roughly its length plus ``d**2``.

This is expensive for dissimilar pairs. When many pairs remain unresolved after a few edits, a
bit-parallel algorithm instead computes the *band* of the matrix reachable within the edit limit,
64 cells at a time. Both algorithms give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from keyslice.llm.arrays import sizes_to_offsets, to_code_points
from keyslice.llm.rows import limit_arrow_batch_size

# End-of-line sentinels for each side. They are outside the Unicode range, so they never match.
_X_END, _Y_END = 0x110000, 0x110001
_COMPARISON_BATCH_SIZE = 2**18
# A strip of the edit distance matrix has one row per bit of a machine word.
_STRIP_ROWS = 64
# A pair switches to the banded algorithm after using about this fraction of its edit limit.
_PRE_BAND_FRACTION = 1 / 16
# Below this number of pairs, the diagonal-transition algorithm is faster.
_MIN_BANDS = 64


def keep_similar(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Keep rows where ``x`` and ``y`` are at least ``min_percent`` similar; drop both columns."""

    @arrow_udf("boolean")
    def is_similar(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return pa.array(are_similar(xs.to_pylist(), ys.to_pylist(), min_percent))

    limit_arrow_batch_size(pairs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not push it into the join that builds the pairs.
    return pairs.where(is_similar.asNondeterministic()("x", "y")).drop("x", "y")


def are_similar(xs: Sequence[str], ys: Sequence[str], min_percent: int) -> np.ndarray:
    """Flag pairs whose edit distance is at most ``100 - min_percent`` % of the longer length."""
    x = _EncodedLines(xs, _X_END)
    y = _EncodedLines(ys, _Y_END)
    max_edits = np.maximum(x.sizes, y.sizes) * (100 - min_percent) // 100
    end_diags = y.sizes - x.sizes
    is_similar = np.zeros(len(xs), bool)
    active = np.flatnonzero(np.abs(end_diags) <= max_edits)
    # Round up to a power of two so that pairs of similar length switch algorithms together.
    switch_at = 2 ** np.ceil(np.log2(np.maximum(max_edits * _PRE_BAND_FRACTION, 1)))
    alphabet = _Alphabet(x, y)
    # Number of characters of x consumed, per unresolved pair and diagonal.
    reach = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        rows = active[:, None]
        reach = np.minimum(reach, np.minimum(x.sizes[rows], y.sizes[rows] - diagonals))
        x_pos = x.starts[rows] + reach
        y_pos = y.starts[rows] + diagonals + reach
        reach += _count_matching_chars(
            x.points, x_pos.ravel(), y.points, y_pos.ravel()
        ).reshape(reach.shape)
        end_reach = reach[
            np.arange(len(active)), np.clip(end_diags[active] + edits, 0, 2 * edits)
        ]
        is_similar[active] = (np.abs(end_diags[active]) <= edits) & (
            end_reach == x.sizes[active]
        )
        is_pending = ~is_similar[active] & (max_edits[active] > edits)
        if (use_band := is_pending & (switch_at[active] == edits)).any():
            banded = active[use_band]
            is_similar[banded], is_pending[use_band] = _compare_banded(
                x, y, alphabet, banded, max_edits[banded]
            )
        active = active[is_pending]
        reach = _after_an_edit(reach[is_pending])
        edits = edits + 1
    return is_similar


class _EncodedLines:
    """The lines on one side of the pairs, concatenated into a single array of code points."""

    def __init__(self, lines: Sequence[str], end: int) -> None:
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1]
        self.points = to_code_points(" ".join([*lines, ""])).copy()
        self.points[self.starts + self.sizes] = end


class _Alphabet:
    """Both sides encoded as two digits per character, to keep lookup tables small in any script."""

    def __init__(self, x: _EncodedLines, y: _EncodedLines) -> None:
        is_present = np.zeros(_Y_END + 1, bool)
        is_present[x.points] = is_present[y.points] = True
        code_points = np.flatnonzero(is_present)
        digits = np.zeros((len(is_present), 2), np.uint16)
        self.base = math.isqrt(len(code_points)) + 1
        digits[code_points, 0], digits[code_points, 1] = np.divmod(
            np.arange(len(code_points)), self.base
        )
        self.x = digits.take(x.points, axis=0)
        self.y = digits.take(y.points, axis=0)


def _compare_banded(
    x: _EncodedLines,
    y: _EncodedLines,
    alphabet: _Alphabet,
    pair_ids: np.ndarray,
    max_edits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the banded comparison and return masks of the similar and the still unresolved pairs.

    Edit distance never decreases along a diagonal, so a pair is rejected as soon as the diagonal
    containing its final cell exceeds ``max_edits``.
    """
    end_diags = y.sizes[pair_ids] - x.sizes[pair_ids]
    # Moving to an adjacent diagonal costs one edit, as does each move back to the final diagonal.
    left_width = (max_edits - end_diags) // 2
    right_width = (max_edits + end_diags) // 2
    columns = np.arange(_STRIP_ROWS + max_edits.max())[:, None]
    # A band row is stored as its first cell plus deltas. It may begin before the start of y.
    first_cells = left_width.copy()
    deltas = np.where(columns < left_width, np.int8(-1), np.int8(1))
    is_similar = np.zeros(len(pair_ids), bool)
    active = np.arange(len(pair_ids))
    row = 0
    while len(active) >= _MIN_BANDS:
        active_ids = pair_ids[active]
        rows_left = x.sizes[active_ids] - row
        heights = np.minimum(rows_left, _STRIP_ROWS)
        x_pos = x.starts[active_ids] + row
        y_pos = y.starts[active_ids] + row - left_width[active]
        deltas = _advance_myers_strip(deltas, heights, alphabet, x_pos, y_pos)
        end_delta = (deltas * (columns < heights + right_width[active])).sum(axis=0)
        in_limit = first_cells[active] + heights + end_delta <= max_edits[active]
        is_similar[active], is_pending = in_limit & (rows_left == heights), in_limit & (
            rows_left > heights
        )
        first_cells[active] += _STRIP_ROWS + deltas[:_STRIP_ROWS].sum(axis=0)
        deltas = np.pad(
            deltas[_STRIP_ROWS:, is_pending],
            ((0, _STRIP_ROWS), (0, 0)),
            constant_values=1,
        )
        active = active[is_pending]
        row = row + _STRIP_ROWS
    return is_similar, np.isin(np.arange(len(pair_ids)), active)


def _advance_myers_strip(
    deltas: np.ndarray,
    heights: np.ndarray,
    alphabet: _Alphabet,
    x_pos: np.ndarray,
    y_pos: np.ndarray,
) -> np.ndarray:
    """Advance the horizontal ``deltas`` of each pair's matrix by ``heights`` rows.

    Uses Myers' bit-parallel algorithm: each column of the strip is stored as two bit vectors,
    ``vp`` and ``vn``, which mark its positive and negative vertical deltas.
    """
    # For each pair and digit position, map each digit value to a bitmask of the rows containing it.
    table_offsets = np.arange(2 * len(x_pos)).reshape(-1, 2) * alphabet.base
    masks = np.zeros(table_offsets.size * alphabet.base, np.uint64)
    for row in range(heights.max()):
        masks[
            table_offsets + alphabet.x.take(x_pos + row, axis=0, mode="clip")
        ] |= np.uint64(1 << row)

    pos_deltas = np.greater(deltas, 0, order="C")
    neg_deltas = np.less(deltas, 0, order="C")
    last_row_bit = 1 << (heights - 1).astype(np.uint64)
    vn = np.zeros(len(x_pos), np.uint64)
    vp = ~vn
    for column, (hp_carry, hn_carry) in enumerate(zip(pos_deltas, neg_deltas)):
        high, low = masks.take(
            table_offsets + alphabet.y.take(y_pos + column, axis=0, mode="clip")
        ).T
        eq = high & low | hn_carry
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        hp_shifted = hp << 1 | hp_carry
        hn_shifted = hn << 1 | hn_carry
        vp = hn_shifted | ~(d0 | hp_shifted)
        vn = hp_shifted & d0
        hp_carry[:], hn_carry[:] = hp & last_row_bit, hn & last_row_bit
    return pos_deltas.view(np.int8) - neg_deltas.view(np.int8)


def _after_an_edit(reach: np.ndarray) -> np.ndarray:
    """Extend ``reach`` by the best deletion, substitution or insertion; add a diagonal per side."""
    next_reach = np.zeros((len(reach), reach.shape[1] + 2), np.int64)
    deletion = next_reach[:, :-2]
    substitution = next_reach[:, 1:-1]
    insertion = next_reach[:, 2:]
    insertion[:], advanced = reach, reach + 1
    np.maximum(substitution, advanced, out=substitution)
    np.maximum(deletion, advanced, out=deletion)
    return next_reach


def _count_matching_chars(
    x: np.ndarray, x_pos: np.ndarray, y: np.ndarray, y_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, using a growing lookahead."""
    lengths = (x.take(x_pos, mode="clip") == y.take(y_pos, mode="clip")).astype(
        np.int64
    )
    active, stride = np.flatnonzero(lengths), 1
    while len(active):
        stride = max(1, min(4 * stride, _COMPARISON_BATCH_SIZE // len(active)))
        rows = active[:, None]
        offsets = lengths[rows] + np.arange(stride)
        mismatches = x.take(x_pos[rows] + offsets, mode="clip") != y.take(
            y_pos[rows] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return lengths
