"""NumPy helpers for ragged arrays, stored as contiguous segments of one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom unsigned 64-bit values, without collisions."""
    hashes = values.astype(np.uint64)
    # Shifts and multipliers from the SplitMix64 finalizer.
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def sliding_int64_view(buffer: bytes, byte_order: str = "<") -> np.ndarray:
    """View ``buffer`` as overlapping unsigned 64-bit integers, one per byte offset."""
    return np.ndarray(len(buffer) - 7, f"{byte_order}u8", buffer, strides=(1,))


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(
    mask: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each maximal run of true values within a segment."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (segment_ids[1:] == segment_ids[:-1])
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def spans_to_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive batches of total size at most ``limit``. Larger items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def build_struct_lists(
    n_lists: int, segment_ids: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group field arrays into one list of structs per segment. ``segment_ids`` must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(n_lists + 1)), structs
    )


def build_id_lists(
    ids: np.ndarray, sizes: np.ndarray, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Split a flat array of IDs into int32 lists of the given sizes."""
    null_mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), ids.astype(np.int32), mask=null_mask
    )


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, as in ``sizes_to_offsets``."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def merge_by_indices(
    indices: Sequence[np.ndarray], chunks: Sequence[pa.Array]
) -> pa.Array:
    """Merge separately computed chunks into one array, given each value's output index."""
    target_indices = np.concatenate(indices)
    source_indices = np.empty_like(target_indices)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays(chunks).take(source_indices)
