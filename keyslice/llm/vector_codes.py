"""Product quantization: compress vectors to one byte per subvector using k-means codebooks.

Each vector is scaled to integers and split into equal-width subvectors ("parts"), and each
subvector is replaced by the index of the nearest centroid ("entry") in its subspace's codebook.
A k-means round is a single pass that shuffles no vectors: it reads the subvectors with their
distance bounds (see ``entry_bounds``) and writes them back with updated bounds and each task's
partial sums per centroid. Only those sums are aggregated and collected. All arithmetic is on
integers, so the result does not depend on partitioning, and losing an executor only reruns its tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from keyslice.llm.entry_bounds import (
    MAX_NORM,
    DistanceBounds,
    adapt_bound_count,
    initial_bound_count,
)
from keyslice.llm.rows import unwrap_rows
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.vectors import (
    sum_arrays_elementwise,
    to_list_array,
    as_matrix,
    to_binary_records,
    from_binary_records,
    filter_finite_vectors,
)

_STATE_SCHEMA = (
    "parts binary, closest binary, upper binary, lower binary, tally array<long>"
)
_CODES_SCHEMA = "code binary, errors array<long>"


@dataclass(frozen=True)
class Codebooks:
    """Centroids (``entries``) of shape (n_parts, n_entries, width) and the quantization ``scale``."""

    entries: np.ndarray
    scale: int

    def encode(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Encode new vectors, adding ``code`` and ``error`` as defined in ``compress_vectors``."""

        @arrow_udf(_CODES_SCHEMA)
        def encode_batch(values: pa.Array) -> pa.Array:
            subvectors = self.cut(values)
            bounds = [
                DistanceBounds.search(*args, b=1)
                for args in zip(subvectors, self.entries)
            ]
            return pa.record_batch(
                _assign_codes(subvectors, self.entries, bounds)
            ).to_struct_array()

        valid_df = filter_finite_vectors(vectors, column)
        encoded_df = valid_df.select(
            struct("*").alias("row"), encode_batch(column).alias("found")
        )
        return _with_codes(encoded_df.select("row", "found.*"))

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a code. Returns null for a null code."""

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            n_parts = len(self.entries)
            indices = from_binary_records(
                codes.fill_null(bytes(n_parts)), "u1", n_parts
            )
            centroids = self.entries[np.arange(n_parts), indices]
            return to_list_array(centroids.reshape(len(codes), -1) / self.scale)

        return when(isnotnull(code), decode_batch(code))

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Scale and split vectors into integer subvectors of shape (n_parts, n_vectors, width)."""
        n_parts, _, width = self.entries.shape
        scaled = np.floor(as_matrix(vectors, n_parts * width) * self.scale)
        if np.any(np.linalg.norm(scaled, axis=1) > MAX_NORM):
            raise ValueError(
                f"a vector is too long for exact distances at scale {self.scale}"
            )
        return (
            scaled.astype(np.int64).reshape(len(vectors), n_parts, width).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class RoundReport:
    """Assignments in a round resolved by bounds alone, among the ``b`` closest, or by full search."""

    b: int
    n_settled: int
    n_verified: int
    n_searched: int


@dataclass(frozen=True)
class CompressedVectors:
    """The encoded rows, the codebooks needed to decode them, and per-round search statistics."""

    codes: DataFrame
    codebooks: Codebooks
    rounds: tuple[RoundReport, ...]


def compress_vectors(
    vectors: DataFrame,
    column: str = "embedding",
    id_column: str = "vec_id",
    *,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> CompressedVectors:
    """Train one codebook per subspace on all vectors, and replace each vector with its code.

    Each component ``x`` is quantized to ``floor(scale * x)``. The codebooks are initialized from
    the vectors with the smallest ids. Each round assigns every subvector to its nearest centroid,
    breaking ties by lowest index, and updates each centroid to the floored mean of its subvectors.
    The centroid of an empty cluster is unchanged.

    ``column`` is replaced by ``code`` (one byte per subvector) and ``error`` (the sum of squared
    distances to the final centroids). Existing columns with those names are overwritten. Other
    columns pass through and are rewritten in every round, so select only the ones you need.

    Rows whose vector is null or contains a null or non-finite component are dropped. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. Duplicate rows are
    all counted. Null ids sort last, and ties on id are ordered by vector. With fewer vectors than
    ``n_entries``, there is one centroid per vector. Empty input gives empty output.

    Raises:
        ValueError: if a centroid index would not fit in a byte. Also raised inside a task if the
            norm of a scaled vector exceeds 1.5e9, since its distances would overflow 64 bits.
    """
    if not (1 <= n_entries <= 256 and n_parts >= 1 and rounds >= 0):
        raise ValueError(
            "a code needs at least one part, and 1 to 256 entries for each"
        )
    row_without_vector = struct("*").withField(column, lit(False))
    state_df = filter_finite_vectors(vectors, column).select(
        row_without_vector.alias("row"), col(column).alias("vector")
    )
    codebooks = _init_codebooks(state_df, id_column, n_parts, n_entries, scale)
    n_entries = codebooks.entries.shape[1]
    step = _AssignmentPass(codebooks, None, initial_bound_count(n_entries))
    reports = []
    stored = None
    with ScratchSpace(vectors.sparkSession, "vector-codes") as scratch:
        for _ in range(rounds if n_entries else 0):
            stored = scratch.store(step.with_bounds(state_df), replacing=stored)
            state_df = stored.df.where("parts IS NOT NULL").drop("tally")
            step, report = step.following(
                sum_arrays_elementwise(stored.df, col("tally"))
            )
            reports.append(report)
        encoded_df = scratch.keep(step.with_codes(state_df)).df
    return CompressedVectors(
        _with_codes(encoded_df).drop(column), step.books, tuple(reports)
    )


@dataclass(frozen=True)
class _AssignmentPass:
    """One k-means assignment pass. ``before`` holds the previous pass's centroids, if any."""

    books: Codebooks
    before: np.ndarray | None
    b: int

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Return the rows with subvectors and updated bounds, plus one ``tally`` row per task."""
        return df.mapInArrow(
            self._bounds_and_tally, _schema_with_row(df, _STATE_SCHEMA)
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Return the rows with their ``code`` and per-subvector ``errors``."""

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                subvectors, bounds, _ = self._assign(batch)
                codes = _assign_codes(subvectors, self.books.entries, bounds)
                yield pa.record_batch({"row": batch["row"]} | codes)

        return df.mapInArrow(encode_batches, _schema_with_row(df, _CODES_SCHEMA))

    def following(self, tally: list[int]) -> tuple[_AssignmentPass, RoundReport]:
        """Update the centroids and ``b`` from the summed tallies; return the next pass and a report."""
        centroids = self.books.entries
        failure_histogram, totals = np.split(np.array(tally, np.int64), [self.b + 1])
        sums, counts = np.split(totals.reshape(*centroids.shape[:2], -1), [-1], axis=2)
        new_centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        next_b = (
            self.b
            if self.before is None
            else adapt_bound_count(failure_histogram, centroids.shape[1])
        )
        n_settled, *verified_counts, n_searched = failure_histogram.tolist()
        report = RoundReport(self.b, n_settled, sum(verified_counts), n_searched)
        return (
            _AssignmentPass(
                replace(self.books, entries=new_centroids), centroids, next_b
            ),
            report,
        )

    def _bounds_and_tally(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = self.books.entries.shape
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        failure_histogram = np.zeros(self.b + 1, np.int64)
        state = None
        for batch in batches:
            subvectors, bounds, n_failed = self._assign(batch)
            failure_histogram += np.bincount(n_failed.ravel(), minlength=self.b + 1)
            for part_totals, points, part_bounds in zip(totals, subvectors, bounds):
                points_with_count = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
                np.add.at(part_totals, part_bounds.closest[:, 0], points_with_count)
            state = pa.record_batch(
                {
                    "row": batch["row"],
                    "parts": to_binary_records(subvectors.swapaxes(0, 1), "<i4"),
                    "closest": to_binary_records(
                        np.stack([bound.closest for bound in bounds], 1), "u1"
                    ),
                    "upper": to_binary_records(
                        np.stack([bound.upper for bound in bounds], 1), "<u4"
                    ),
                    "lower": to_binary_records(
                        np.stack([bound.lower for bound in bounds], 1), "<u4"
                    ),
                    "tally": pa.nulls(len(batch), pa.list_(pa.int64())),
                }
            )
            yield state
        if state is not None:
            yield pa.RecordBatch.from_pylist(
                [{"tally": np.append(failure_histogram, totals)}], state.schema
            )

    def _assign(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, list[DistanceBounds], np.ndarray]:
        """Return a batch's subvectors, bounds and failed-bound counts, each indexed by subspace."""
        centroids = self.books.entries
        if self.before is None:
            subvectors = self.books.cut(batch["vector"])
            bounds = [
                DistanceBounds.search(*args, self.b)
                for args in zip(subvectors, centroids)
            ]
            return subvectors, bounds, np.full(subvectors.shape[:2], self.b)

        def unpack_column(name: str, dtype: str, *shape: int) -> np.ndarray:
            values = from_binary_records(batch[name], dtype, len(centroids), *shape)
            return np.ascontiguousarray(values.swapaxes(0, 1), np.int64)

        subvectors = unpack_column("parts", "<i4", centroids.shape[2])
        stored_bounds = zip(
            unpack_column("closest", "u1", -1),
            unpack_column("upper", "<u4"),
            unpack_column("lower", "<u4", -1),
        )
        bounds = [DistanceBounds(*args).resized(self.b) for args in stored_bounds]
        n_failed = [
            bound.follow(*args)
            for bound, *args in zip(bounds, subvectors, self.before, centroids)
        ]
        return subvectors, bounds, np.array(n_failed)


def _init_codebooks(
    df: DataFrame, id_column: str, n_parts: int, n_entries: int, scale: int
) -> Codebooks:
    max_length = df.agg(F.max(size("vector"))).first()[0] or 0
    empty_codebooks = Codebooks(
        np.zeros((n_parts, 0, math.ceil(max_length / n_parts)), np.int64), scale
    )
    seed_df = df.orderBy(col("row")[id_column].asc_nulls_last(), "vector").limit(
        n_entries
    )
    seeds = [row.vector for row in seed_df.select("vector").collect()]
    return replace(
        empty_codebooks,
        entries=empty_codebooks.cut(pa.array(seeds, pa.list_(pa.float64()))),
    )


def _assign_codes(
    subvectors: np.ndarray, centroids: np.ndarray, bounds: list[DistanceBounds]
) -> dict[str, pa.Array]:
    errors = [
        bound.errors(*args) for bound, *args in zip(bounds, subvectors, centroids)
    ]
    nearest = [bound.closest[:, 0] for bound in bounds]
    return {
        "code": to_binary_records(np.stack(nearest, 1), "u1"),
        "errors": to_list_array(np.stack(errors, 1)),
    }


def _with_codes(encoded_df: DataFrame) -> DataFrame:
    return unwrap_rows(
        encoded_df,
        "code",
        error=expr("aggregate(errors, 0L, (sum, part) -> sum + part)"),
    )


def _schema_with_row(df: DataFrame, schema: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(schema)]).toNullable()
