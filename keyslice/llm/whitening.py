"""PCA whitening: project embeddings so that their leading components have identity covariance.

The components are computed by ``lanczos``, with one pass over the centred rows per iteration. The
covariance matrix is never materialized, no input vectors are shuffled, and each task emits one
vector per pass. Rows are first written to shared storage as dense blocks, the only data a pass reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, col, expr, struct

from keyslice.functions.literals import nested_literal
from keyslice.llm.lanczos import top_singular_vectors
from keyslice.llm.rows import unwrap_rows
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.vectors import (
    sum_arrays_elementwise,
    to_list_array,
    as_matrix,
    filter_finite_vectors,
)

# Keep blocks small because Spark reads thousands of them per batch.
_BLOCK_VALUES = 2**11


@dataclass(frozen=True)
class ShiftedMean:
    """A mean stored as an input vector plus a shift, to preserve precision under large offsets."""

    origin: np.ndarray
    shift: np.ndarray

    def subtract_from(self, rows: np.ndarray) -> np.ndarray:
        """Return the centred rows."""
        return rows - self.origin - self.shift


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``n`` vectors, using the population covariance (divisor ``n``).

    Attributes:
        components: Unit eigenvectors of the covariance, one per row, by descending eigenvalue.
        variances: The corresponding eigenvalues.
        total_variance: The trace of the covariance.
    """

    n: int
    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", n_components: int = 32
) -> WhiteningModel:
    """Compute the leading principal components of all vectors, to double precision.

    Rows whose vector is null or contains a null or non-finite value are dropped, shorter vectors
    are zero-padded, and duplicate rows are all counted. Zero-variance directions cannot be
    whitened, so rank-deficient input may give fewer components, and empty input gives none.
    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if n_components < 1:
        raise ValueError("at least one component must be asked for")
    with ScratchSpace(vectors.sparkSession, "whitening") as scratch:
        matrix = _CentredRowMatrix(
            filter_finite_vectors(vectors, column), column, scratch
        )
        sum_of_squares = float(matrix.total(lambda block: np.sum(block**2)).sum())
        eigenvalues, components = top_singular_vectors(
            matrix.products, matrix.width, sum_of_squares, n_components
        )
    divisor = max(matrix.n, 1)
    return WhiteningModel(
        matrix.n,
        matrix.centre,
        components,
        eigenvalues / divisor,
        sum_of_squares / divisor,
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace ``whitened``: the centred vector's PCA projection, scaled to unit variance.

    Rows are dropped and padded as in ``fit_whitening``, then projected without a shuffle.
    """
    centre = model.centre
    projection = model.components.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(values: pa.Array) -> pa.Array:
        return to_list_array(
            centre.subtract_from(as_matrix(values, len(projection))) @ projection
        )

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for each filter on its result.
    whitened = project.asNondeterministic()(column)
    return filter_finite_vectors(vectors, column).withColumn("whitened", whitened)


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the largest absolute entry of the covariance minus the identity, or 0 if empty."""
    with ScratchSpace(vectors.sparkSession, "whitened") as scratch:
        matrix = _CentredRowMatrix(vectors, column, scratch)
        scatter = matrix.total(lambda block: block.T @ block).reshape(
            matrix.width, matrix.width
        )
    return float(
        np.abs(scatter / max(matrix.n, 1) - np.eye(matrix.width)).max(initial=0)
    )


def with_deviations(vectors: DataFrame, column: str) -> DataFrame:
    """Add or replace ``deviation``: each integer vector's exact scaled squared distance to the mean.

    For ``n`` vectors, this is the sum of ``(n * x - S) ** 2`` over all dimensions, where ``S`` is
    the dimension's total. It is null on 64-bit overflow. Shorter vectors are zero-padded.
    """
    n, *sums = sum_arrays_elementwise(vectors, array_prepend(column, 1)) or [0]
    wrapped_df = vectors.select(struct("*").alias("row"), col(column).alias("vector"))
    diffs_sql = f"zip_with(vector, sums, (x, s) -> try_subtract(try_multiply({n}L, nvl(x, 0)), s))"
    deviation_sql = (
        f"aggregate({diffs_sql}, 0L, (total, d) -> try_add(total, try_multiply(d, d)))"
    )
    with_sums_df = wrapped_df.withColumn("sums", nested_literal(sums, "array<long>"))
    return unwrap_rows(with_sums_df, deviation=expr(deviation_sql))


class _CentredRowMatrix:
    """A distributed ``n`` by ``width`` matrix of mean-centred vectors."""

    def __init__(self, df: DataFrame, column: str, scratch: ScratchSpace) -> None:
        vectors = df.select(col(column).alias("vector"))
        self.n, width, min_vector = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)", "min(vector)"
        ).first()
        self.width = width

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = as_matrix(batch["vector"], width)
                blocks = np.array_split(
                    rows, min(len(rows), rows.size // _BLOCK_VALUES + 1)
                )
                yield pa.record_batch({"block": [block.tobytes() for block in blocks]})

        self._blocks = scratch.store(vectors.mapInArrow(pack_blocks, "block binary")).df
        origin = as_matrix(pa.array([min_vector or []], pa.list_(pa.float64())), width)[
            0
        ]
        self.centre = ShiftedMean(origin, np.zeros(width))
        self.centre = ShiftedMean(
            origin, self.total(lambda block: block.sum(axis=0)) / max(self.n, 1)
        )

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to each centred block in one pass and return the flattened sum."""
        centre, width = self.centre, self.width
        if not width:
            return np.zeros(0)

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                np.frombuffer(b"".join(batch["block"].to_pylist())) for batch in batches
            )
            total = sum(
                block_fn(centre.subtract_from(block.reshape(-1, width)))
                for block in blocks
            )
            yield pa.record_batch({"total": [np.ravel(total).astype(np.float64)]})

        return np.array(
            sum_arrays_elementwise(
                self._blocks.mapInArrow(sum_partition, "total array<double>"),
                col("total"),
            )
        )

    def products(self, w: np.ndarray) -> tuple[np.ndarray, float]:
        """Compute ``u = X @ w`` on the executors and return ``X.T @ u`` and ``u.T @ u``."""

        def multiply(block: np.ndarray) -> np.ndarray:
            u = block @ w
            return np.append(u @ block, u @ u)

        totals = self.total(multiply)
        return totals[:-1], float(totals[-1])
