"""Tests comparing Lanczos bidiagonalization and whitening to dense eigendecompositions."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyslice.llm import jobs
from keyslice.llm.lanczos import top_singular_vectors
from keyslice.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    with_deviations,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    INVALID_VECTORS,
    assert_passes_columns_through,
    embeddings,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, rows, table

SPECTRA = {
    "flat": np.linspace(1.05, 1, 64),
    "steep": np.geomspace(1, 1e-9, 64),
    "flat, then nothing": np.append(np.linspace(1.01, 1, 50), np.zeros(14)),
    "low rank": np.append([5, 3, 1], np.zeros(61)),
    "repeated": np.repeat([4.0, 2, 1, 0.5], 16),
    "all equal": np.ones(64),
    "one outlier": np.append(1e4, np.linspace(2, 1, 63)),
}


def compute_singular_vectors(singular_values, n_components, seed=0):
    """Decompose a matrix with the given singular values, and count the passes over it."""
    rng, passes = np.random.default_rng(seed), []
    dim = len(singular_values)
    left, right = (np.linalg.qr(rng.normal(size=(n, dim)))[0] for n in (300, dim))
    matrix = left * singular_values @ right.T

    def compute_products(w):
        passes.append(u := matrix @ w)
        return u @ matrix, u @ u

    return (
        matrix,
        *top_singular_vectors(compute_products, dim, np.sum(matrix**2), n_components),
        len(passes),
    )


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("values", SPECTRA.values(), ids=SPECTRA)
def test_singular_vectors_are_accurate_across_spectra(values, seed):
    matrix, eigenvalues, vectors, n_passes = compute_singular_vectors(values, 32, seed)
    assert (
        eigenvalues == pytest.approx(values[values > 0][:32] ** 2, rel=1e-7)
        and n_passes <= 64
    )
    assert np.abs(vectors @ vectors.T - np.eye(len(eigenvalues))).max() < 1e-13
    residuals = vectors @ matrix.T @ matrix - eigenvalues[:, None] * vectors
    assert np.abs(residuals).max() < 1e-13 * eigenvalues[0]
    whitened = matrix @ vectors.T / np.sqrt(eigenvalues)
    assert np.abs(whitened.T @ whitened - np.eye(len(eigenvalues))).max() < 1e-7


def test_dominant_components_converge_in_few_passes():
    _, eigenvalues, _, n_passes = compute_singular_vectors(
        np.append([9, 7, 5], np.linspace(0.2, 0.1, 197)), 3
    )
    assert eigenvalues == pytest.approx([81, 49, 25], rel=1e-13) and n_passes < 15


def test_large_offset_does_not_reduce_precision(spark):
    base_vectors = np.random.default_rng(2).integers(-50, 50, (400, 4)) * [1, 2, 3, 0]
    vectors = embeddings(
        spark, [*enumerate((base_vectors + 2.0**45).tolist()), *INVALID_VECTORS]
    )
    whitening = fit_whitening(vectors)
    variances = np.linalg.eigvalsh(np.cov(base_vectors.T, bias=True))[:0:-1]
    assert whitening.n == 400 and whitening.variances == pytest.approx(
        variances, rel=1e-12
    )
    assert whitening.explained.sum() == pytest.approx(1)
    assert identity_error(whiten(vectors, whitening)) < 1e-12


def test_identity_error_is_computed_from_input_rows(spark):
    vectors = embeddings(spark, enumerate([[7.0, 1.0], [11.0, -1.0]]))
    assert identity_error(vectors, "embedding") == 3


def test_includes_duplicate_short_and_null_id_vectors(spark):
    vectors = embeddings(
        spark, [(1, [0.0, 2.0]), (1, [0.0, 2.0]), (None, []), (2, [0.0])]
    )
    whitened = rows(whiten(vectors, fit_whitening(vectors)), "vec_id", "whitened")
    assert whitened == [
        (n, [pytest.approx(x)]) for n, x in [(None, -1), (1, 1), (1, 1), (2, -1)]
    ]


@pytest.mark.parametrize(
    "vectors", [[], [(1, [])], [(1, [0.1, 0.7])], [(1, [0.1, 0.7])] * 7]
)
def test_zero_variance_input_has_no_components(spark, vectors):
    input_df = embeddings(spark, vectors + INVALID_VECTORS)
    whitened_df = whiten(input_df, fit_whitening(input_df))
    assert (
        rows(whitened_df, "whitened") == [([],)] * len(vectors)
        and identity_error(whitened_df) == 0
    )


def test_other_columns_pass_through(spark):
    vectors = table(spark, "x array<long>", [([1, 5],), ([3, 5],)])
    vectors = with_conflicting_columns(
        vectors, "Whitened", "deviation", "vector", "sums", "d"
    )
    result_df = whiten(with_deviations(vectors, "x"), fit_whitening(vectors, "x"), "x")
    assert_passes_columns_through(result_df, "whitened", "deviation")


def test_deviations_are_exact_or_null_on_overflow(spark):
    large_value = 10**9 + 7
    square = (3 * (10**9 + 7)) ** 2
    vectors = table(
        spark, "x array<long>", [([large_value, 1],), ([0],), ([-large_value, 2],)]
    )
    assert rows(with_deviations(vectors, "x"), "deviation") == [
        (9,),
        (square,),
        (square + 9,),
    ]
    vectors = table(spark, "x array<long>", [([2**40],), ([0],)])
    assert rows(with_deviations(vectors, "x"), "deviation") == [(None,), (None,)]


@pytest.mark.parametrize(("n_vectors", "n_components"), [(500, 32), (6, 5), (0, 0)])
def test_job_matches_numpy_on_sample_with_edge_case_rows(
    spark, sample_folder, tmp_path, n_vectors, n_components
):
    sample = pq.read_table(
        f"{sample_folder}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    records = sorted(zip(*sample.to_pydict().values()))[:n_vectors] + INVALID_VECTORS
    schema = "vec_id long, embedding array<float>"
    pq.write_table(make_arrow_table(schema, records), tmp_path / "embeddings.parquet")
    actual = rows(jobs.embedding_whitening(spark, str(tmp_path)))
    assert len(actual) == n_vectors * n_components
    if not actual:
        return

    ids, vectors = zip(*brute_force.filter_finite_vectors(records))
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    scaled = n_vectors * x - x.sum(axis=0)
    assert [row[:4] for row in actual] == [
        (vec_id, component + 1, n_vectors, deviation)
        for vec_id, deviation in zip(ids, (scaled**2).sum(axis=1))
        for component in range(n_components)
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.T @ scaled / n_vectors**3)
    top_eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    expected = scaled / n_vectors @ eigenvectors / np.sqrt(top_eigenvalues)
    whitened, explained, errors = np.array([row[4:] for row in actual]).T.reshape(
        3, n_vectors, -1
    )
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened * signs - expected).max() < 1e-10
    assert np.abs(explained / (top_eigenvalues / eigenvalues.sum()) - 1).max() < 1e-12
    assert errors.min() == errors.max() < 1e-12
