"""Tests comparing vector quantization to naive k-means, and distance bounds to exact distances."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from keyslice.llm import jobs
from keyslice.llm.entry_bounds import DistanceBounds, adapt_bound_count
from keyslice.llm.vector_codes import compress_vectors
from tests.llm import brute_force
from tests.llm.corpora import (
    INVALID_VECTORS,
    assert_passes_columns_through,
    embeddings,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, rows, table


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    spread=st.sampled_from([2, 40, 10**8]),
    sizes=st.lists(st.integers(1, 9), min_size=2, max_size=8),
)
def test_bounds_stay_valid_and_track_nearest_centroid_after_updates(
    seed, spread, sizes
):
    rng = np.random.default_rng(seed)
    points, centroids = (rng.integers(-spread, spread, (n, 3)) for n in (200, 9))
    bounds = DistanceBounds.search(points, centroids, sizes[0])
    for n_bounds in sizes[1:]:
        step = spread // 20 + 1
        shifts = rng.integers(-step, step + 1, centroids.shape) * rng.integers(
            0, 2, (9, 1)
        )
        old_centroids = centroids
        centroids = centroids + shifts
        bounds = bounds.resized(n_bounds)
        bounds.follow(points, old_centroids, centroids)

        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert bounds.closest[:, 0].tolist() == sq_distances.argmin(axis=1).tolist()
        assert np.all(bounds.upper**2 >= sq_distances.min(axis=1)) and np.all(
            np.diff(bounds.lower) >= 0
        )
        distances = np.sqrt(sq_distances)
        for rank in range(n_bounds):
            np.put_along_axis(distances, bounds.closest[:, rank, None], np.inf, axis=1)
            assert np.all(bounds.lower[:, rank] <= distances.min(axis=1))


@pytest.mark.parametrize(
    ("by_failures", "b"),
    [
        ([999, 0, 0, 1, 5], 2),
        ([80, 10, 0, 0, 9], 3),
        ([50, 20, 10, 5, 15], 5),
        ([9] * 9, 8),
    ],
)
def test_bound_count_adapts_to_bound_usage(by_failures, b):
    assert adapt_bound_count(np.array(by_failures), 16) == b


def test_bounds_prune_search_on_clustered_vectors_and_match_naive_k_means(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(16, 8))[np.arange(600) % 16] + rng.normal(size=(600, 8)) / 5
    )
    compressed = compress_vectors(
        embeddings(spark, enumerate(vectors.tolist())), n_parts=2
    )
    codes, errors, codebooks = brute_force.vector_codes(vectors.tolist(), n_parts=2)
    assert rows(compressed.codes) == list(zip(range(600), codes, errors))
    assert compressed.codebooks.entries.tolist() == codebooks

    first, *_, last = compressed.rounds
    assert (first.b, first.n_searched) == (4, 1200) and last.n_settled > 1100
    assert any(stats.n_verified for stats in compressed.rounds) and last.b != first.b


def test_ties_resolve_to_lowest_index_and_unused_centroids_are_unchanged(spark):
    vectors = embeddings(
        spark, [(1, [2.0]), (2, [2.0]), (3, [-4.0]), (4, [-1.0]), (5, [-4.5])]
    )
    compressed = compress_vectors(vectors, n_parts=1, n_entries=3, rounds=1, scale=1)
    assert compressed.codebooks.entries.ravel().tolist() == [1, 2, -5]
    assert rows(compressed.codes) == [
        (1, b"\1", 0),
        (2, b"\1", 0),
        (3, b"\2", 1),
        (4, b"\0", 4),
        (5, b"\2", 0),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_edge_case_rows_match_brute_force(spark, partitions):
    valid_rows = [(1, [0.1, 0.2, 0.3, 0.4])] * 2 + [
        (2, []),
        (2, [-0.5]),
        (None, [9.0, 9.0, -9.0]),
    ]
    vectors = embeddings(spark, INVALID_VECTORS + valid_rows[::-1], partitions)
    compressed = compress_vectors(vectors, n_parts=2)
    padded = [(vector + [0] * 4)[:4] for _, vector in valid_rows]
    codes, errors, codebooks = brute_force.vector_codes(padded, n_parts=2)
    assert Counter(rows(compressed.codes)) == Counter(
        zip([1, 1, 2, 2, None], codes, errors)
    )
    assert compressed.codebooks.entries.tolist() == codebooks


@pytest.mark.parametrize(
    ("vectors", "n_rows"), [([], 0), (INVALID_VECTORS, 0), ([(1, [])], 1)]
)
def test_handles_empty_or_invalid_training_data(spark, vectors, n_rows):
    codes = compress_vectors(embeddings(spark, vectors), rounds=2).codes
    assert codes.columns == ["vec_id", "code", "error"] and codes.count() == n_rows


def test_other_columns_pass_through(spark):
    vectors = with_conflicting_columns(
        embeddings(spark, [(1, [0.5]), (2, [0.7])]), "code", "ERROR"
    )
    vectors = vectors.withColumns(
        {name: vectors["row"] for name in ("vector", "parts", "tally")}
    )
    assert_passes_columns_through(
        compress_vectors(vectors, rounds=1).codes, "code", "error"
    )


def test_raises_on_distance_overflow(spark):
    with pytest.raises(PythonException, match="too long for exact distances"):
        compress_vectors(embeddings(spark, [(1, [0.0]), (2, [1e30])]), n_entries=1)


def test_codebooks_encode_and_decode_unseen_vectors(spark):
    vectors = embeddings(spark, [(1, [0.5, -0.25]), (2, [-1.0, 2.0])])
    codebooks = compress_vectors(vectors, n_parts=2, rounds=1, scale=4).codebooks
    encoded_df = codebooks.encode(embeddings(spark, [(3, [0.75, 1.5]), (4, None)]))
    assert rows(encoded_df, "vec_id", "code", "error", codebooks.decode("code")) == [
        (3, b"\0\1", 5, [0.5, 2.0])
    ]
    assert rows(table(spark, "code binary", [(None,)]), codebooks.decode("code")) == [
        (None,)
    ]


def test_job_matches_brute_force_on_sample_with_edge_case_rows(
    spark, sample_folder, tmp_path
):
    sample = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict().values()
    records = [
        (n, vector, label if n % 7 else None)
        for n, vector, label in sorted(zip(*sample))
    ]
    records += [(n, vector, 1) for n, vector in INVALID_VECTORS]
    schema = "vec_id long, embedding array<float>, label int"
    pq.write_table(make_arrow_table(schema, records), tmp_path / "embeddings.parquet")

    ids, vectors, labels = zip(*brute_force.filter_finite_vectors(records))
    codes, errors, codebooks = brute_force.vector_codes(vectors)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    assert rows(jobs.vector_codes(spark, str(tmp_path))) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]
