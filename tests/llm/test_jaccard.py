"""Tests for the size-aware Jaccard similarity join. All test data is synthetic."""

import random

import pytest

from keyslice.llm import jaccard, scratch
from keyslice.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    edited,
    make_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_overlapping_texts():
    """Return excerpts of varying length, with similarities above and below the tested thresholds."""
    rng, texts = random.Random(0), []
    for size in (3, 6, 9, 12, 14, 17, 24, 40, 90):
        passage = make_random_words(size, size + 12)
        for _ in range(12):
            start = rng.randrange(8)
            texts.append(" ".join(passage[start : start + size + rng.randrange(4)]))
    return list(enumerate(texts))


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    spans = {1: (0, 13), 2: (1, 14), 3: (2, 15), 4: (100, 112), 5: (101, 113)}
    records = [
        (doc_id, " ".join(words[start:end])) for doc_id, (start, end) in spans.items()
    ]
    records += [
        (6, "Two WORDS"),
        (7, "two\n words "),
        (8, "words two"),
        (9, "É"),
        (10, "é"),
    ]
    assert rows(
        jaccard_components(documents(spark, records)), *RESULT_COLUMNS, "component_size"
    ) == [
        (1, 9, 1, 3),
        (2, 9, 1, 3),
        (3, 9, 1, 3),
        (4, 8, 4, 1),
        (5, 8, 5, 1),
        (6, 1, 6, 2),
        (7, 1, 6, 2),
        (8, 1, 8, 1),
        (9, 1, 9, 1),
        (10, 1, 10, 1),
    ]


@pytest.mark.parametrize(
    ("boundary", "width", "percent"),
    [(None, 5, 80), (0, 5, 80), (10, 5, 80), (200, 5, 80), (7, 2, 45)],
)
def test_components_match_brute_force_for_each_size_boundary(
    spark, boundary, width, percent
):
    records = make_overlapping_texts()
    result = jaccard_components(
        documents(spark, records),
        shingle_words=width,
        min_percent=percent,
        boundary=boundary,
    )
    assert rows(result, *RESULT_COLUMNS) == brute_force.jaccard_components(
        records, width, percent
    )


def test_splitting_sparse_cluster_into_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    records = [
        (n, edited(make_random_text(0, 200), n, 3 if n % 40 else 1)) for n in range(120)
    ]
    records += [(n, edited(make_random_text(0, 200), n, 4)) for n in range(120, 150)]
    records += [(n, make_random_text(1, 30)) for n in range(150, 230)]
    expected = brute_force.jaccard_components(records)
    assert 5 < len({component for _, _, component in expected}) < 60
    assert (
        rows(jaccard_components(documents(spark, records)), *RESULT_COLUMNS) == expected
    )


def test_edge_case_rows_match_brute_force(spark):
    records = [*EDGE_CASE_DOCS, (9, edited(EDGE_CASE_DOCS[-1][1], 0, 100))]
    result = jaccard_components(
        with_conflicting_columns(documents(spark, records), "component_id", "size")
    )
    assert_passes_columns_through(result, "component_id")
    assert rows(result, *RESULT_COLUMNS) == in_order(
        brute_force.jaccard_components(records)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    result = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_DOCS[:-1], (0, make_random_text(6, 70).title())])
    )
    expected = {*EDGE_CASE_DOCS[:-1], (0, make_random_text(6, 70).title())} - {
        (None, make_random_text(5, 50))
    }
    assert rows(result) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
