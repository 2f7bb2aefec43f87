"""Tests for deep-shallow suffix sorting and substring deduplication. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyslice.llm import repeats, scratch
from keyslice.llm.repeats import remove_duplicate_substrings
from keyslice.llm.suffix_sort import rank_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    edited,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, rows

CHUNKS = [b"a" * 30, b"ab" * 20, b"\x00" * 9, b"\xff" * 26, b"b", b"\x80", b"c"]


def assert_matches_brute_force(result_df, records, width):
    expected = brute_force.remove_repeated_spans([text for _, text in records], width)
    assert rows(result_df, "doc_id", "removed_spans", "kept_bytes") == in_order(
        (doc_id, *values) for (doc_id, _), values in zip(records, expected)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(CHUNKS), max_size=40),
    st.sampled_from([8, 21, 24, 60, 200]),
    st.data(),
)
def test_suffix_ranks_match_naive_sort(chunks, depth, data):
    raw = b"".join(chunks) + b"a" * depth
    starts = np.arange(len(raw) - depth + 1)
    split_index = data.draw(st.integers(0, len(starts)))
    ranks = rank_suffixes(
        raw, starts, np.array([split_index, len(starts) - split_index]), depth
    )
    keys = [(start >= split_index, raw[start : start + depth]) for start in starts]
    rank_by_key = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        rank_by_key[key] for key in keys
    ]


def test_removes_duplicates_at_min_length_without_crossing_document_boundaries(spark):
    long, short, split = (
        make_random_text(seed, 80).encode("ascii", "ignore").decode()
        for seed in (1, 2, 3)
    )
    records = [
        (1, f"<{long[:200]}>[{short[:199]}]"),
        (2, f"({short[:199]})" + long[:200]),
        (3, split[:250]),
        (4, split[:125]),
        (5, split[125:250]),
        (6, "x" * 200),
        (7, "y" * 201),
    ]
    actual = rows(
        remove_duplicate_substrings(documents(spark, records, 1)),
        "doc_id",
        "removed_spans",
    )
    assert [row for row in actual if row[1]] == [
        (1, [(1, 201)]),
        (2, [(201, 401)]),
        (7, [(0, 201)]),
    ]


@pytest.mark.parametrize("width", [16, 37, 200])
def test_periodic_and_edited_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    texts = [edited(make_random_text(n % 4, 150), n, n % 5) for n in range(30)]
    for period in range(1, width + 20, 1 + width // 40):
        pattern = "".join(rng.choices("abcdefghij", k=period))
        texts.append(
            make_random_text(period + 50, 9)
            + (pattern * 300)[: width + period + rng.randint(-2, 2)]
        )
    texts += [
        "".join(rng.choices(["ab" * 9, "a", "é"], k=rng.randrange(60)))
        for _ in range(30)
    ]
    records = list(enumerate(texts))
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, records), min_bytes=width),
        records,
        width,
    )


def test_high_frequency_substring_is_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_SORT", 40)
    monkeypatch.setattr(repeats, "PARTS_PER_MERGE", 5)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    records = [
        (
            n,
            make_random_text(n % 70, 15)
            + make_random_text(999, 30)
            + make_random_text(n % 50, 15),
        )
        for n in range(90)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, records)), records, 200
    )


def test_edge_case_rows_match_brute_force(spark):
    records = [
        *EDGE_CASE_DOCS,
        (9, EDGE_CASE_DOCS[-1][1][60_000:140_000]),
        (10, "z" * 150_000),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, records), "kept_bytes", "spans")
    )
    assert_passes_columns_through(result_df, "kept_bytes")
    assert_matches_brute_force(result_df, records, 200)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
