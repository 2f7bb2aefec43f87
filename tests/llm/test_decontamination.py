"""Tests for detecting benchmark contamination in documents. All test data is synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyslice.llm.automaton import UNKNOWN_WORD_ID, AhoCorasickAutomaton
from keyslice.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, rows, table

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_items_df(spark, items):
    return table(spark, "item_id long, text string", items)


def expected(records, items, window_words=13):
    metrics = brute_force.measure_contamination(
        [text for _, text in records], items, window_words
    )
    return in_order((doc_id, *values) for (doc_id, _), values in zip(records, metrics))


word_ids_strategy = st.lists(st.integers(0, 2), min_size=1, max_size=5)


@settings(deadline=None)
@given(
    st.lists(word_ids_strategy, max_size=8),
    st.integers(0, 700),
    st.randoms(use_true_random=True),
)
def test_automaton_finds_all_pattern_occurrences(patterns, length, rng):
    sizes = np.array(list(map(len, patterns)), int)
    words = np.array([word for pattern in patterns for word in pattern], int)
    automaton = AhoCorasickAutomaton.build(
        words, np.cumsum(sizes) - sizes, sizes, np.arange(len(sizes))
    )
    text = rng.choices([0, 0, 0, 1, 1, 2, UNKNOWN_WORD_ID], k=length)
    end_positions, states = automaton.scan(np.array(text, int))
    labels, counts = automaton.labels_of(states)
    assert sorted(zip(np.repeat(end_positions, counts), labels)) == [
        (end, label)
        for end in range(length)
        for label, pattern in enumerate(patterns)
        if text[max(end + 1 - len(pattern), 0) : end + 1] == pattern
    ]


def test_large_benchmark_scans_corpus_once_without_materializing_it(spark, tmp_path):
    items = [(n, make_random_text(n, 60)) for n in range(10_000)]
    records = [
        (1, f"{make_random_text(1, 30)} {items[7777][1]}"),
        (2, make_random_text(20_000, 80)),
    ]
    documents(spark, records).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    result = find_contamination(docs, make_items_df(spark, items))
    assert rows(result, *RESULT_COLUMNS) == expected(records, [items[1], items[7777]])
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1
    assert result.inputFiles() == docs.inputFiles()
    with pytest.raises(ValueError, match="have 120 words"):
        find_contamination(docs, make_items_df(spark, items[:2]), max_item_words=119)


def test_overlapping_and_short_items_match_brute_force(spark):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("abcAé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 9))) for n in range(25)]
    items += [
        (None, make_text(5)),
        (30, None),
        (31, "?!"),
        items[0],
        (100, items[1][1]),
    ]
    records = [(n, make_text(n % 40)) for n in range(200)]
    result = find_contamination(
        documents(spark, records), make_items_df(spark, items), window_words=4
    )
    assert rows(result, *RESULT_COLUMNS) == expected(records, items, 4)


def test_span_offsets_refer_to_original_text(spark):
    items = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "How tall is the café?", "Nine metres")],
    )
    text = (
        "😀é — HOW  tall,is\nthe café... I think nine-metres; ninety metres is too tall"
    )
    docs = documents(spark, [(1, text)])
    (row,) = find_contamination(docs, items, ["question", "answer"]).collect()
    matches = [text[span.start : span.end] for span in row.hit_spans]
    assert (matches, row.item_ids) == (
        ["HOW  tall,is\nthe café", "nine-metres"],
        ["q1"],
    )


def test_five_percent_threshold_is_inclusive_and_matches_do_not_cross_documents(spark):
    records = [
        (1, "red fox" + " w" * 38),
        (2, "red fox" + " w" * 39),
        (3, "w red"),
        (4, "fox w"),
    ]
    docs = table(spark, "doc_id long, text string", records).coalesce(1)
    result = find_contamination(docs, make_items_df(spark, [(1, "red fox")]))
    assert rows(result, "doc_id", "n_hit", "contaminated") == [
        (1, 2, True),
        (2, 2, False),
        (3, 0, False),
        (4, 0, False),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rows_and_vocabulary_exceeding_16_bits(spark):
    large_vocab_text = " ".join(f"v{n}" for n in range(70_000))
    items = [
        (1, make_random_text(5, 50)),
        (2, make_random_text(2799, 50)),
        (3, large_vocab_text),
    ]
    records = [*EDGE_CASE_DOCS, (9, large_vocab_text[1000:])]
    docs = with_conflicting_columns(documents(spark, records), "n_hit", "item_ids")
    result = find_contamination(docs, make_items_df(spark, items))
    assert_passes_columns_through(result, "n_hit", "item_ids")
    assert rows(result, *RESULT_COLUMNS) == expected(records, items)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert rows(result, *RESULT_COLUMNS, "contaminated") == [(1, 2, 0, [], False)]
    assert (
        find_contamination(
            documents(spark, []), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
