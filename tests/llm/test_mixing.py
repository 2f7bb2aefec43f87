"""Tests for source mixing with pivotal dependent rounding. All texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from keyslice.llm import mixing
from keyslice.llm.mixing import mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table


def make_source_docs_df(spark, records):
    return table(spark, "doc_id long, text string, source string", records)


def make_skewed_source_rows():
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["B", "B", "a", "a", "a", "é", "", "z", "z", None]
    return [(n, "w " * rng.randint(1, 60), rng.choice(sources)) for n in range(900)]


def assert_meets_targets(plan_rows, weights, ratio, max_copies):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    duplicate_counts = Counter((row.doc_id, row.text, row.source) for row in plan_rows)
    for row in plan_rows:
        assert row.size == len(brute_force.words(row.text))
        assert row.taken == row.size * row.copies and 0 <= row.copies <= max_copies
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        combined_size = row.size * duplicate_counts[row.doc_id, row.text, row.source]
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], combined_size)
    targets = brute_force.targets(source_sizes, weights, ratio, max_copies)
    for row in plan_rows:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


@pytest.mark.parametrize(
    ("ratio", "fan_in"), [(1.5, 128), (1.9, 4), (0.3, 4), (5, 128)]
)
def test_each_source_is_within_half_a_document_of_target(
    spark, monkeypatch, ratio, fan_in
):
    monkeypatch.setattr(mixing, "FAN_IN", fan_in)
    plan_df = plan_mix(
        make_source_docs_df(spark, make_skewed_source_rows()),
        (5, 2, 1),
        total_ratio=ratio,
    )
    assert_meets_targets(plan_df.collect(), (5, 2, 1), ratio, 2)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan_df))


def test_pivotal_sampling_in_one_node_matches_exact_arithmetic(spark):
    docs = make_source_docs_df(
        spark, [(n, text, "only") for n, text, _ in make_skewed_source_rows()[:100]]
    )
    row_hash = xxhash64("doc_id", xxhash64("text", "doc_id", "source"), lit(0))
    candidates = [
        (doc_id, len(text.split()), Fraction(draw % 2**64, 2**64))
        for _, doc_id, text, draw in rows(
            docs, row_hash, "doc_id", "text", xxhash64(row_hash, lit(0))
        )
    ]
    sampled_df = plan_mix(docs, [1], total_ratio=0.3719).where("copies = 1")
    assert [n for (n,) in rows(sampled_df, "doc_id")] == brute_force.pivotal_sample(
        candidates, Fraction("0.3719")
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = make_source_docs_df(
        spark, [(n, "w " * (1, 7, 50)[n % 3], "only") for n in range(9000)]
    )
    rates_df = plan_mix(docs, [1], total_ratio=0.3).groupBy("size").avg("copies")
    assert [rate for _, rate in rows(rates_df)] == pytest.approx([0.3] * 3, abs=0.03)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def get_copy_counts(num_partitions, seed):
        docs = make_source_docs_df(spark, make_skewed_source_rows()).repartition(
            num_partitions
        )
        return rows(plan_mix(docs, (5, 2, 1), seed=seed), "doc_id", "copies")

    assert get_copy_counts(1, 0) == get_copy_counts(5, 0) != get_copy_counts(5, 1)


def test_named_weights_upsample_and_exclude_sources(spark):
    records = [(1, "a b", "twice"), (2, "c d", None), (3, "e f", "unnamed")]
    mixed_df = mix_sources(
        make_source_docs_df(spark, records), {"twice": 2, None: 1, "absent": 9}
    )
    assert rows(mixed_df) == [records[0], records[0], records[1]]


def test_counts_edge_case_rows_and_never_samples_empty_documents(spark):
    records = [(*pair, source) for pair in EDGE_CASE_DOCS for source in ("a", None)] + [
        (1, "", "blank")
    ]
    docs = with_conflicting_columns(
        make_source_docs_df(spark, records), "size", "target", "copies", "rate"
    )
    plan_df = plan_mix(docs, (5, 2, 1), total_ratio=1.4)
    assert_passes_columns_through(plan_df, "size", "target", "copies")
    assert (
        plan_df.count() == len(records)
        and plan_df.where("size = 0 AND copies > 0").isEmpty()
    )
    assert_meets_targets(plan_df.collect(), (5, 2, 1), 1.4, 2)
    assert mix_sources(docs, [1]).schema == docs.schema


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert plan_mix(make_source_docs_df(spark, []), [1]).collect() == []
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            plan_mix(make_source_docs_df(spark, []), weights)
