"""Tests for the corpus jobs on sample tables, against brute-force results and held-out labels."""

import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest

from keyslice.llm import jobs
from tests.llm import brute_force
from tests.support import rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def column(folder, table_name, column_name, key="doc_id"):
    columns = pq.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return dict(sorted(zip(columns[key], columns[column_name])))


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "text")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_quality_rules_match_quality_labels(spark, folder, texts):
    quality_labels = column(folder, "labels", "quality")
    for row in jobs.quality_rules(spark, folder).collect():
        assert row[1:6] == brute_force.measures(texts[row.doc_id])
        if row.doc_id in quality_labels and not row.base_failed:
            assert row.kept == quality_labels[row.doc_id]


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "held_out_fold", "least_recall"),
    [
        (jobs.toxic_spans, "toxic", 4, 2, 0.6),
        (jobs.quality_ranking, "quality", 5, 0, 0.98),
    ],
)
def test_classifiers_generalize_to_held_out_documents(
    spark, folder, job, label, n_folds, held_out_fold, least_recall
):
    true_labels = column(folder, "labels", label)
    scored = job(spark, folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, n_folds) == held_out_fold)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    negative_class_preds, positive_class_preds = (
        [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        for value in (0, 1)
    )
    assert sum(negative_class_preds) <= 0.03 * len(negative_class_preds) and sum(
        positive_class_preds
    ) >= least_recall * len(positive_class_preds)


def test_suffix_array_dedup(spark, folder, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
            spans,
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force.remove_repeated_spans(texts.values(), 200)
        )
    ]
    assert rows(jobs.suffix_array_dedup(spark, folder)) == expected


def test_jaccard_join(spark, folder, texts):
    actual = rows(
        jobs.jaccard_join(spark, folder), "doc_id", "n_shingles", "component_id"
    )
    assert actual == brute_force.jaccard_components(list(texts.items()))


def test_fuzzy_line_dedup_leaves_no_duplicate_lines(spark, folder):
    kept_texts = [
        text for (text,) in rows(jobs.fuzzy_line_dedup(spark, folder), "kept_text")
    ]
    lines = [line for text in kept_texts for line in text.split("\n") if line]
    assert len(kept_texts) == 1000 and len(lines) == len(set(lines)) > 5000


def test_language_model_scores(spark, folder, texts):
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1
    ]
    expected = brute_force.unigram_scores(texts.values(), train_texts)
    scored = sorted(jobs.language_model_scores(spark, folder).collect())
    assert [row[2:6] for row in scored] == [
        pytest.approx(values, rel=1e-9) for values in expected
    ]
    held_out = sorted(row.bits_per_byte for row in scored if row.held_out)
    assert (
        len(held_out) == len(texts) - len(train_texts)
        and held_out[len(held_out) // 2] < 2.5
    )


def test_decontamination(spark, folder, texts):
    items = column(folder, "benchmark", "text", key="item_id").items()
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()),
            0 < n_words <= 20 * n_hit,
        )
        for n_words, n_hit, ids in brute_force.measure_contamination(
            texts.values(), items
        )
    ]
    assert [row[1:6] for row in rows(jobs.decontamination(spark, folder))] == expected
    assert any(row[-1] for row in expected)


def test_source_mix(spark, folder):
    by_source = jobs.source_mix(spark, folder).groupBy(
        "source", "source_size", "target"
    )
    actual = rows(
        by_source.agg({"taken": "sum", "size": "max"}),
        "source",
        "source_size",
        "target",
        "sum(taken)",
        "max(size)",
    )
    targets = brute_force.targets({row[0]: row[1] for row in actual}, (5, 2, 1), 1.5, 2)
    for source, _, target, sampled_size, max_doc_size in actual:
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_size - target) <= max_doc_size / 2
        )
