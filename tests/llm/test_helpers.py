"""Tests for text batches, scratch tables and connected components."""

import os
import random
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, lit, repeat, sqrt

from keyslice.llm import scratch as scratch_module
from keyslice.llm.graph import connected_components
from keyslice.llm.rows import map_groups
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.shingles import shingle_sets
from keyslice.llm.texts import TextBatch
from keyslice.workspace import default_settings
from tests.llm import brute_force
from tests.support import get_physical_plan, rows, table


@given(st.lists(st.text("ab\0é😀 \n\t ", max_size=40), max_size=5))
def test_word_offsets_are_correct_and_hashes_match_iff_words_match(strings):
    batch = TextBatch.of([string.encode() for string in strings])
    words = batch.words()
    starts = batch.characters_before(words.starts, words.owners)
    ends = batch.characters_before(words.ends, words.owners)
    actual = [
        strings[index][start:end]
        for index, start, end in zip(words.owners, starts, ends)
    ]
    assert actual == [word for string in strings for word in brute_force.words(string)]
    hashes = batch.hashes(words.starts, words.sizes).tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))


def test_pickled_task_runs_without_package_installed(tmp_path):
    task = cloudpickle.dumps(
        lambda: int(shingle_sets(TextBatch.of([b"a b c a b"]), 2)[1][0])
    )
    program = "import pickle, sys; print(pickle.load(sys.stdin.buffer)())"
    result = subprocess.run(
        [sys.executable, "-I", "-c", program],
        input=task,
        capture_output=True,
        cwd=tmp_path,
    )
    assert result.stdout.strip() == b"3", result.stderr


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_by_group(batch):
        groups, counts = np.unique(batch["group"].to_numpy(), return_counts=True)
        return {"group": groups, "n": counts}

    df = spark.range(400).select(floor(sqrt("id")).alias("group"), lit(1).alias("load"))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(
            map_groups(df, count_by_group, "group long, n long", load_per_call=10)
        )
    assert actual == [(group, 2 * group + 1) for group in range(20)]


def test_scratch_space_deletes_intermediate_files_and_retains_results(spark):
    with ScratchSpace(spark, "test") as scratch:
        intermediate = scratch.store(spark.range(5), total=F.sum("id"))
        result = scratch.keep(intermediate.df)
        files = [path.removeprefix("file:") for path in intermediate.df.inputFiles()]
        assert (intermediate.n_rows, intermediate.measures) == (
            5,
            {"total": 10},
        ) and os.path.exists(files[0])
    assert not any(map(os.path.exists, files)) and result.df.count() == 5


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**4, False)])
def test_join_side_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(scratch_module, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    wide_df = session.range(3).withColumn("texts", array(repeat(lit("x"), 10**4)))
    with ScratchSpace(session, "test") as scratch:
        joined_df = session.range(9).join(scratch.store(wide_df).side, "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(200)] + [(1500, n) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    with ScratchSpace(spark, "test") as scratch:
        labels = dict(
            rows(
                connected_components(table(spark, "a long, b long", edges), scratch).df
            )
        )
    expected = brute_force.groups(
        {n for a, b in edges if a != b for n in (a, b)} | {1500},
        [(a, b) for a, b in edges if a != b],
    )
    assert labels.keys() == expected.keys()
    assert all(label in expected[node] for node, label in labels.items())
    assert len(set(labels.values())) == len(set(map(min, expected.values())))
