"""Tests for exact and fuzzy line deduplication. All test data is synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, product

import pyarrow as pa
import pytest

from keyslice.llm import edit_similarity, fuzzy_lines, line_buckets, scratch
from keyslice.llm.edit_similarity import are_similar, keep_similar
from keyslice.llm.fuzzy_lines import dedup_lines
from keyslice.llm.line_buckets import open_parcels, pack_parcels
from keyslice.llm.line_searches import (
    remainders,
    build_bucketing_functions,
    simhash_blocks,
    simhashes,
)
from keyslice.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    edited,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, rows, table


def normalised(line):
    separators = re.escape(string.punctuation + string.whitespace)
    return re.sub(f"[{separators}]+", " ", line.lower()).strip()


@cache
def is_similar(a, b):
    max_edits = max(len(a), len(b)) // 5
    return (
        abs(len(a) - len(b)) <= max_edits
        and brute_force.edit_distance(a, b) <= max_edits
    )


def expected_texts(records):
    """Return the texts deduplicated by comparing all line pairs on edit similarity alone."""
    lines = {
        (doc_id, n): line
        for doc_id, text in records
        for n, line in enumerate(text.split("\n"))
    }
    distinct = sorted(set(map(normalised, lines.values())))
    edges = [pair for pair in combinations(distinct, 2) if is_similar(*pair)]
    component_by_line = brute_force.groups(distinct, edges)
    seen = set()
    kept_lines = {doc_id: [] for doc_id, _ in records}
    for (doc_id, _), line in sorted(lines.items()):
        if normalised(line) not in seen:
            kept_lines[doc_id].append(line)
            seen |= component_by_line.get(normalised(line), set())
    return [
        (doc_id, "\n".join(doc_lines))
        for doc_id, doc_lines in sorted(kept_lines.items())
    ]


def block(lines):
    return TextBatch.of([line.encode() for line in lines])


def group_keys_by_line(key_batches):
    keys_by_line = defaultdict(set)
    for line_indices, keys in key_batches:
        for line_index, line_keys in zip(line_indices.tolist(), keys.tolist()):
            keys_by_line[line_index].update(line_keys)
    return keys_by_line


def test_simhash_bits_are_majority_vote_of_word_hashes():
    words = [f"word{n}" for n in range(300)]
    lengths = (1, 2, 7, 300)
    word_batch = block(words)
    hashes = word_batch.hashes(word_batch.bounds[:-1], word_batch.sizes).tolist()
    for n, simhash in zip(
        lengths, simhashes(block(" ".join(words[:n]) for n in lengths)).tolist()
    ):
        votes = [sum(value >> bit & 1 for value in hashes[:n]) for bit in range(64)]
        assert [simhash >> bit & 1 for bit in range(64)] == [
            2 * count > n for count in votes
        ]


def test_bucket_keys_are_independent_of_batching():
    lines = [
        "a",
        "\xe9" * 30,
        *(normalised(make_random_text(n, n)) for n in (3, 9, 40, 200)),
    ]
    for bucket_fn in build_bucketing_functions(80):
        batch_keys = group_keys_by_line(bucket_fn(block(lines)))
        for n, line in enumerate(lines):
            assert group_keys_by_line(bucket_fn(block([line])))[0] == batch_keys[n]


def test_all_similar_short_lines_share_a_bucket_key():
    rng = random.Random(0)
    lines = ["".join(rng.choices("a\0", k=rng.randint(1, 12))) for _ in range(80)]
    keys = group_keys_by_line(remainders(80, block(lines)))
    similar_pairs = [
        (a, b) for a, b in combinations(keys, 2) if is_similar(lines[a], lines[b])
    ]
    assert len(similar_pairs) > 30 and all(keys[a] & keys[b] for a, b in similar_pairs)


def test_skewed_bucket_is_split_across_groups_without_losing_members():
    entries_by_group = defaultdict(list)
    for nodes in (range(0, 101), range(101, 202), range(202, 203)):
        packed = pack_parcels(
            simhash_blocks, 50, block(["same"] * len(nodes)), pa.array(nodes)
        )
        for group, entries in zip(packed["group"], packed["entries"]):
            entries_by_group[group].append(entries)
    unpacked = [
        open_parcels(pa.record_batch({"entries": values}))
        for values in entries_by_group.values()
    ]
    members = {
        entry for batch in unpacked for entry in zip(batch["bucket"], batch["node"])
    }
    assert Counter(node for _, node in members) == dict.fromkeys(range(203), 20)
    assert max(len(batch["node"]) for batch in unpacked) < 110 * 20


@pytest.mark.parametrize("percent", [100, 80, 40, 0])
def test_similarity_matches_brute_force_edit_distance(percent):
    rng = random.Random(percent)
    lines = [
        "".join(rng.choices("ab \U0001f600", k=rng.randrange(9))) for _ in range(2000)
    ]
    xs, ys = lines[::2], lines[1::2]
    assert are_similar(xs, ys, percent).tolist() == [
        100 * brute_force.edit_distance(x, y) <= (100 - percent) * max(len(x), len(y))
        for x, y in zip(xs, ys)
    ]


@pytest.mark.parametrize("percent", [90, 80, 50])
def test_batch_of_long_line_pairs_matches_brute_force_near_threshold(percent):
    # Synthetic lines with deliberate corruption.
    rng = random.Random(percent)
    alphabet = "a\xe1bcdefg \U0001f600"
    xs = []
    ys = []
    for _ in range(600):
        line = rng.choices(alphabet, k=rng.choice([63, 64, 65, 128, 129, 150]))
        variant = line.copy()
        edit_window = rng.choice([1, 30, len(line)])
        n_delete, n_insert = rng.choice([(1, 0), (0, 1), (1, 1)])
        max_edits = len(line) * (100 - percent) // 100
        for _ in range(rng.randint(max_edits - 2, max_edits * 3 // 2 + 2)):
            pos = rng.randrange(min(edit_window, len(variant)))
            variant[pos : pos + n_delete] = rng.choices(alphabet, k=n_insert)
            n_delete, n_insert = (
                (n_insert, n_delete) if rng.random() < 0.1 else (n_delete, n_insert)
            )
        for side, chars in zip((xs, ys), rng.sample([line, variant], 2)):
            side.append("".join(chars))
    expected = [
        100 * brute_force.edit_distance(x, y) <= (100 - percent) * max(len(x), len(y))
        for x, y in zip(xs, ys)
    ]
    assert 10 < sum(expected) < len(expected) - 10
    assert are_similar(xs, ys, percent).tolist() == expected


@pytest.mark.parametrize("n_shared", [0, 250])
def test_dissimilar_pairs_are_pruned_early(monkeypatch, n_shared):
    cell_counts = []
    original_edit_step = edit_similarity._after_an_edit

    def edit_step_spy(frontier):
        cell_counts.append(frontier.size)
        return original_edit_step(frontier)

    monkeypatch.setattr(edit_similarity, "_after_an_edit", edit_step_spy)
    shared_suffix = normalised(make_random_text(0, 200))[:n_shared]
    lines = [
        normalised(make_random_text(n, 200))[: 400 - n_shared] + shared_suffix
        for n in range(1, 201)
    ]
    assert not are_similar(lines[::2], lines[1::2], 80).any()
    # Each of the 100 pairs allows 80 edits, so it would visit 80**2 cells without pruning.
    assert sum(cell_counts) < 100 * 80**2 / 20


@pytest.mark.parametrize("percent", [80, 50])
def test_pairs_with_word_level_edits_match_brute_force(spark, percent):
    rng, pairs = random.Random(percent), set()
    while len(pairs) < 1500:
        words = rng.choices(
            ["a", "bé", "cab", "dddd", "e😀", "fa", "gg"], k=rng.randint(1, 14)
        )
        variant = words.copy()
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(variant))
            variant[pos : pos + rng.randrange(2)] = rng.choices(
                words + ["b"], k=rng.randrange(3)
            )
        if variant and variant != words:
            pairs.add((" ".join(words), " ".join(variant)))
    indexed_pairs = [(n, x, y) for n, (x, y) in enumerate(pairs)]
    similar_pairs = keep_similar(
        table(spark, "n int, x string, y string", indexed_pairs), percent
    )
    assert rows(similar_pairs) == [
        (n,)
        for n, x, y in indexed_pairs
        if 100 * brute_force.edit_distance(x, y)
        <= (100 - percent) * max(len(x), len(y))
    ]


def test_prefix_insertion_in_very_long_line_is_counted_once(spark):
    line = normalised(make_random_text(2, 10_000))
    pairs = [(1, line, f"{normalised(make_random_text(3, 500))} {line}s")]
    similar_pairs = keep_similar(table(spark, "n int, x string, y string", pairs), 80)
    assert rows(similar_pairs) == [(1,)]


def test_similarity_threshold_is_exact_for_long_lines(spark):
    # Synthetic lines with deliberate corruption. Each "q" is one edit, and 400 are allowed.
    pairs = [
        (edits, line, "q" * 399 + line[: 2000 - edits] + "q" * (edits - 399))
        for line in (
            make_random_text(4, 400)[:1600] + "a",
            "bä de fi go hu k" * 100 + "a",
        )
        for edits in (400, 401)
    ]
    similar_pairs = keep_similar(
        table(spark, "edits int, x string, y string", pairs), 80
    )
    assert rows(similar_pairs) == [(400,), (400,)]


def test_keeps_first_occurrence_verbatim(spark):
    long_line = make_random_text(1, 400)
    records = [
        (2, f"HELLO,   world\n\n{edited(long_line, 0, 1)}\n---\nown line"),
        (1, f"Hello world!\n\n{long_line}\n---\nhello world"),
    ]
    result = dedup_lines(documents(spark, records))
    assert rows(result, "doc_id", "n_lines", "kept_text", "removed_lines") == [
        (1, 5, f"Hello world!\n\n{long_line}\n---", [(4, 1, 0)]),
        (2, 5, "\n---\nown line", [(0, 1, 0), (2, 1, 2)]),
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_dedup_matches_brute_force_despite_bucket_collisions(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(fuzzy_lines, "MEMBERS_PER_TASK", 4)
        monkeypatch.setattr(line_buckets, "LINES_PER_GROUP", 4)
        monkeypatch.setattr(line_buckets, "_BLOCK_BYTES", 1000)
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    rng, lines = random.Random(3), []
    for base_seed in range(3):
        lines += [
            edited(make_random_text(base_seed, 30), seed, seed % 3)
            for seed in range(14)
        ]
    # All permutations of these long words share a SimHash, but only some are similar.
    words = [letter * 5 for letter in "abcdefghijkl"]
    for _ in range(4):
        permutation = rng.sample(words, len(words))
        for pos in range(0, 8, 2):
            permutation[pos], permutation[pos + 1] = (
                permutation[pos + 1],
                permutation[pos],
            )
            lines.append(" ".join(permutation))
    rng.shuffle(lines)
    records = [(n, "\n".join(lines[n::20])) for n in range(20)]
    docs = documents(spark, records)
    expected = expected_texts(records)
    assert sum(len(text.splitlines()) for _, text in expected) < len(set(lines)) - 15
    assert rows(dedup_lines(docs), "doc_id", "kept_text") == expected


def test_candidate_pairs_are_compared_in_bounded_batches_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "MIN_WAVE_BYTES", 25_000)
    batches = []

    def keep_similar_spy(pairs, percent):
        batches.append(rows(pairs, "x", "y"))
        return keep_similar(pairs, percent)

    monkeypatch.setattr(fuzzy_lines, "keep_similar", keep_similar_spy)
    # These long words have the same SimHash in any order, even when each appears twice.
    rng = random.Random(5)
    words = [letter * 5 for letter in "abcdefghijkl"]
    lines = [" ".join(words * 2)]
    for _ in range(10):
        permutation = rng.sample(words, len(words))
        for pos in range(0, 6, 2):
            permutation[pos], permutation[pos + 1] = (
                permutation[pos + 1],
                permutation[pos],
            )
            lines.append(" ".join(permutation))
    records = list(enumerate(lines))
    result = dedup_lines(documents(spark, records))
    assert rows(result, "doc_id", "kept_text") == expected_texts(records)
    batch_sizes = [sum(len(x) for x, _ in batch) for batch in batches]
    assert max(batch_sizes) < 20_000 < sum(batch_sizes)
    assert not any(lines[0] in pair for batch in batches for pair in batch)


def test_finds_near_duplicates_regardless_of_word_hashes(spark):
    # Synthetic lines covering word substitutions, deliberate typos and text without spaces.
    lines = ["hello", "hallo", "add to basket", "ad to baskets", "read the next pages"]
    lines += ["reed tha next page", "read the next pages now", "hell", "cat", "cut"]
    cjk_line = "".join(chr(0x4E00 + 7 * n) for n in range(70))
    lines += [cjk_line, cjk_line[:30] + "水车" + cjk_line[33:], cjk_line[:58]]
    for seed in range(12):
        line = make_random_text(100 + seed, 8 + seed)
        line_with_typos = "".join(
            "x" if pos % 25 == 9 else char for pos, char in enumerate(line)
        )
        lines += [line, edited(line, seed, 1 + seed // 6), line_with_typos]
    records = list(enumerate(lines))
    expected = expected_texts(records)
    assert sum(not text for _, text in expected) > 25
    assert (
        rows(dedup_lines(documents(spark, records)), "doc_id", "kept_text") == expected
    )


def test_recall_with_character_substitutions_is_at_least_90_percent_at_each_length(
    spark,
):
    rng = random.Random(1)
    records = []
    cases = list(product((6, 25, 100, 300), (5, 10, 15)))
    for doc_id in range(50 * len(cases)):
        n_words, percent = cases[doc_id % len(cases)]
        line = normalised(make_random_text(1000 + doc_id, n_words))
        # Build a deliberately corrupted copy.
        edit_positions = set(rng.sample(range(len(line)), len(line) * percent // 100))
        replacements = rng.choices(string.ascii_lowercase, k=len(line))
        variant = (
            replacements[n] if n in edit_positions else char
            for n, char in enumerate(line)
        )
        records.append((doc_id, f"{line}\n{''.join(variant)}"))
    false_negatives = dedup_lines(documents(spark, records)).where(
        "size(removed_lines) = 0"
    )
    assert (
        max(
            Counter(
                n % len(cases) for (n,) in rows(false_negatives, "doc_id")
            ).values(),
            default=0,
        )
        <= 5
    )


def test_long_lines_with_reversed_word_order_are_not_similar(spark):
    words = normalised(make_random_text(5, 3000)).split()
    pairs = table(
        spark,
        "n int, x string, y string",
        [(1, " ".join(words), " ".join(words[::-1]))],
    )
    assert rows(keep_similar(pairs, 80)) == []


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = make_random_text(9, 40_000)
    records = [
        *EDGE_CASE_DOCS,
        (9, long_line),
        (10, edited(long_line, 0, 1)),
        (11, "again " * 40_000),
    ]
    result = dedup_lines(
        with_conflicting_columns(documents(spark, records), "kept_text", "lines")
    )
    assert_passes_columns_through(result, "kept_text")
    duplicates = {(None, make_random_text(5, 50)), (10, edited(long_line, 0, 1))}
    assert rows(result, "doc_id", "kept_text") == in_order(
        (doc_id, "" if (doc_id, text) in duplicates else text or "")
        for doc_id, text in records
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
