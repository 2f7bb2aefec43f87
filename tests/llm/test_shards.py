"""Tests for tokenizing, shuffling and writing shards. All texts are synthetic."""

import base64
import hashlib
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from keyslice.llm import packing
from keyslice.llm.feistel import FeistelPermutation
from keyslice.llm.jobs import VOCABULARY_FILE, training_shards
from keyslice.llm.shards import TokenShards, write_token_shards
from keyslice.llm.tokenizer import encode_texts, load_encoding
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, rows

VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
CORPUS = EDGE_CASE_DOCS + [(n, make_random_text(n, n % 90)) for n in range(100, 300)]
SHARD_OPTIONS = {"sequence_length": 256, "sequences_per_shard": 150, "waves": 3}
FRAGMENTS = [
    "a",
    "b1",
    "'s",
    "!",
    "! !",
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "é",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(VOCABULARY_PATH)


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    docs = with_conflicting_columns(
        documents(spark, CORPUS), "bin", "slot", "tokens", "copies"
    )
    return write_token_shards(
        docs, str(tmp_path_factory.mktemp("shards")), VOCABULARY_PATH, **SHARD_OPTIONS
    )


def decode_shard_documents(shards, encoding):
    """Read shard files directly, unshuffle, and decode documents split on end-of-text tokens."""
    layout = shards.layout
    shard_bytes = {}
    decoded_docs = []
    token_buffer = []
    for row in shards.index().orderBy("sequence_no").collect():
        if row.shard not in shard_bytes:
            shard_bytes[row.shard] = Path(shards.locate(row.slot)[0]).read_bytes()
        dtype = f"<u{layout.id_bytes}"
        ids = np.frombuffer(
            shard_bytes[row.shard], dtype, layout.sequence_length + 1, row.byte_offset
        )
        assert set(ids[row.n_tokens :]) == {layout.end_id}
        for doc_id, segment in zip(
            row.doc_ids, np.split(ids[: row.n_tokens], row.doc_starts[1:])
        ):
            token_buffer += segment.tolist()
            if token_buffer[-1] == layout.end_id:
                decoded_docs.append((doc_id, encoding.decode(token_buffer[:-1])))
                token_buffer = []
    return in_order(decoded_docs)


@given(st.integers(0, 700), st.text(max_size=3))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    permuted = permutation.apply(indices)
    assert sorted(permuted) == list(indices) == list(permutation.invert(permuted))


def test_permutation_decorrelates_indices_depends_on_key_and_supports_large_domains():
    indices = np.arange(5000)
    first, second = (FeistelPermutation(5000, key).apply(indices) for key in "ab")
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(10**13 + 1, "a")
    assert list(large_permutation.invert(large_permutation.apply(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").apply([5])


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_batch_encoding_matches_per_text_encoding(encoding, texts):
    encoded = encode_texts(encoding, [text.encode() for text in texts])
    expected = [
        [*encoding.encode_ordinary(text), encoding.max_token_value] for text in texts
    ]
    assert [tokens.tolist() for tokens in encoded] == expected


def test_documents_round_trip_through_shard_files(shards, encoding):
    assert decode_shard_documents(shards, encoding) == in_order(
        (i, text or "") for i, text in CORPUS
    )


def test_slots_match_permutation_and_shards_have_fixed_stride(shards):
    layout = shards.layout
    sequence_numbers, slots = zip(*rows(shards.index(), "sequence_no", "slot"))
    assert sequence_numbers == tuple(range(layout.n_sequences))
    assert slots == tuple(
        FeistelPermutation(layout.n_sequences, layout.key).apply(sequence_numbers)
    )
    assert layout.n_shards > 6
    for first_slot in range(0, layout.n_sequences, 150):
        n_records = min(150, layout.n_sequences - first_slot)
        assert (
            os.path.getsize(shards.locate(first_slot)[0]) == n_records * layout.stride
        )


def test_read_resumes_from_any_slot(spark, shards):
    all_rows = rows(shards.read())
    reopened = TokenShards(spark, shards.folder)
    assert [slot for slot, _ in all_rows] == list(range(shards.layout.n_sequences))
    for slot in (150, 451, len(all_rows)):
        assert rows(reopened.read(slot)) == all_rows[slot:]
    path, offset = shards.locate(451)
    assert Path(path).read_bytes()[offset:].startswith(all_rows[451][1])


def test_shuffle_order_depends_on_key_but_not_partitioning(spark, shards, tmp_path):
    def write_and_read(key):
        docs = documents(spark, CORPUS[::-1], 5)
        rewritten = write_token_shards(
            docs, str(tmp_path / key), VOCABULARY_PATH, key=key, **SHARD_OPTIONS
        )
        return [tokens for _, tokens in rows(rewritten.read())]

    original = [tokens for _, tokens in rows(shards.read())]
    reshuffled = write_and_read("epoch-1")
    assert write_and_read("epoch-0") == original != reshuffled and sorted(
        reshuffled
    ) == sorted(original)


def test_heavily_duplicated_row_is_distributed_across_bins(
    spark, encoding, monkeypatch, tmp_path
):
    monkeypatch.setattr(packing, "BIN_BYTES", 500)
    monkeypatch.setattr(packing, "_COPIES_PER_RUN", 70)
    records = [(1, make_random_text(1, 20))] * 300
    written, rewritten = (
        write_token_shards(
            documents(spark, records, n),
            f"{tmp_path}/{n}",
            VOCABULARY_PATH,
            **SHARD_OPTIONS,
        )
        for n in (6, 1)
    )
    assert decode_shard_documents(written, encoding) == records
    assert written.index().where("n_tokens < 256").count() > 2
    assert rows(written.read()) == rows(rewritten.read())


def test_job_packing_and_order_match_reference_implementation(
    spark, encoding, tmp_path
):
    records = [(n, make_random_text(n, 40 * n)) for n in range(30)]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    hash_ordered = rows(documents(spark, records), xxhash64("text", "doc_id"), "text")
    end_id = encoding.max_token_value
    stream = [
        token
        for _, text in hash_ordered
        for token in (*encoding.encode_ordinary(text), end_id)
    ]
    sequences = list(batched(stream, 2048))

    def make_expected_row(sequence_no, ids):
        padded = np.array(ids + (end_id,) * (2048 - len(ids)), "<u2").tobytes()
        slot = brute_force.feistel_permute(sequence_no, len(sequences), "epoch-0")
        return sequence_no, slot, len(ids), hashlib.sha256(padded).hexdigest()

    result_df = training_shards(spark, str(tmp_path))
    assert len(sequences) > 16
    assert rows(result_df, "sequence_no", "slot", "n_tokens", "tokens_sha256") == [
        make_expected_row(*indexed_sequence)
        for indexed_sequence in enumerate(sequences)
    ]


def test_large_vocabulary_uses_four_byte_token_ids(spark, tmp_path):
    path = tmp_path / "wide.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(bytes([n])).decode()} {70_000 + n}\n"
            for n in range(256)
        )
    )
    written = write_token_shards(
        documents(spark, [(1, "a é")]), str(tmp_path / "out"), str(path)
    )
    assert written.layout.id_bytes == 4
    assert decode_shard_documents(written, load_encoding(str(path))) == [(1, "a é")]


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    empty = write_token_shards(documents(spark, []), str(tmp_path), VOCABULARY_PATH)
    assert empty.read().collect() == empty.index().collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), str(tmp_path), VOCABULARY_PATH)
