"""Test byte-pair encoding against the tokenizers library, and the lexicon against a plain dict."""

import hashlib
import json
import os
import random
import sys
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyslice.llm import jobs, merges
from keyslice.llm.bpe import (
    Vocabulary,
    compile_lexicon,
    decode_ids,
    encode_documents,
    round_trip,
)
from keyslice.llm.lexicon import Lexicon
from keyslice.llm.texts import TextBatch
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table

FRAGMENTS = [
    *(
        "'s",
        "'LL",
        "'",
        "It",
        "the",
        "x",
        "7",
        "42",
        ".",
        ",",
        "!?",
        "<",
        "|",
        "</w>",
        "\u0338",
    ),
    *(
        '"',
        "##",
        "$",
        "%",
        "&",
        "(",
        ")",
        "*",
        "+",
        "/",
        "=",
        "@",
        ".\n",
        "x\nx",
        "\n\nx",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u200b",
        "\0",
    ),
    *(
        "e\u0301",
        "\u0301",
        "\xc9",
        "\xe4",
        "\u0130",
        "\u03a3",
        "\u1e9e",
        "\u1100\u1161",
        "\u4e2d",
    ),
    *(
        "\U0001f600",
        "\u0663",
        "\xbd",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, spark):
    """Return a vocabulary and the reference tokenizer loaded from the same file."""
    return Vocabulary(spark, get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, get_tokenizer_path("word_bpe_49k.json"))


def encode_with_reference(tokenizer, input_texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(input_texts), add_special_tokens=False
        )
    ]


def encode_with_vocabulary(vocabulary, input_texts):
    words = vocabulary.split(TextBatch.of([text.encode() for text in input_texts]))
    ids = vocabulary.merge(words.distinct).take(words.numbers)
    return [
        ids[start:end].flatten().to_pylist() for start, end in pairwise(words.bounds)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=6))
def test_encoding_and_decoding_match_reference(both, input_texts):
    vocabulary, tokenizer = both
    expected = encode_with_reference(tokenizer, input_texts)
    assert encode_with_vocabulary(vocabulary, input_texts) == expected
    decoded = vocabulary.spell(pa.array(expected, pa.list_(pa.int32())), readable=False)
    assert decoded.to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encoding_matches_reference_across_unicode_scripts(both):
    code_points = [
        *range(0x3200),
        *range(0x3200, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 211),
    ]
    input_texts = [
        f"{c}{c} a{c}b. {c} {c}{other}" for c, other in pairwise(map(chr, code_points))
    ]
    assert encode_with_vocabulary(both[0], input_texts) == encode_with_reference(
        both[1], input_texts
    )


@pytest.mark.parametrize("side_by_side_bytes", [0, 64, 10_000])
def test_both_merge_strategies_match_reference(both, monkeypatch, side_by_side_bytes):
    monkeypatch.setattr(merges, "_SIDE_BY_SIDE_BYTES", side_by_side_bytes)
    input_texts = ["a" * n for n in range(70)] + [
        "".join(make_random_words(n, n)) for n in range(60)
    ]
    assert encode_with_vocabulary(both[0], input_texts) == encode_with_reference(
        both[1], input_texts
    )


entries = st.dictionaries(
    st.lists(st.sampled_from(b"ab\0\xff"), max_size=5).map(bytes),
    st.lists(st.integers(0, 2), max_size=3),
)


@given(entries, entries)
def test_lexicon_is_minimal_transducer(word_to_ids, other_entries):
    lexicon = Lexicon.compile(word_to_ids.items())
    queries = [*other_entries, *word_to_ids]
    assert lexicon.look_up(pa.array(queries, pa.binary())).to_pylist() == list(
        map(word_to_ids.get, queries)
    )

    def compute_residual(prefix):
        matches = {
            word: ids for word, ids in word_to_ids.items() if word.startswith(prefix)
        }
        n_common_ids = len(os.path.commonprefix(list(matches.values())))
        return frozenset(
            (word[len(prefix) :], tuple(ids[n_common_ids:]))
            for word, ids in matches.items()
        )

    residuals = {
        compute_residual(word[:n]) for word in word_to_ids for n in range(len(word) + 1)
    }
    assert lexicon.n_states == len(residuals) + 1


def test_compiles_most_frequent_words_into_memory_mapped_file(
    spark, vocabulary, tmp_path
):
    lines = ["Walking talking once", "walking, TALKING walking", "b b a a"]
    docs = documents(spark, enumerate(lines))
    lexicon = Lexicon.open(
        compile_lexicon(docs, vocabulary, str(tmp_path), max_words=3)
    )
    words = pa.array([b"walking", b"a", b"b", b"talking", b"once", b"walk"])
    expected_ids = vocabulary.merge(words[:3]).to_pylist()
    assert lexicon.look_up(words).to_pylist() == [*expected_ids, None, None, None]
    assert not lexicon.keys.flags.owndata and not lexicon.keys.flags.writeable


def test_encoding_uses_lexicon_for_known_words(spark, vocabulary, tmp_path):
    # Use deliberately incorrect ids to identify which words were encoded by the lexicon.
    (tmp_path / "the wrong.lexicon").write_bytes(
        Lexicon.compile([(b"cat", [1, 2, 3])]).to_bytes()
    )
    docs = documents(spark, [(1, "a Cat")])
    encoded = encode_documents(docs, vocabulary, f"{tmp_path}/the wrong.lexicon")
    assert rows(encoded, "token_ids") == [([320, 1, 2, 3],)]


@pytest.mark.parametrize("max_words", [0, 500])
def test_edge_case_documents_match_reference_with_and_without_lexicon(
    spark, both, max_words
):
    vocabulary, tokenizer = both
    long_word = "".join(random.Random(0).choices("abcde\xe4", k=100_000))
    edge_cases = [
        *EDGE_CASE_DOCS,
        (9, "=" * 100_000),
        (10, long_word),
        (11, "".join(FRAGMENTS * 2)),
    ]
    docs = documents(spark, edge_cases)
    lexicon = compile_lexicon(docs, vocabulary, max_words=max_words)
    actual = encode_documents(docs, vocabulary, lexicon)
    actual = rows(
        actual, "doc_id", "text", "token_ids", decode_ids("token_ids", vocabulary)
    )
    assert Counter(row[:2] for row in actual) == Counter(edge_cases)
    expected = encode_with_reference(tokenizer, (row[1] or "" for row in actual))
    assert [row[2] for row in actual] == expected
    assert [row[3] for row in actual] == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )
    assert rows(round_trip(docs, vocabulary, lexicon)) == actual


def test_invalid_utf8_bytes_become_replacement_characters(both):
    words = both[0].split(TextBatch.of([b"ab\xff \xc3 c\xe4\xb8"]))
    ids = both[0].merge(words.distinct).take(words.numbers).flatten().to_pylist()
    assert [ids] == encode_with_reference(both[1], ["ab\ufffd \ufffd c\ufffd"])


def test_readable_decoding_skips_unknown_ids(spark, vocabulary):
    (ids,) = encode_with_vocabulary(vocabulary, ["Zo\xeb's"])
    ids_df = table(
        spark, "n int, ids array<int>", enumerate([[-1, *ids, None, 10**6], None, []])
    )
    actual = rows(ids_df, "n", decode_ids("ids", vocabulary, readable=True))
    assert actual == [(0, "zo\xeb 's "), (1, ""), (2, "")]


def test_preserves_extra_columns_and_handles_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS[:4]), "token_ids", "word", "times"
    )
    lexicon = compile_lexicon(docs.limit(0), vocabulary)
    assert_passes_columns_through(
        encode_documents(docs, vocabulary, lexicon), "token_ids"
    )
    assert encode_documents(docs.limit(0), vocabulary, lexicon).collect() == []
    assert round_trip(docs.limit(0), vocabulary, lexicon).collect() == []


@pytest.mark.parametrize(
    ("section", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("model", {"end_of_word_suffix": "</w>"}),
        ("pre_tokenizer", {"use_regex": False}),
        ("pre_tokenizer", {"add_prefix_space": True}),
    ],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, section, change):
    with open(get_tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    config[section] |= change
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary(spark, f"{tmp_path}/other.json")


def test_round_trip_job_matches_reference_on_sample_documents(spark, sample_folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    sample_docs = (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )

    def compute_digests(ids):
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (hashlib.sha256(text.encode()).hexdigest() for text in payloads)

    result = jobs.bpe_round_trip(spark, sample_folder)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1
    assert rows(result) == [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in zip(
            sample_docs["doc_id"], encode_with_reference(tokenizer, sample_docs["text"])
        )
    ]


def test_round_trip_job_handles_null_and_blank_texts(spark, tmp_path):
    documents(spark, enumerate([None, "", " \n"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    empty_digest = hashlib.sha256().hexdigest()
    actual = rows(jobs.bpe_round_trip(spark, str(tmp_path)))
    assert actual == [(doc_id, 0, empty_digest, empty_digest) for doc_id in range(3)]
