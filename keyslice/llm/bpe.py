"""Encode texts to token ids with a pretrained byte-pair encoding (BPE) vocabulary, and decode them.

A small set of words makes up most of a corpus. These are counted, encoded once, and compiled into
a ``Lexicon`` that every executor memory-maps. Encoding looks words up in that transducer and falls
back to the merge rules for missing words. Both paths produce the same ids, which match those of
the tokenizers library without special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, length
from tokenizers import Tokenizer

from keyslice.files import write_bytes_atomic, qualify_path
from keyslice.llm.arrays import (
    sizes_to_offsets,
    build_id_lists,
    merge_by_indices,
    ranges,
)
from keyslice.llm.lexicon import MAX_WORD_BYTES, Lexicon
from keyslice.llm.merges import BpeMerges
from keyslice.llm.rows import Columns, annotate, map_texts
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.splitting import (
    ADDED_TOKEN_MARKER,
    BYTE_TO_UNICODE,
    Splitter,
    PreTokenizedTexts,
    token_to_bytes,
)
from keyslice.llm.texts import TextBatch
from keyslice.workspace import scratch_folder

# Words are deduplicated per block, so larger blocks need fewer lookups overall.
_BLOCK_BYTES = 2**22


@dataclass(frozen=True)
class _DecodeTable:
    """The decoded bytes for each token id, and the separator used to join tokens."""

    tokens: pa.Array
    separator: bytes


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a local ``tokenizer.json`` and broadcast to executors.

    Raises:
        ValueError: if the file describes an unsupported tokenizer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        text = Path(path).read_text(encoding="utf-8")
        config = json.loads(text)
        _validate_tokenizer_config(config)
        tokenizer = Tokenizer.from_str(text)
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        # Broadcast plain values only, so executors can deserialize them without this package.
        self._shared = spark.sparkContext.broadcast(
            {
                "splitter": vars(
                    Splitter.of(
                        tokenizer.normalizer, tokenizer.pre_tokenizer, list(added)
                    )
                ),
                "merges": vars(_read_merges(config["model"])),
                "added": {
                    ADDED_TOKEN_MARKER + token.encode(): [token_id]
                    for token, token_id in added.items()
                },
                "spellings": [
                    vars(_build_decode_table(config, readable))
                    for readable in (False, True)
                ],
            }
        )

    def split(self, texts: TextBatch) -> PreTokenizedTexts:
        """Normalize texts and pre-tokenize them into words."""
        return Splitter(**self._shared.value["splitter"]).split(texts.each())

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words by applying the BPE merge rules. An added token maps to a single id."""
        is_added = pc.starts_with(words, ADDED_TOKEN_MARKER).to_numpy(False)
        merged = BpeMerges(**self._shared.value["merges"]).apply(
            words.filter(~is_added)
        )
        added = [
            self._shared.value["added"][word]
            for word in words.filter(is_added).to_pylist()
        ]
        indices = [np.flatnonzero(~is_added), np.flatnonzero(is_added)]
        return merge_by_indices(indices, [merged, pa.array(added, merged.type)])

    def spell(self, ids: pa.ListArray, readable: bool) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        decode_table = _DecodeTable(**self._shared.value["spellings"][readable])
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(decode_table.tokens))
        tokens = decode_table.tokens.take(pa.array(flat_ids, mask=is_unknown))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, decode_table.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def compile_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    *,
    max_words: int = 150_000,
) -> str:
    """Write a lexicon that maps the most frequent words in the corpus to their token ids.

    A word must occur at least twice, and ties are broken in ascending word order. Null and empty
    texts contribute no words, and a corpus without words gives an empty lexicon. The lexicon
    affects only encoding speed.

    Args:
        folder: The output directory. Defaults to the shared scratch folder.
        max_words: The maximum number of words to collect to the driver and compile.

    Returns:
        The path of the lexicon file, for use in ``encode_documents`` with the same vocabulary.
    """
    spark = docs.sparkSession

    def count_words(texts: TextBatch) -> Columns:
        words = vocabulary.split(texts)
        return {"word": words.distinct, "times": np.bincount(words.numbers)}

    block_counts = map_texts(
        docs, count_words, "word binary, times long", block_bytes=_BLOCK_BYTES
    )
    word_counts = (
        block_counts.where(length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("times").alias("times"))
    )
    with ScratchSpace(spark, "words") as scratch:
        top_words = _select_top_words(
            scratch.store(word_counts.where("times > 1")).df, max_words
        )
        words = scratch.store(top_words).df.toArrow()["word"].combine_chunks()
    lexicon = Lexicon.compile(
        zip(words.to_pylist(), vocabulary.merge(words).to_pylist())
    )
    # SparkFiles identifies files by name, so the name must be unique.
    path = f"{folder or scratch_folder(spark, 'lexicon')}/{uuid.uuid4().hex}.lexicon"
    write_bytes_atomic(spark, path, lexicon.to_bytes())
    return path


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str
) -> DataFrame:
    """Add or replace a ``token_ids`` column with the encoding of each full text.

    A null or empty text has no ids. An added token that appears in a text is encoded as its own
    id. Rows are encoded independently and without a shuffle, so duplicate rows get the same ids
    and empty input gives empty output. Encoding time is roughly linear in word length.
    """
    encode = _build_encoder(docs.sparkSession, vocabulary, lexicon_path)
    schema = "token_ids array<int>"
    return annotate(
        docs, lambda texts: {"token_ids": encode(texts)}, schema, _BLOCK_BYTES
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_path: str,
    build_columns: Callable[..., Columns] = dict,
    schema: str = "token_ids array<int>, decoded_text string",
) -> DataFrame:
    """Run the equivalent of ``encode_documents`` and ``decode_ids`` in a single Python pass.

    Token ids and decoded texts are several times larger than the input, so they leave the Python
    worker only if ``build_columns`` returns them.

    Args:
        build_columns: Takes a block's ``token_ids`` and ``decoded_text`` Arrow arrays and returns
            the ``schema`` columns to add or replace. By default, returns both arrays.
    """
    encode = _build_encoder(docs.sparkSession, vocabulary, lexicon_path)

    def encode_and_decode(texts: TextBatch) -> Columns:
        ids = encode(texts)
        return build_columns(
            token_ids=ids, decoded_text=vocabulary.spell(ids, readable=False)
        )

    return annotate(docs, encode_and_decode, schema, _BLOCK_BYTES)


def decode_ids(
    ids: Column | str, vocabulary: Vocabulary, *, readable: bool = False
) -> Column:
    """Decode an array of token ids to text, including special tokens. Null gives an empty string.

    Args:
        readable: A tokenizer without a decoder outputs raw byte-level tokens, including suffixes
            such as ``</w>``. If true, restore the original bytes and end each word with a space.
    """

    @arrow_udf("string")
    def spell(values: pa.Array) -> pa.Array:
        return vocabulary.spell(values, readable)

    return spell(ids)


def _build_encoder(
    spark: SparkSession, vocabulary: Vocabulary, lexicon_path: str
) -> Callable[[TextBatch], pa.ListArray]:
    """Distribute the lexicon to the executors and return a function that encodes one block."""
    spark.sparkContext.addFile(qualify_path(spark, lexicon_path))
    file_name = lexicon_path.rpartition("/")[2]

    def encode(texts: TextBatch) -> pa.ListArray:
        words = vocabulary.split(texts)
        cached_ids = Lexicon.open(SparkFiles.get(file_name)).look_up(words.distinct)
        is_missing = cached_ids.is_null().to_numpy(False)
        encoded_words = merge_by_indices(
            [np.flatnonzero(~is_missing), np.flatnonzero(is_missing)],
            [
                cached_ids.drop_null(),
                vocabulary.merge(words.distinct.filter(is_missing)),
            ],
        )
        starts = encoded_words.offsets.to_numpy()
        sizes = np.diff(starts)[words.numbers]
        ids = encoded_words.values.to_numpy()[ranges(starts[words.numbers], sizes)]
        return build_id_lists(ids, np.diff(sizes_to_offsets(sizes)[words.bounds]))

    return encode


def _select_top_words(counts: DataFrame, n_words: int) -> DataFrame:
    """Return the most frequent words, pruning rare ones with a log2 histogram before sorting."""
    magnitude = length(F.bin("times"))
    min_magnitude = 0
    running_total = 0
    for min_magnitude, bucket_size in sorted(
        counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (running_total := running_total + bucket_size) >= n_words:
            break
    return (
        counts.where(magnitude >= min_magnitude)
        .orderBy(desc("times"), "word")
        .limit(n_words)
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported))
        or decoder["type"] != "ByteLevel"
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if any(
        char + suffix not in model["vocab"]
        for char in BYTE_TO_UNICODE
        for suffix in suffixes
    ):
        raise ValueError("the vocabulary must have a token for every byte")
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(
        token[option] for token in config["added_tokens"] for option in match_options
    ):
        raise ValueError("added tokens must be matched just as they are written")


def _read_merges(model: dict) -> BpeMerges:
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    rules = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    byte_ids = [
        [vocab[char + suffix] for char in BYTE_TO_UNICODE]
        for suffix in ("", word_suffix)
    ]
    return BpeMerges.of(np.array(byte_ids), np.array(rules, np.int64).reshape(-1, 3))


def _build_decode_table(config: dict, readable: bool) -> _DecodeTable:
    model = config["model"]
    as_bytes = readable or config["decoder"] is not None
    word_suffix = readable and model.get("end_of_word_suffix")

    def decode_token(token: str) -> bytes:
        if word_suffix and token.endswith(word_suffix):
            return token_to_bytes(token.removesuffix(word_suffix)) + b" "
        return token_to_bytes(token) if as_bytes else token.encode()

    added = {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    tokens = {
        i: decode_token(token) for token, i in model["vocab"].items() if i not in added
    } | added
    tokens_by_id = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
    return _DecodeTable(tokens_by_id, b"" if as_bytes else b" ")
