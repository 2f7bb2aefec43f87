"""Detect test set contamination in a corpus with a word-level Aho-Corasick automaton.

Test set words are dictionary-encoded, and all their n-grams are compiled into one
``AhoCorasickAutomaton`` that every executor memory-maps. Each text is converted to word ids and
scanned once, and the matches are mapped back to character offsets.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    translate,
)

from keyslice.files import write_bytes_atomic, qualify_path
from keyslice.llm.arrays import (
    sizes_to_offsets,
    spans_to_mask,
    sizes_to_segment_ids,
    ranges,
    build_struct_lists,
    find_true_runs,
)
from keyslice.llm.automaton import UNKNOWN_WORD_ID, AhoCorasickAutomaton
from keyslice.llm.rows import (
    Columns,
    limit_arrow_batch_size,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.texts import ALPHANUMERIC, TextBatch, WordSpans
from keyslice.workspace import scratch_folder

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_TYPE = "array<struct<start:int,end:int,first_word:int,n_words:int>>"
_SCAN_RESULT_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
_BLOCK_BYTES = 2**21


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_item_words: int = 10_000_000,
) -> DataFrame:
    """Find spans of each full text that match ``window_words`` consecutive words of a test item.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.
    An item shorter than the window must match in full, and an item without words matches nothing.

    Adds or replaces these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``hit_spans``: the runs of matched words, with their code point offsets ``start`` and ``end``
      (exclusive) in the original text, their ``first_word`` and their ``n_words``.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. An item with a null
      id is matched but not listed.
    - ``contaminated``: whether there is a match and at least ``min_hit_percent`` percent of the
      words are matched.

    A null or empty text is never contaminated. Rows are scanned independently, so duplicate rows
    get the same result and empty input gives empty output. The documents are not shuffled.

    Args:
        items: Test items with an ``item_id`` column and the ``fields`` columns, such as a question
            and its answer. Each field is matched separately.
        max_item_words: The maximum total word count of the items. This bounds the size of the
            automaton, which takes up to ``24 * window_words`` bytes per item word, and three times
            that during construction.

    Raises:
        ValueError: if the items exceed ``max_item_words``. Checked before they are collected.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    with ScratchSpace(spark, "decontamination") as scratch:
        tokenized = scratch.store(
            _tokenize_items(items, fields), n_words=F.sum(size("words"))
        )
        if (n_words := tokenized.measures["n_words"] or 0) > max_item_words:
            raise ValueError(
                f"the items have {n_words} words: raise max_item_words if they fit"
            )
        scan = partial(
            _scan_block,
            *_distribute_automaton(spark, tokenized.df.toArrow(), window_words),
        )
    scan_result = make_text_udf(scan, _SCAN_RESULT_SCHEMA, _BLOCK_BYTES)(col("text"))
    scanned_df = (
        wrap_rows(docs)
        .select("row", scan_result.alias("found"))
        .select("row", "found.*")
    )
    n_hit = aggregate("hit_spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n)
    return unwrap_rows(
        scanned_df,
        "n_words",
        "hit_spans",
        n_hit=n_hit,
        item_ids=sort_array(array_compact("item_ids")),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
    )


def _tokenize_items(items: DataFrame, fields: Sequence[str]) -> DataFrame:
    texts = items.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    return texts.select("item_id", words).where(size("words") > 0).distinct()


def _distribute_automaton(
    spark: SparkSession, items: pa.Table, window_words: int
) -> tuple[str, Broadcast]:
    """Build the automaton, distribute it as a file, and broadcast its word and id dictionaries."""
    texts = items["words"].combine_chunks()
    words = texts.flatten().dictionary_encode()
    sizes = texts.value_lengths().to_numpy()
    ids = items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    n_windows = np.maximum(sizes - window_words + 1, 1)
    starts = ranges(sizes_to_offsets(sizes)[:-1], n_windows)
    text_ids = sizes_to_segment_ids(n_windows)
    lengths = np.minimum(sizes, window_words)[text_ids]
    labels = ids.indices.to_numpy()[text_ids]
    automaton = AhoCorasickAutomaton.build(
        words.indices.to_numpy(), starts, lengths, labels
    )
    # SparkFiles identifies files by name, so the name must be unique.
    file_name = f"{uuid.uuid4().hex}.arrow"
    path = f"{scratch_folder(spark, 'automaton')}/{file_name}"
    write_bytes_atomic(spark, path, automaton.to_bytes())
    spark.sparkContext.addFile(qualify_path(spark, path))
    dictionaries = words.dictionary.cast(pa.large_binary()), ids.dictionary
    return file_name, spark.sparkContext.broadcast(dictionaries)


def _scan_block(file_name: str, numbered: Broadcast, texts: TextBatch) -> Columns:
    automaton, (vocabulary, ids) = (
        AhoCorasickAutomaton.open(SparkFiles.get(file_name)),
        numbered.value,
    )
    words = texts.words(ALPHANUMERIC)
    text_ids = words.owners
    word_offsets = sizes_to_offsets(words.counts)
    word_ids = pc.index_in(
        _to_binary_array(texts.lower(), words), vocabulary
    ).fill_null(UNKNOWN_WORD_ID)
    last_words, states = automaton.scan(word_ids.to_numpy())
    first_words = last_words + 1 - automaton.lengths[states]
    in_same_text = text_ids[first_words] == text_ids[last_words]
    hit_mask = spans_to_mask(
        len(text_ids), first_words[in_same_text], last_words[in_same_text] + 1
    )

    hit_text_ids, hit_states = _distinct_pairs(
        text_ids[last_words[in_same_text]], states[in_same_text]
    )
    labels, counts = automaton.labels_of(hit_states)
    hit_text_ids, labels = _distinct_pairs(np.repeat(hit_text_ids, counts), labels)
    id_offsets = np.searchsorted(hit_text_ids, np.arange(len(texts) + 1))
    item_ids = pa.ListArray.from_arrays(id_offsets, ids.take(labels))

    first_words, last_words = find_true_runs(hit_mask, text_ids)
    spans = build_struct_lists(
        len(texts),
        text_ids[first_words],
        start=texts.characters_before(words.starts[first_words], text_ids[first_words]),
        end=texts.characters_before(words.ends[last_words], text_ids[first_words]),
        first_word=first_words - word_offsets[text_ids[first_words]],
        n_words=last_words - first_words + 1,
    )
    return {"n_words": words.counts, "hit_spans": spans, "item_ids": item_ids}


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _to_binary_array(texts: TextBatch, words: WordSpans) -> pa.Array:
    word_bytes = np.frombuffer(texts.raw, np.uint8, texts.bounds[-1])[
        texts.flags(ALPHANUMERIC)
    ]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(words.sizes)),
        pa.py_buffer(word_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words.sizes), buffers)
