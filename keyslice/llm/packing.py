"""Pack tokenized documents into fixed-length sequences.

Documents are hash-partitioned into *bins*, and each bin is packed independently. The output
therefore does not depend on the input partitioning, and only a bin's last sequence needs padding.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyslice.llm.rows import ROW_KEY, limit_arrow_batch_size, wrap_rows
from keyslice.llm.scratch import ScratchSpace
from keyslice.llm.tokenizer import encode_texts

BIN_BYTES = 2**19
# Cap the bin count so that a table of bin sizes stays small. Past the cap, bins get larger instead.
MAX_BINS = 2**20

_SCHEMA = "bin long, number long, n_tokens int, doc_ids array<long>, doc_starts array<int>, tokens binary"
# Larger blocks have a higher share of duplicate words, which only need to be encoded once.
_BLOCK_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64
_SEQUENCES_PER_BATCH = 512
_COPIES_PER_RUN = 10_000


def token_id_dtype(encoding: tiktoken.Encoding) -> np.dtype:
    """Return the smallest little-endian dtype that fits every token id."""
    return np.dtype("<u2" if encoding.max_token_value < 2**16 else "<u4")


def pack_sequences(
    docs: DataFrame, encoding: tiktoken.Encoding, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per sequence, with its ``bin``, ``number`` within the bin and ``tokens``."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))
    padding = np.full(length, encoding.max_token_value, token_id_dtype(encoding))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = _encode(batches, broadcast_encoding.value)
        sequences = (
            {"bin": bin_id, "number": sequence_index} | sequence
            for bin_id, bin_docs in itertools.groupby(encoded_docs, itemgetter(0))
            for sequence_index, sequence in enumerate(
                _build_sequences(bin_docs, padding)
            )
        )
        for batch in itertools.batched(sequences, _SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return _shuffle_into_bins(wrap_rows(docs), scratch).mapInArrow(
        pack_partition, _SCHEMA
    )


def _shuffle_into_bins(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Repartition documents by bin, sorting each bin so that duplicate rows are far apart.

    Hot keys, whose duplicates alone would overflow a bin, are salted to spread them across bins.
    """
    key_stats = scratch.store(
        rows.groupBy(*ROW_KEY).agg(
            count("*").alias("copies"), F.sum(octet_length("text") + 1).alias("load")
        ),
        total=F.sum("load"),
    )
    total_bytes = key_stats.measures["total"] or 1
    n_bins = min(math.ceil(total_bytes / BIN_BYTES), MAX_BINS)
    hot_keys = scratch.store(
        key_stats.df.where((col("copies") > 2) & (col("load") > total_bytes / n_bins))
    )
    rows = rows.select(*ROW_KEY, "doc_id", "text")
    salted_df = rows.join(hot_keys.side, ROW_KEY, "left_anti").withColumn(
        "salt", lit(None).cast("long")
    )
    if hot_keys.n_rows:
        distinct_hot_df = rows.join(hot_keys.side, ROW_KEY).drop("load").distinct()
        salted_df = salted_df.unionByName(_explode_salted_copies(distinct_hot_df))
    binned_df = salted_df.withColumn(
        "bin", pmod(xxhash64(*ROW_KEY, "salt"), lit(n_bins))
    ).drop("salt")
    copy_number = row_number().over(
        Window.partitionBy("digest", "bin", "id").orderBy("id")
    )
    return (
        binned_df.repartition("bin")
        .withColumn("copy_no", copy_number)
        .sortWithinPartitions("bin", "copy_no", "digest", "id")
        .select("bin", "doc_id", col("text").cast("binary"))
    )


def _explode_salted_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a sequential ``salt``, in chunks spread over tasks."""
    chunks_df = rows.withColumn(
        "first", expr(f"explode(sequence(1L, copies, {_COPIES_PER_RUN}))")
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN - 1}, copies)))"
    )
    return (
        chunks_df.repartition(n_partitions, *ROW_KEY, "first")
        .withColumn("salt", salts)
        .drop("first", "copies")
    )


def _encode(
    batches: Iterable[pa.RecordBatch], encoding: tiktoken.Encoding
) -> Iterator[tuple]:
    """Tokenize the documents, yielding ``(bin, doc_id, tokens)`` for each."""
    for block in _blocks(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        bin_ids, doc_ids, texts = zip(*block)
        yield from zip(bin_ids, doc_ids, encode_texts(encoding, texts))


def _blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    block, n_bytes = [], 0
    for bin_id, doc_id, text in rows:
        block.append((bin_id, doc_id, text))
        n_bytes += len(text) + _ROW_OVERHEAD_BYTES
        if n_bytes >= _BLOCK_BYTES:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _build_sequences(members: Iterable[tuple], padding: np.ndarray) -> Iterator[dict]:
    buffer, n_tokens, doc_ids, doc_starts = padding.copy(), 0, [], []

    def build_record() -> dict:
        metadata = {"n_tokens": n_tokens, "doc_ids": doc_ids, "doc_starts": doc_starts}
        return metadata | {"tokens": buffer.tobytes()}

    for _, doc_id, tokens in members:
        while len(tokens):
            chunk, tokens = np.split(tokens, [len(padding) - n_tokens])
            buffer[n_tokens : n_tokens + len(chunk)] = chunk
            doc_ids.append(doc_id)
            doc_starts.append(n_tokens)
            n_tokens += len(chunk)
            if n_tokens == len(padding):
                yield build_record()
                buffer, n_tokens, doc_ids, doc_starts = padding.copy(), 0, [], []
    if n_tokens:
        yield build_record()
