"""A size-bounded Bloom filter for pre-filtering rows before a shuffle join.

The filter is a table of *blocks* of four 64-bit words. Each key sets one bit in each word of one
block. It is built with an aggregation and probed with a broadcast join, using only built-in
expressions.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from keyslice.workspace import materialize

KEYS_PER_BLOCK = 16
# Caps the bitset at 32 MB. Beyond this limit, more keys increase the false positive rate.
MAX_BLOCKS = 2**20

_WORD_COLUMNS = [f"__word_{word_index}" for word_index in range(4)]


class BloomFilter:
    """A Bloom filter on a string ``column`` of ``keys``, with a false positive rate near 1 in 300.

    Args:
        n_keys: The row count of ``keys``, used to size the filter.
    """

    def __init__(self, keys: DataFrame, column: str, n_keys: int) -> None:
        self._hash = xxhash64(column)
        self._n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        hash_col = col("hash")
        hashes = keys.select(
            self._hash.alias("hash"), self._block(self._hash).alias("__block")
        )
        word_aggs = (
            bit_or(_bit(hash_col, i)).alias(word)
            for i, word in enumerate(_WORD_COLUMNS)
        )
        # Hashes are smaller than blocks, so repartition before aggregating to reduce shuffle size.
        self._blocks = materialize(
            hashes.repartition("__block").groupBy("__block").agg(*word_aggs)
        )

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value might be in the key set, without a shuffle."""
        return self._join(df, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value is definitely not in the key set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = (
            col(word).bitwiseAND(_bit(self._hash, i)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        )
        join_condition = reduce(
            operator.and_, bit_checks, self._block(self._hash) == col("__block")
        )
        return df.join(broadcast(self._blocks), join_condition, how)

    def _block(self, hash_col: Column) -> Column:
        return shiftrightunsigned(hash_col, 6 * len(_WORD_COLUMNS)) % self._n_blocks


def _bit(hash_col: Column, word_index: int) -> Column:
    bit_index = shiftright(hash_col, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
