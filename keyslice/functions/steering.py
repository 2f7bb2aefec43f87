"""Compute salts that route rows to specific buckets of a hash-bucketed table.

For a table bucketed by ``(key, salt)``, Spark assigns a row to bucket ``pmod(hash(key, salt), n)``.
The hash is 32-bit MurmurHash3, which is fixed by Spark's storage format, and every step that mixes
in a trailing integer is invertible. So for any key, exactly one ``salt`` produces a given target
hash. The salt depends only on the key and the target, so equal keys get equal salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftright

# MurmurHash3 constants for block mixing and the final avalanche.
_MURMUR3_BLOCK_MULTIPLIERS = (0xCC9E2D51, 0x1B873593)
_MURMUR3_BLOCK_ADDEND = 0xE6546B64
_MURMUR3_FINALIZER_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)

_UINT32_MODULUS = 2**32


def with_hash_salt(
    df: DataFrame, salt_col: str, key: Column, target_hash: Column
) -> DataFrame:
    """Add an integer column ``salt_col`` such that ``hash(key, salt_col) == target_hash``."""
    word = col("__word")
    inverse_steps = (
        word.bitwiseXOR(shiftright(word, 16)),
        _modular_divide(word, _MURMUR3_FINALIZER_MULTIPLIERS[1]),
        word.bitwiseXOR(shiftright(word, 13)).bitwiseXOR(shiftright(word, 26)),
        _modular_divide(word, _MURMUR3_FINALIZER_MULTIPLIERS[0]),
        word.bitwiseXOR(shiftright(word, 16)).bitwiseXOR(4) - _MURMUR3_BLOCK_ADDEND,
        _modular_divide(word, 5),
        _rotate_right(word, 13).bitwiseXOR(F.hash(key)),
        _modular_divide(word, _MURMUR3_BLOCK_MULTIPLIERS[1]),
        _rotate_right(word, 15),
        _modular_divide(word, _MURMUR3_BLOCK_MULTIPLIERS[0]) + _UINT32_MODULUS // 2,
    )
    for step in (target_hash.cast("long"), *inverse_steps):
        df = df.withColumn("__word", step.bitwiseAND(_UINT32_MODULUS - 1))
    return df.withColumn(salt_col, (word - _UINT32_MODULUS // 2).cast("int")).drop(
        "__word"
    )


def _modular_divide(word: Column, odd_factor: int) -> Column:
    """Multiply by the factor's inverse modulo 2**32, using its signed form to avoid overflow."""
    return word * (
        (pow(odd_factor, -1, _UINT32_MODULUS) + _UINT32_MODULUS // 2) % _UINT32_MODULUS
        - _UINT32_MODULUS // 2
    )


def _rotate_right(word: Column, bits: int) -> Column:
    return shiftright(word, bits).bitwiseOR(shiftleft(word, 32 - bits))
