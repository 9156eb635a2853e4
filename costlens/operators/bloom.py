"""Blocked Bloom filters stored as DataFrames, with one filter per value of a group column.

All bits for a key fall in one 64-bit word, and each word is a row. A filter of any size can
therefore be built by aggregation and probed with one join, without loading it onto a single node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.operators.joins import lookup

# Together these give a false positive rate of about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 6


def _word_index(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.col("words"))


def _bit_mask(keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(F.lit("mask"), *keys)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filters(
    df: DataFrame, group_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build a filter per group, with its size in ``words`` and the ``bits`` of each used ``word``."""
    sizes = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / _KEYS_PER_WORD).alias("words")
    )
    by_word = lookup(df, sizes, [group_col]).groupBy(
        group_col, "words", _word_index(keys).alias("word")
    )
    return by_word.agg(F.bit_or(_bit_mask(keys)).alias("bits"))


def with_membership(
    df: DataFrame,
    filters: DataFrame,
    group_col: str,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely not in its group's filter, else true."""
    with_sizes = lookup(df, filters.select(group_col, "words").distinct(), [group_col])
    probed = lookup(
        with_sizes.withColumn("word", _word_index(keys)),
        filters.drop("words"),
        [group_col, "word"],
    )
    has_all_bits = F.col("bits").bitwiseAND(_bit_mask(keys)).eqNullSafe(_bit_mask(keys))
    return probed.select(*df.columns, has_all_bits.alias(output_col))
