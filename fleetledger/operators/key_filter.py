"""Pre-shuffle filtering of rows against another table's keys.

The keys are summarised in a blocked Bloom filter. It has at most 2^20 rows of two longs regardless
of the key count, so it can always be broadcast. The false positive rate is under 5% for up to eight
million keys; beyond that it rises, but results are unaffected.
"""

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

MAY_MATCH = "_may_match"

_WORD_BITS = 20
_BITS_PER_KEY = 3


def _word_index_and_mask(keys: list[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_BITS), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def mark_possible_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``MAY_MATCH``, which is true for every row whose key is in ``keys_df``, including null.

    ``df`` must have the columns of ``keys_df`` with the same types. False positives are possible,
    but equal keys get the same flag.
    """
    word_index, mask = _word_index_and_mask(keys_df.columns)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(MAY_MATCH, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def filter_possible_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys_df`` or is a Bloom filter false positive."""
    return mark_possible_matches(df, keys_df).filter(MAY_MATCH).drop(MAY_MATCH)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Each result scans ``df``."""
    flagged = mark_possible_matches(df, keys_df)
    return flagged.filter(MAY_MATCH).drop(MAY_MATCH), flagged.filter(
        ~col(MAY_MATCH)
    ).drop(MAY_MATCH)
