"""Use a bounded-size Bloom filter to drop most unmatched rows before a join shuffles them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An 8 MiB bit array. The false positive rate is below 1% for up to four million keys and grows beyond that.
FILTER_WORDS = 1 << 20

_BITS_PER_KEY = 5


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Column | str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``key`` appears in ``keys_df``, plus any false positives, without shuffling ``df``.

    Uses a blocked Bloom filter (Putze et al., 2007) with all bits of a key in one 64-bit word. The filter is a
    table of at most ``num_words`` rows regardless of key count, probed by a broadcast join on the word index.
    """
    return _bloom_join(df, keys_df, key, num_words, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key: Column | str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys_df, key, num_words, "left_anti")


def _bloom_join(
    df: DataFrame, keys_df: DataFrame, key: Column | str, num_words: int, how: str
) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    positions = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions],
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
