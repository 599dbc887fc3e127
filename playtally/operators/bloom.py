"""A Bloom filter implemented with built-in functions, to pre-filter a large table before a join."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is capped at this many 64-bit words (32 MB in total), regardless of the key count.
# The false positive rate is 1% at ten million keys and increases beyond that.
NUM_FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Iterable[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, plus a few false positives, without shuffling it."""
    key_hash = f"xxhash64({', '.join(key_cols)})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 32), {NUM_FILTER_WORDS}) AS _word"
    )
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bits))
    filter_words = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    candidates = df.select("*", word_index).join(F.broadcast(filter_words), "_word")
    return candidates.where(F.col("_bits").bitwiseAND(mask) == mask).drop(
        "_word", "_bits"
    )
