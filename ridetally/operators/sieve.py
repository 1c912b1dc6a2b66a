"""Bloom filter for matching rows against any number of hashes without shuffling the rows.

A full list of hashes could be too large to broadcast, and a non-broadcast join shuffles every row,
so a fixed-size Bloom filter is used instead. It has no false negatives. False positives increase
as the filter fills up, but only affect performance.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, shiftrightunsigned

# The broadcast is capped at 2 ** 21 64-bit words, or 32 MiB including keys. Ten million hashes
# give a false positive rate of about 1%.
WORD_BITS = 21
_BITS_PER_HASH = 3


def flag_bloom_matches(
    df: DataFrame, target_hashes: DataFrame, hash_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if ``hash_col`` is in ``target_hashes``, with rare false positives."""
    word_index = shiftrightunsigned(hash_col, 64 - WORD_BITS)
    bits = [
        expr(f"shiftleft(1L, int(({hash_col} >> {6 * n}) & 63))")
        for n in range(_BITS_PER_HASH)
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = target_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.join(broadcast(bloom_filter), word_index == bloom_filter["_word"], "left")
        .withColumn(flag_col, bloom_filter["_bits"].bitwiseAND(mask).eqNullSafe(mask))
        .drop(bloom_filter["_word"], bloom_filter["_bits"])
    )


def filter_bloom_matches(
    df: DataFrame, target_hashes: DataFrame, hash_col: str
) -> DataFrame:
    """Return the rows flagged by :func:`flag_bloom_matches`."""
    return (
        flag_bloom_matches(df, target_hashes, hash_col, "_likely")
        .filter("_likely")
        .drop("_likely")
    )
