"""Pre-filter a large table before a join when the key set is too large to broadcast.

The keys are hashed into a Bloom filter of bounded size, each setting three bits in one 64-bit word. The false positive
rate grows with the number of keys, so the filter must be followed by an exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import is_true

_WORD_BITS = 19


def split_by_key_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that might match one of the keys and rows that definitely do not. Matching is null-safe.

    `df` must contain every column of `keys`. Key values are cast to the corresponding column types in `df`.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (20, 26, 32)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = is_true(F.col("_bits").bitwiseAND(bitmask) == bitmask)
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
