"""Bloom filter for ruling out most rows that cannot match a set of keys, without shuffling them.

The filter is stored as a table of 64-bit words. It has at most `WORDS` rows regardless of the number of keys, so it
can always be broadcast. There are no false negatives, but the false positive rate grows as the filter fills, so an
exact check must follow.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

WORDS = 1 << 19
BITS_PER_KEY = 3


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the `key` column. Null is treated as a value."""
    return df.groupBy(_word(key).alias("_word")).agg(bit_or(_bits(key)).alias("_bits"))


def flag_candidates(
    rows: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the value is not in the filter. `column` must match the filter's key type."""
    joined = rows.join(broadcast(bloom_filter), _word(column) == col("_word"), "left")
    might_contain = equal_null(col("_bits").bitwiseAND(_bits(column)), _bits(column))
    return joined.select(*rows.columns, might_contain.alias(flag_col))


def _word(column: str) -> Column:
    return pmod(xxhash64(column), lit(WORDS))


def _bits(column: str) -> Column:
    """Return the value's bit mask. Each position uses six high bits of the hash, since the low bits select the word."""
    positions = [
        shiftrightunsigned(xxhash64(column), 58 - 6 * i).bitwiseAND(63)
        for i in range(BITS_PER_KEY)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
