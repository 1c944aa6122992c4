"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets a few bits of a single 64-bit word (a register-blocked filter). Building is then a
bitwise OR aggregation, and probing is an equi-join on the word index.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.functions.numbers import single_bit_mask
from txgate.sources.workspace import materialize

# These give a false positive rate of about 0.4% with roughly three bytes of storage per key.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def _word_index(key_hash: Column, word_count: int) -> Column:
    return F.pmod(key_hash, F.lit(word_count)).alias("word")


def _bit_mask(key_hash: Column) -> Column:
    secondary_hash = F.xxhash64(key_hash)
    bits = (
        single_bit_mask(F.shiftright(secondary_hash, 6 * i))
        for i in range(_BITS_PER_KEY)
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a filter of `word`, `bits` and `word_count`. Duplicates and order have no effect."""
    hashes = materialize(df.select(F.xxhash64(*keys).alias("key_hash")))
    key_hash = F.col("key_hash")
    word_count = (
        hashes.agg(F.approx_count_distinct(key_hash)).first()[0] // _KEYS_PER_WORD + 1
    )
    return (
        hashes.groupBy(_word_index(key_hash, word_count))
        .agg(F.bit_or(_bit_mask(key_hash)).alias("bits"))
        .withColumn("word_count", F.lit(word_count).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a flag that is true for every key in the filter. False positives are possible."""
    metadata = bloom_df.select("word_count").first()
    if metadata is None:
        return df.withColumn(flag_col, F.lit(False))
    key_hash = F.xxhash64(*keys)
    mask = _bit_mask(key_hash)
    return (
        df.select("*", _word_index(key_hash, metadata.word_count))
        .join(bloom_df, "word", "left")
        .select(
            *df.columns, F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
        )
    )
