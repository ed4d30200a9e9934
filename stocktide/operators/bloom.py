"""A Bloom filter stored as a DataFrame, so it can exceed the memory of a single machine.

It is a split block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): a key hashes to one block of eight 64-bit words and sets one bit in each. A block
is a row, building is a ``bit_or`` aggregate, and probing is a join on the block index.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.schemas import LONG, build_schema
from stocktide.session import checkpoint_reliably

_WORDS = [f"word_{i}" for i in range(8)]

# Two bytes per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32

# Maximum number of blocks in a broadcast filter (72 MiB). Beyond 33 million keys, the false
# positive rate gradually increases.
_MAX_BROADCAST_BLOCKS = 2**20

FILTER_SCHEMA = build_schema(blocks=LONG, block=LONG, **dict.fromkeys(_WORDS, LONG))


def build_filter(df: DataFrame, key: str, max_blocks: float = math.inf) -> DataFrame:
    """Build a Bloom filter of non-null ``key`` values, sized by their approximate cardinality."""
    non_null_df = df.filter(F.isnotnull(key))
    cardinality = non_null_df.agg(F.approx_count_distinct(key)).first()[0]
    num_blocks = F.lit(
        max(1, min(math.ceil(cardinality / _KEYS_PER_BLOCK), max_blocks))
    ).cast("long")
    words = (F.bit_or(mask).alias(word) for word, mask in _bits(key).items())
    return (
        non_null_df.groupBy(_block(key, num_blocks))
        .agg(*words)
        .withColumn("blocks", num_blocks)
    )


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a column that is true for every key in the filter, with rare false positives."""
    num_blocks = bloom_filter.agg(F.max("blocks")).scalar()
    all_bits_set = reduce(
        operator.and_,
        (F.col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key).items()),
    )
    return (
        df.select("*", _block(key, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, all_bits_set.eqNullSafe(True).alias(output_col))
    )


class BloomKeyFilter:
    """A broadcast Bloom filter that splits rows by ``keys``. Equal keys get the same result."""

    def __init__(self, keys: Sequence[str], key_hashes: DataFrame) -> None:
        self._keys = keys
        self._words = checkpoint_reliably(
            build_filter(key_hashes, "_key", _MAX_BROADCAST_BLOCKS)
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._where(df, F.col("_wanted"))

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose keys are definitely not in the filter."""
        return self._where(df, ~F.col("_wanted"))

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        hashed = df.select("*", _key_hash(self._keys))
        probed = with_membership(hashed, "_key", F.broadcast(self._words), "_wanted")
        return probed.filter(condition).drop("_key", "_wanted")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that pass a broadcast Bloom filter built from ``keys_df``."""
    return build_key_filter(keys_df).passed(df)


def build_key_filter(keys_df: DataFrame) -> BloomKeyFilter:
    """Build a Bloom filter from a DataFrame that contains only key columns."""
    return BloomKeyFilter(keys_df.columns, keys_df.select(_key_hash(keys_df.columns)))


def build_duplicate_key_filter(
    df: DataFrame, keys: Sequence[str], other_df: DataFrame | None = None
) -> BloomKeyFilter:
    """Build a Bloom filter of the keys in ``df`` that are duplicated or also in ``other_df``.

    Only the key hashes are shuffled.
    """
    hashes = df.select(_key_hash(keys), F.lit(True).alias("_own"))
    if other_df is not None:
        hashes = hashes.union(other_df.select(_key_hash(keys), F.lit(False)))
    duplicate_flags = hashes.groupBy("_key").agg(
        F.expr("count(*) > 1 AND any(_own) AS _repeated")
    )
    return BloomKeyFilter(
        keys, checkpoint_reliably(duplicate_flags.filter("_repeated").select("_key"))
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_key")


def _block(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), num_blocks).alias("block")


def _bits(key: str) -> dict[str, Column]:
    """Return the key's bit mask for each word, each derived from six bits of a second hash."""
    digest = F.xxhash64(F.lit("bits"), key)
    positions = (F.shiftright(digest, 6 * i).bitwiseAND(63) for i in range(len(_WORDS)))
    return {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for word, position in zip(_WORDS, positions)
    }
