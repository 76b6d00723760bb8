"""Bloom filters that select the rows needing a shuffle by key, so the rest can skip it."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Below this row count, a full shuffle is cheaper than prefiltering.
MANY_ROWS = 400_000

_HASH, _BLOCK = "_sieve_hash", "_sieve_block"
_WORD_COLUMNS = [f"_sieve_word_{word_index}" for word_index in range(8)]
_KEYS_PER_BLOCK = 40

# Keeps the broadcast below 64 MB. Beyond this cap, more keys raise the false positive rate.
_MAX_BLOCKS = 600_000

# Counting this many keys takes about 200 MB of memory per task.
_KEYS_PER_TASK = 1_000_000


def should_prefilter(row_count: int) -> bool:
    """Return whether the row count is large enough to justify prefiltering before a shuffle."""
    return row_count >= MANY_ROWS


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter, stored as a DataFrame that can be broadcast for any key count."""

    blocks: DataFrame
    block_count: int
    key_types: Mapping[str, str]

    @classmethod
    def of(cls, keys_df: DataFrame, max_keys: int) -> "Sieve":
        """Build a filter keyed on all columns of ``keys_df``. ``max_keys`` is only a sizing hint."""
        # An odd block count makes the block index depend on the full hash, not on one word's bits.
        block_count = min(max_keys // _KEYS_PER_BLOCK, _MAX_BLOCKS) | 1
        key_types = dict(keys_df.dtypes)
        words = (
            bit_or(_bit_mask(word_index)).alias(word)
            for word_index, word in enumerate(_WORD_COLUMNS)
        )
        # Keys compress well and hashes do not, so the hashes are recomputed after the shuffle.
        partitioned_df = keys_df.repartition(
            _block_index(_key_hash(key_types), block_count)
        )
        return cls(
            _assign_blocks(partitioned_df, key_types, block_count)
            .groupBy(_BLOCK)
            .agg(*words),
            block_count,
            key_types,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        hashed_df = _assign_blocks(df, self.key_types, self.block_count)
        probed_df = hashed_df.join(broadcast(self.blocks), _BLOCK, "left")
        bits_set = (
            col(word).bitwiseAND(_bit_mask(word_index)) != 0
            for word_index, word in enumerate(_WORD_COLUMNS)
        )
        might_match = coalesce(reduce(and_, bits_set), lit(False))
        return probed_df.filter(might_match).select(df.columns), probed_df.filter(
            ~might_match
        ).select(df.columns)


def build_duplicate_key_filter(
    keys_df: DataFrame, row_count: int, max_duplicate_keys: int | None = None
) -> Sieve:
    """Build a Bloom filter of the duplicate keys. Both counts are only sizing hints.

    Most keys are unique, so map-side aggregation would save little and spill. Instead, the
    partition count scales with the keys, and a hot key streams through its task into one counter.
    """
    num_partitions = max(
        row_count // _KEYS_PER_TASK + 1,
        keys_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = keys_df.repartition(num_partitions, *keys_df.columns)
    counts_df = partitioned_df.groupBy(keys_df.columns).agg(count("*").alias("_rows"))
    return Sieve.of(
        counts_df.filter("_rows > 1").drop("_rows"),
        max_duplicate_keys or row_count // 2,
    )


def _assign_blocks(
    df: DataFrame, key_types: Mapping[str, str], block_count: int
) -> DataFrame:
    hashed_df = df.withColumn(_HASH, _key_hash(key_types))
    return hashed_df.withColumn(_BLOCK, _block_index(col(_HASH), block_count))


def _key_hash(key_types: Mapping[str, str]) -> Column:
    """Hash the key, casting first because equal numbers of different types hash differently."""
    return xxhash64(*(col(name).try_cast(dtype) for name, dtype in key_types.items()))


def _block_index(key_hash: Column, block_count: int) -> Column:
    """Return a non-nullable index; otherwise Spark would filter the key scan and lose shuffle reuse."""
    return coalesce(pmod(key_hash, lit(block_count)), lit(0))


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright({_HASH}, {6 * word_index}) & 63))")
