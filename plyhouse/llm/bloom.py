"""A size-bounded Bloom filter that removes most non-matching rows before a shuffle join.

There are no false negatives. Exceeding the filter's capacity only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from plyhouse.llm.corpus import cache_per_worker
from plyhouse.runtime import materialize

_FEWEST_BLOCKS, _MOST_BLOCKS = 1 << 14, 1 << 22

# Each block takes about 50 bytes when stored as a row of a broadcast table.
_MOST_JOINED_BLOCKS = 1 << 21

# The low bits of a hash select a 64-bit block. The 6-bit fields at these shifts select four bits within that block.
_HASH_SHIFTS = (34, 40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, using at most 32 MB."""

    blocks: np.ndarray

    @classmethod
    def of(cls, members_df: DataFrame, hash_col: str, member_count: int) -> BloomFilter:
        size = _block_count(member_count, _MOST_BLOCKS)
        nonzero_blocks = _build_filter_blocks(members_df, col(hash_col), size).toArrow()
        blocks = np.zeros(size, np.int64)
        blocks[nonzero_blocks.column(0).to_numpy()] = nonzero_blocks.column(
            1
        ).to_numpy()
        return cls(blocks.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that may be in the filter."""
        blocks = self.blocks[(hashes & (len(self.blocks) - 1)).view(np.int64)]
        return (
            np.bitwise_and.reduce(
                [blocks >> ((hashes >> shift) & 63) for shift in _HASH_SHIFTS]
            )
            & 1
            == 1
        )


def bloom_filter(
    members_df: DataFrame, hash_col: str, member_count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of the hashes in ``hash_col`` and return its membership test for use in tasks."""
    bloom = BloomFilter.of(members_df, hash_col, member_count)
    get_filter = cache_per_worker(members_df.sparkSession, lambda: bloom)
    return lambda hashes: get_filter().may_contain(hashes)


def split_by_bloom_filter(
    df: DataFrame, members_df: DataFrame, key: list[str], member_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``members_df`` and rows whose key definitely is not.

    Neither output is shuffled or leaves the JVM. The filter is a broadcast table of at most
    ``_MOST_JOINED_BLOCKS`` rows.
    """
    size = _block_count(member_count, _MOST_JOINED_BLOCKS)
    key_hash = xxhash64(*key)
    blocks_df = materialize(_build_filter_blocks(members_df, key_hash, size))
    joined_df = df.join(
        broadcast(blocks_df), key_hash.bitwiseAND(size - 1) == blocks_df.block, "left"
    )
    may_match = blocks_df.bits.bitwiseAND(_bit_mask(key_hash)).eqNullSafe(
        _bit_mask(key_hash)
    )
    return joined_df.filter(may_match).select(df["*"]), joined_df.filter(
        ~may_match
    ).select(df["*"])


def _block_count(member_count: int, max_blocks: int) -> int:
    return min(max(1 << (2 * member_count).bit_length(), _FEWEST_BLOCKS), max_blocks)


def _build_filter_blocks(
    members_df: DataFrame, key_hash: Column, size: int
) -> DataFrame:
    return members_df.groupBy(key_hash.bitwiseAND(size - 1).alias("block")).agg(
        bit_or(_bit_mask(key_hash)).alias("bits")
    )


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
