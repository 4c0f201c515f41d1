"""A distributed Bloom filter, stored as a table so that it need not fit on a single machine.

Implements the blocked filter of Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters" (2007): a key hashes to one block and sets one bit in each of that block's words.
Each block is a row, so building the filter is an aggregation and a lookup is an equi-join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from curbside.sources.workspace import materialize

_WORDS = tuple(f"word_{word_index}" for word_index in range(8))
_WORD_BITS = 64
_BIT_INDEX_WIDTH = 6

# Two bytes per key give a false positive rate of about 0.1%.
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the `keys` columns of a table. `blocks` omits empty blocks."""

    keys: tuple[str, ...]
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], capacity: int) -> BloomFilter:
        """Build a filter from `df`, which has at most `capacity` distinct combinations of `keys`."""
        block_count = max(
            1, math.ceil(capacity * _BITS_PER_KEY / (len(_WORDS) * _WORD_BITS))
        )
        blocks = df.groupBy(_block_index(keys, block_count).alias("block")).agg(
            *(bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items())
        )
        return cls(tuple(keys), block_count, materialize(blocks, "bloom-filter"))

    def check(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col`: true if the row's key might be present, false if definitely absent."""
        might_contain = lit(True)
        for word, mask in _bit_masks(self.keys).items():
            might_contain &= coalesce(word, lit(0)).bitwiseAND(mask) != 0
        return (
            df.withColumn("block", _block_index(self.keys, self.block_count))
            .join(self.blocks, "block", "left")
            .select(*df.columns, might_contain.alias(flag_col))
        )


def _block_index(keys: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), *keys), lit(block_count))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    key_hash = xxhash64(lit("bits"), *keys)
    masks = {}
    for word_index, word in enumerate(_WORDS):
        bit_index = shiftright(key_hash, word_index * _BIT_INDEX_WIDTH).bitwiseAND(
            _WORD_BITS - 1
        )
        masks[word] = call_function(
            "shiftleft", lit(1).cast("long"), bit_index.cast("int")
        )
    return masks
