"""A blocked Bloom filter over a table's keys, built and probed with built-in Spark functions.

Each key sets a few bits in one 64-bit word, so a probe is a single lookup. The words are built with a regular grouped
aggregation, and their count is fixed in advance to bound the broadcast size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from terrasift.workspace import materialize

MAX_FILTER_BYTES = 64 * 1024 * 1024
# The false positive rate is about 0.5% at BITS_PER_KEY and 20% at MIN_BITS_PER_KEY.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4

_BITS_SET_PER_KEY = 5
_WORDS_PER_BLOCK = 256
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the ``keys`` columns, materialized as ``n_blocks`` arrays of words. Null is a valid key."""

    keys: Sequence[str]
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter | None:
        """Build a filter from ``rows``, or return None if ``MAX_FILTER_BYTES`` is too small for it to be selective."""
        n_keys = rows.count()
        n_blocks = min(
            math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS) or 1,
            8 * MAX_FILTER_BYTES // _BLOCK_BITS,
        )
        if n_blocks * _BLOCK_BITS < n_keys * MIN_BITS_PER_KEY:
            return None
        word_index, mask = _word_index_and_mask(keys, n_blocks)
        zero_words = rows.sparkSession.range(n_blocks * _WORDS_PER_BLOCK).withColumn(
            "bits", lit(0)
        )
        words = (
            zero_words.union(rows.select(word_index, mask))
            .groupBy("id")
            .agg(bit_or("bits").alias("bits"))
        )
        sorted_words = sort_array(collect_list(struct("id", "bits")))["bits"]
        blocks = words.groupBy(floor(col("id") / _WORDS_PER_BLOCK).alias("_block")).agg(
            sorted_words.alias("_words")
        )
        return cls(keys, materialize(blocks), n_blocks)

    def split(self, rows: DataFrame, among: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those that satisfy ``among`` and may match the filter, and the rest, without a shuffle."""
        word_index, mask = _word_index_and_mask(self.keys, self.n_blocks)
        joined = rows.join(
            broadcast(self.blocks),
            floor(word_index / _WORDS_PER_BLOCK) == col("_block"),
            "left",
        )
        may_match = among & (
            get("_words", (word_index % _WORDS_PER_BLOCK).cast("int")).bitwiseAND(mask)
            == mask
        )
        return tuple(
            joined.where(condition).drop(*self.blocks.columns)
            for condition in (may_match, ~may_match)
        )


def _word_index_and_mask(keys: Sequence[str], n_blocks: int) -> tuple[Column, Column]:
    """Derive a key's word index from the high bits of its hash, and its bitmask from 6-bit groups of the low bits."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    shifts = (
        pmod(shiftright(key_hash, 6 * i), lit(64)).cast("int")
        for i in range(_BITS_SET_PER_KEY)
    )
    bits = (call_function("shiftleft", one, shift) for shift in shifts)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_SET_PER_KEY) % (
        n_blocks * _WORDS_PER_BLOCK
    )
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
