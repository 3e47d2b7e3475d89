"""Bloom filters built from native DataFrame functions, used to prune rows before a shuffle.

These are blocked Bloom filters: a 64-bit hash selects one word, then one of 15 cells in each of its four lanes. A
filter is stored as a table of its non-zero words, capped at ``MAX_WORDS`` rows of 16 bytes, so it is always safe to
broadcast. The false positive rate degrades beyond about six keys per word, but there are never false negatives.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from lendwright.llm.columns import single_bit_mask, unique_column_name
from lendwright.scratch import stored

Store = Callable[[DataFrame], DataFrame]

MAX_WORDS = 1 << 23
_KEYS_PER_WORD = 4
_LANES, _CELLS = 4, 15
_CELL_LOW_BIT_MASK = sum(1 << _LANES * cell for cell in range(_CELLS))
_COUNTER_LIMIT = (1 << _LANES) - 1


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. ``words`` has columns ``word``, ``bits``; ``size`` (a power of two) includes zero words."""

    words: DataFrame
    size: int
    is_empty: bool = False

    @classmethod
    def of(cls, rows: DataFrame, key_hash: Column) -> "BloomFilter":
        """Build a filter from all key hashes in a materialised DataFrame."""
        return cls._folded(
            rows.select(key_hash.alias("word"), _key_bitmask(key_hash).alias("bits")),
            MAX_WORDS,
        )

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, key_hash: Column, materialize: Store = stored
    ) -> "BloomFilter":
        """Build a filter of the key hashes that may be duplicated.

        Rows are inserted into a distributed counting Bloom filter sized at one block per row. Each lane packs its 15
        four-bit counters into one integer, so a plain ``sum`` updates them all with map-side aggregation. Cells with
        a count of at least two form the result. A block with more rows than a counter can hold is treated as
        saturated.
        """
        num_blocks = _next_power_of_two(rows.count())
        hashes = rows.select(key_hash.alias("hash"))
        block_counts = hashes.groupBy(
            col("hash").bitwiseAND(num_blocks - 1).alias("word")
        ).agg(
            F.count("*").alias("rows"),
            *(
                try_sum(single_bit_mask(_cell_bit_offset(col("hash"), lane))).alias(
                    f"lane_{lane}"
                )
                for lane in range(_LANES)
            ),
        )
        duplicate_masks = [
            _repeated_cells_mask(col(f"lane_{lane}"), col("rows"))
            for lane in range(_LANES)
        ]
        bits = reduce(
            operator.add,
            (shiftleft(mask, lane) for lane, mask in enumerate(duplicate_masks)),
        )
        entries = materialize(
            block_counts.filter(least(*duplicate_masks) > 0).select(
                "word", bits.alias("bits")
            )
        )
        return cls._folded(entries, min(num_blocks, MAX_WORDS))

    @classmethod
    def _folded(cls, entries: DataFrame, max_size: int) -> "BloomFilter":
        count = entries.count()
        size = min(_next_power_of_two(count // _KEYS_PER_WORD), max_size)
        word = col("word").bitwiseAND(size - 1).alias("word")
        return cls(
            entries.groupBy(word).agg(bit_or("bits").alias("bits")),
            size,
            is_empty=count == 0,
        )

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without shuffling them."""
        if self.is_empty:
            # Short-circuit: Spark cannot infer that no row matches and would run a full scan.
            return rows.limit(0), rows
        hash_col, word, bits = (
            unique_column_name(rows, name)
            for name in ("bloom_hash", "bloom_word", "bloom_bits")
        )
        join_cond = col(hash_col).bitwiseAND(self.size - 1) == col(word)
        probed = rows.withColumn(hash_col, key_hash).join(
            broadcast(self.words.toDF(word, bits)), join_cond, "left"
        )
        missing_bits = _key_bitmask(col(hash_col)).bitwiseAND(
            bitwise_not(coalesce(bits, lit(0)))
        )
        candidates = probed.filter(missing_bits == 0)
        unmatched = probed.filter(missing_bits != 0)
        return candidates.drop(hash_col, word, bits), unmatched.drop(
            hash_col, word, bits
        )

    def passing(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        return self.split(rows, key_hash)[0]


def _cell_bit_offset(key_hash: Column, lane: int) -> Column:
    # The low bits already select the word, so rehash to select the cells.
    lane_hash = shiftright(xxhash64(key_hash), 16 * lane).bitwiseAND(0xFFFF)
    return shiftright(lane_hash * _CELLS, 16) * _LANES


def _key_bitmask(key_hash: Column) -> Column:
    return reduce(
        operator.add,
        (
            single_bit_mask(_cell_bit_offset(key_hash, lane) + lane)
            for lane in range(_LANES)
        ),
    )


def _repeated_cells_mask(counters: Column, rows: Column) -> Column:
    high_bits = (
        shiftright(counters, 1)
        .bitwiseOR(shiftright(counters, 2))
        .bitwiseOR(shiftright(counters, 3))
    )
    return (
        when(rows <= _COUNTER_LIMIT, high_bits)
        .otherwise(-1)
        .bitwiseAND(_CELL_LOW_BIT_MASK)
    )


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()
