"""A Bloom filter over 64-bit hashes, used to drop most non-matching rows before a shuffle."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.limits import BROADCAST_BYTES

# The low bits of a hash select three bits within a block; the remaining bits select the block.
_BIT_SHIFTS, _BLOCK_SHIFT = (0, 6, 12), 18
_HASHES_PER_BLOCK = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: no false negatives, but more false positives once it reaches the broadcast limit."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        num_blocks = 1 + min(
            df.count() // _HASHES_PER_BLOCK, BROADCAST_BYTES.of(df.sparkSession) // 8
        )
        one = F.lit(1).cast("long")
        masks = (
            F.call_function("shiftleft", one, F.shiftright(column, n).bitwiseAND(63))
            for n in _BIT_SHIFTS
        )
        block_bits = df.groupBy(
            (F.shiftrightunsigned(column, _BLOCK_SHIFT) % num_blocks).alias("block")
        )
        block_bits = block_bits.agg(
            F.bit_or(reduce(Column.bitwiseOR, masks)).alias("bits")
        ).toArrow()
        blocks = np.zeros(num_blocks, np.int64)
        blocks[block_bits["block"].to_numpy()] = block_bits["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (np.uint64(1) << (hashes >> n & 63) for n in _BIT_SHIFTS)
        )
        return self.blocks[(hashes >> _BLOCK_SHIFT) % len(self.blocks)] & masks == masks
