"""A blocked Bloom filter implemented with DataFrame operations.

A key sets one bit in each of the eight words of a single 512-bit block (Putze et al., "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007). The filter is therefore a small table of blocks:
it is built with a ``bit_or`` aggregation and probed with a single lookup in a broadcast join.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.llm.rows import pack_row, unpack_row
from tallyworks.sources.scratch import materialize

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloom:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        bits_per_key: float = 16,
        most_bytes: int = 32 << 20,
    ) -> "BlockedBloom":
        """Build a filter from the values in ``key_col``. At 16 bits per key, the false positive rate is about 0.1%.

        The size is capped at ``most_bytes`` to bound the broadcast. Beyond that, more keys only raise the false
        positive rate: by default to about 5% at 40 million keys and nearly 100% at 200 million.
        """
        required_blocks = math.ceil(df.count() * bits_per_key / 8 / _BLOCK_BYTES)
        block_count = max(1, min(required_blocks, most_bytes // _BLOCK_BYTES))
        hashed_df = df.select(
            *[
                column.alias(name)
                for name, column in _hash_key(key_col, block_count).items()
            ]
        )
        blocks_df = hashed_df.groupBy("block").agg(
            *[bit_or(mask).alias(word) for word, mask in _build_bit_masks().items()]
        )
        return cls(materialize(blocks_df), block_count)

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose key may be in the filter and rows whose key is not.

        ``key_col`` must have the same type as the column the filter was built from.
        """
        probed_df = pack_row(df, **_hash_key(key_col, self.block_count)).join(
            broadcast(self.blocks), "block", "left"
        )
        all_bits_set = reduce(
            operator.and_,
            [
                col(word).bitwiseAND(mask) != 0
                for word, mask in _build_bit_masks().items()
            ],
        )
        might_contain = coalesce(all_bits_set, lit(False))
        return unpack_row(probed_df.filter(might_contain)), unpack_row(
            probed_df.filter(~might_contain)
        )


def _hash_key(key_col: str, block_count: int) -> dict[str, Column]:
    return {
        "block": pmod(xxhash64(key_col), lit(block_count)),
        "pattern": xxhash64(xxhash64(key_col)),
    }


def _build_bit_masks() -> dict[str, Column]:
    """Build the key's single-bit mask for each word, using six bits of the ``pattern`` hash per word."""
    return {
        word: expr(f"shiftleft(1L, int(shiftrightunsigned(pattern, {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }
