"""A fixed-size Bloom filter that lets tasks drop most unmatched rows before a join on a hash key."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_WORDS = 2**19


class BloomFilter:
    """A 4 MiB bitset with one bit set for each 64-bit hash in a single-column DataFrame.

    There are no false negatives. The false positive rate grows with the number of hashes.
    """

    def __init__(self, hashes: DataFrame):
        by_word_index = hashes.toDF("key").groupBy(
            F.expr(f"(key >> 6) & {_NUM_WORDS - 1}")
        )
        words = by_word_index.agg(F.expr("bit_or(1L << int(key & 63))")).toArrow()
        bits = np.zeros(_NUM_WORDS, np.int64)
        bits.put(*(column.to_numpy() for column in words.columns))
        self._bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self._bits.value[(hashes >> 6) & (_NUM_WORDS - 1)]
        return ((words >> (hashes & 63)) & 1).astype(bool)
