"""A size-capped Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from dugout.operators.columns import aggregate_by

# 64 MB cap. Beyond about 50 million members the false positive rate rises, but there are never false negatives.
_MOST_WORDS = 2**23
_MEMBERS_PER_WORD = 3

# The low bits of a hash select a word, and the six bits starting at each of these offsets select a bit within it.
_PROBES = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. All bits of a member are in one of the ``words``, so a lookup is one memory access."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every member, with occasional false positives."""
        words = self.words[(hashes & (len(self.words) - 1)).view(np.int64)]
        found = 1
        for shift in _PROBES:
            found = found & (words >> ((hashes >> shift) & 63))
        return found.astype(bool)


def build_bloom_words(hashes: DataFrame, members: int) -> np.ndarray:
    """Build the bit array of a filter sized for about ``members`` values of the bigint column ``hash``.

    Only the filter's words are collected to the driver.
    """
    words = np.zeros(
        min(2 ** (members // _MEMBERS_PER_WORD).bit_length(), _MOST_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _PROBES
    )
    nonzero_words = aggregate_by(
        hashes,
        [expr(f"hash & {len(words) - 1} AS word")],
        bits=f"bit_or({bitmask_sql})",
    ).toArrow()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def bloom_might_contain(key: Column, keys_df: DataFrame) -> Column:
    """Test whether ``key`` is in ``keys_df``, a materialized single-column table, with occasional false positives.

    As a prefilter, this lets most rows skip a join, and the shuffle that the join needs when ``keys_df`` is large.
    """
    words = build_bloom_words(
        keys_df.select(xxhash64("*").alias("hash")), keys_df.count()
    )
    broadcast_words = keys_df.sparkSession.sparkContext.broadcast(words)

    def probe(hashes: pa.Array) -> pa.Array:
        return pa.array(
            BloomFilter(broadcast_words.value).may_hold(
                hashes.to_numpy().view(np.uint64)
            )
        )

    return arrow_udf(probe, "boolean")(xxhash64(key))
