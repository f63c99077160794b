"""Exact string counts, for operators that emit several strings per word of the corpus.

Each block pre-aggregates its own strings and shuffles one compressed payload per shard. The shard then sums the
counts of byte-identical strings. As in ``parcels``, intermediate aggregation stages are added above roughly a
thousand blocks, which caps each task's fan-in at that number however skewed the keys are.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema

from dugout.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    flatten_strings,
    splitmix64,
    number,
    find_equal_runs,
)
from dugout.llm.blocks import TextBlocks
from dugout.llm.corpus import get_shuffle_partitions
from dugout.llm.parcels import PARCELS, Router

_NUMBER_BYTES = 3 * 8


class Tally(NamedTuple):
    """Distinct strings and their counts. ``hashes`` determine the shard, so equal strings must have equal hashes."""

    keys: pa.Array
    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, keys: pa.Array, hashes: np.ndarray, counts: np.ndarray | int = 1
    ) -> "Tally":
        """Build a tally by summing the counts of duplicate keys."""
        indices, distinct_keys = number(keys)
        totals = np.zeros(len(distinct_keys), np.int64)
        key_hashes = np.empty(len(distinct_keys), hashes.dtype)
        np.add.at(totals, indices, counts)
        key_hashes[indices] = hashes
        return cls(distinct_keys, totals, key_hashes)

    @classmethod
    def chain(cls, tallies: list["Tally"]) -> "Tally":
        """Concatenate one or more tallies without merging duplicate keys."""
        keys, counts, hashes = zip(*tallies, strict=True)
        return cls(
            pa.concat_arrays(keys), np.concatenate(counts), np.concatenate(hashes)
        )


def _serialize_counts(
    metadata: np.ndarray, key_data: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize counts, compressing the integer metadata as byte planes and separately from the string data."""
    stream = compressor.compressobj()
    planes = stream.compress(metadata.view(np.uint8).T.tobytes()) + stream.flush(
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )
    return (
        len(metadata).to_bytes(4) + planes + stream.compress(key_data) + stream.flush()
    )


def _deserialize_counts(
    payload: bytes, decompressor: zstandard.ZstdDecompressor
) -> Tally:
    content = np.frombuffer(
        decompressor.decompressobj().decompress(payload[4:]), np.uint8
    )
    planes, key_data = np.split(content, [int.from_bytes(payload[:4]) * _NUMBER_BYTES])
    sizes, counts, shards = planes.reshape(_NUMBER_BYTES, -1).T.copy().view(np.int64).T
    return Tally(to_binary_array(key_data, sizes_to_offsets(sizes)), counts, shards)


def _route_counts(tally: Tally, router: Router, pass_no: int, salt: int) -> pa.Table:
    """Build one payload per address (shard range plus salt). Each pass uses narrower ranges and fewer salts."""
    shards = (tally.hashes % router.shards).astype(np.int64)
    num_salts = router.fan_out ** (router.passes - pass_no)
    order = np.argsort(shards.astype(np.min_scalar_type(router.shards)), kind="stable")
    data, offsets = flatten_strings(tally.keys.take(order))
    metadata = np.stack([np.diff(offsets), tally.counts[order], shards[order]], axis=1)
    addresses = shards[order] // num_salts * num_salts + salt % num_salts
    compressor = zstandard.ZstdCompressor(level=1)
    groups = find_equal_runs(addresses)
    payloads = [
        _serialize_counts(
            metadata[rows], data[offsets[rows.start] : offsets[rows.stop]], compressor
        )
        for rows in groups
    ]
    return pa.table(
        [[addresses[rows.start] for rows in groups], payloads],
        schema=to_arrow_schema(PARCELS),
    )


def _merge_counts(messages: pa.Table) -> Tally:
    decompressor = zstandard.ZstdDecompressor()
    combined = Tally.chain(
        [
            _deserialize_counts(payload.as_py(), decompressor)
            for payload in messages["payload"]
        ]
    )
    return Tally.of(combined.keys, combined.hashes, combined.counts)


def count_strings(
    blocks: TextBlocks,
    count_block: Callable[[int, pa.RecordBatch], Tally],
    min_count: int,
) -> DataFrame:
    """Return each ``key`` and its total ``count`` across all blocks, for keys occurring at least ``min_count`` times."""
    router = Router.between(blocks.count, max(blocks.count, 1))

    def count_and_route(block_id: int, batch: pa.RecordBatch) -> pa.Table:
        return _route_counts(
            count_block(block_id, batch),
            router,
            1,
            int(splitmix64(np.array([block_id], np.uint64))[0]),
        )

    def make_combiner(
        pass_no: int,
    ) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
        return lambda group_key, messages: _route_counts(
            _merge_counts(messages), router, pass_no, group_key[0].as_py()
        )

    def finalize_counts(messages: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_counts(messages)
        return pa.table(
            {
                "key": keys.filter(counts >= min_count).cast(pa.string()),
                "count": counts[counts >= min_count],
            }
        )

    def group_by_address(df: DataFrame) -> GroupedData:
        # Addresses are consecutive integers, so round-robin assignment balances partitions better than hashing.
        num_partitions = min(router.shards, get_shuffle_partitions(df))
        keyed_df = df.selectExpr("int(address) AS address", "payload")
        return keyed_df.repartitionById(num_partitions, "address").groupBy("address")

    messages_df = blocks.map(count_and_route)
    for pass_no in range(2, router.passes + 1):
        messages_df = group_by_address(messages_df).applyInArrow(
            make_combiner(pass_no), PARCELS
        )
    return group_by_address(messages_df).applyInArrow(
        finalize_counts, "key string, count bigint"
    )
