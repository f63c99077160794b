"""Batched shuffles for operators that emit a record for every word in the corpus.

One Spark row per word would shuffle many times the size of the corpus. Instead, all records from one sender to one
address are batched into a single compressed row, a *message*, and Spark groups the messages by address.

The numbers of senders and shards both grow with the corpus. Eventually each message would hold a single record, and
the shard that owns a hot key would receive a record from every sender. Above about a thousand senders or shards,
records are therefore aggregated over several shuffle passes. An intermediate *combiner* receives a range of shards
from a subset of the senders, merges records with equal keys and forwards the result. Responses follow the same route
in reverse. This limits each task's fan-in to about a thousand, however skewed the keys are.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dugout.llm.batches import splitmix64, find_equal_runs

_FIELDS = pa.schema({"address": pa.int64(), "payload": pa.binary()})
PARCELS = from_arrow_schema(_FIELDS)

# Both callbacks receive a combiner's records as a 2D array with one row per field: shard, sender, then each column.
# A MergeFn returns the shards and columns of the records to forward.
MergeFn = Callable[[np.ndarray], Sequence[np.ndarray]]
# A ResponseFn also receives the responses to the forwarded records, and returns the senders and their responses.
ResponseFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Above this many messages per sender, encoding them costs more than an extra shuffle pass.
_MOST_PARCELS = 1024


def _compress(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress columns with zstd, delta-encoding the sorted ones and splitting each into byte planes."""
    header = [len(columns), len(columns[0])]
    stream = compressor.compressobj()
    parts = []
    for values in columns:
        is_sorted = np.all(values[1:] >= values[:-1])
        encoded = np.diff(values, prepend=values[0]) if is_sorted else values
        byte_width = ceil(int(encoded.max()).bit_length() / 8)
        header += [int(is_sorted), int(values[0]), byte_width]
        for plane in encoded.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([np.array(header, np.uint64).tobytes(), *parts, stream.flush()])


def _decompress(payload: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    num_columns, num_records = np.frombuffer(payload, np.uint64, 2).tolist()
    header = np.frombuffer(payload, np.uint64, 2 + 3 * num_columns)
    data = decompressor.decompressobj().decompress(payload[header.nbytes :])
    columns = np.zeros((num_columns, num_records), np.uint64)
    planes = iter(np.frombuffer(data, np.uint8).reshape(-1, num_records))
    for values, (is_sorted, first_value, byte_width) in zip(
        columns, header[2:].reshape(-1, 3), strict=True
    ):
        for byte_index in range(byte_width):
            values.view(np.uint8)[byte_index::8] = next(planes)
        if is_sorted:
            values[:] = first_value + np.cumsum(values)
    return columns


def _encode_messages(
    next_hops: np.ndarray, sender: int, addresses: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Encode records into one message per distinct next hop. All values are serialized as uint64."""
    records = [
        values.astype(np.uint64, copy=False)
        for values in (addresses, np.full(len(next_hops), sender), *columns)
    ]
    sort_indices = np.argsort(next_hops, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    groups = [sort_indices[rows] for rows in find_equal_runs(next_hops[sort_indices])]
    payloads = [
        _compress([values[rows] for values in records], compressor) for rows in groups
    ]
    return pa.table([[next_hops[rows[0]] for rows in groups], payloads], schema=_FIELDS)


def decode_messages(messages: pa.Table) -> np.ndarray:
    """Decode one or more messages into a 2D array with one row per field: address, sender, then each column.

    Records are ordered by sender, then in the order they were sent.
    """
    decompressor = zstandard.ZstdDecompressor()
    decoded = [
        _decompress(payload.as_py(), decompressor) for payload in messages["payload"]
    ]
    return np.hstack(sorted(decoded, key=lambda records: records[1, 0]))


def build_responses(
    sender: int, requesters: np.ndarray, responses: np.ndarray
) -> pa.Table:
    """Encode responses as messages addressed directly to their requesters. Negative requester ids are skipped."""
    requesters = requesters.view(np.int64)
    if not (expects_response := requesters >= 0).all():
        requesters = requesters[expects_response]
        responses = responses[expects_response]
    return _encode_messages(requesters, sender, requesters, responses)


def decode_responses(messages: pa.Table) -> np.ndarray:
    """Decode the values in zero or more response messages. They match the request order if it was sorted by shard."""
    return decode_messages(messages)[-1] if len(messages) else np.empty(0, np.uint64)


def add_counts(records: np.ndarray) -> Sequence[np.ndarray]:
    """Sum counts by key, returning the distinct keys in ascending order. The ``MergeFn`` for (key, count) records."""
    shards, _, keys, counts = records
    unique_keys, first_indices, key_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    return shards[first_indices], unique_keys, np.bincount(key_indices, counts)


@dataclass(frozen=True)
class ShuffleRoute:
    """The message DataFrames that carry records to their shards, one per shuffle pass."""

    legs: Sequence[DataFrame]

    def in_shards(
        self,
        shard_fn: Callable[[int, np.ndarray], pa.Table],
        schema: StructType | str = PARCELS,
    ) -> DataFrame:
        """Apply ``shard_fn(shard, records)`` to each shard that receives records."""
        by_shard = self.legs[-1].groupBy("address")
        return by_shard.applyInArrow(
            lambda key, messages: shard_fn(key[0].as_py(), decode_messages(messages)),
            schema,
        )

    def back(self, responses: DataFrame, response_fn: ResponseFn) -> GroupedData:
        """Route the shards' responses back through the combiners and group them by original sender."""

        def forward_responses(
            key: tuple[pa.Scalar, ...], requests: pa.Table, results: pa.Table
        ) -> pa.Table:
            return build_responses(
                key[0].as_py(),
                *response_fn(decode_messages(requests), decode_responses(results)),
            )

        for messages in reversed(self.legs[:-1]):
            responses = (
                messages.groupBy("address")
                .cogroup(responses.groupBy("address"))
                .applyInArrow(forward_responses, PARCELS)
            )
        return responses.groupBy("address")


@dataclass(frozen=True)
class Router:
    """Routes records to ``shards`` in ``passes`` shuffles, with about ``fan_out`` messages per task in each."""

    shards: int
    passes: int
    fan_out: int

    @classmethod
    def between(cls, num_senders: int, shards: int) -> "Router":
        """Create the router with the fewest passes for the given numbers of senders and shards."""
        num_endpoints = max(num_senders, shards)
        passes = next(
            passes for passes in count(1) if _MOST_PARCELS**passes >= num_endpoints
        )
        return cls(shards, passes, ceil(num_endpoints ** (1 / passes)))

    def post(
        self, sender: int, addresses: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Encode one sender's records as messages. An address is a shard or, if negative, an explicit first hop."""
        return self._forward(
            1,
            sender,
            int(splitmix64(np.array([sender]).view(np.uint64))[0]),
            addresses,
            *columns,
        )

    def _forward(
        self,
        pass_number: int,
        sender: int,
        salt: int,
        addresses: np.ndarray,
        *columns: np.ndarray,
    ) -> pa.Table:
        """Encode records for their next hop.

        A combiner is identified by a shard range and a salt. Each pass narrows the ranges and uses fewer salts.
        """
        next_hops = addresses.astype(np.int64, copy=False)
        if pass_number < self.passes:
            num_ranges = self.fan_out**pass_number
            num_salts = self.fan_out ** (self.passes - pass_number)
            next_hops = np.where(
                next_hops < 0,
                next_hops,
                next_hops * num_ranges // self.shards * num_salts + salt % num_salts,
            )
        return _encode_messages(next_hops, sender, addresses, *columns)

    def send(self, messages: DataFrame, merge_fn: MergeFn) -> ShuffleRoute:
        """Route messages from ``post`` through any combiners to their shards."""

        def make_combiner(
            pass_number: int,
        ) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
            return lambda key, requests: self._forward(
                pass_number,
                key[0].as_py(),
                key[0].as_py(),
                *merge_fn(decode_messages(requests)),
            )

        messages_by_pass = [messages]
        for pass_number in range(2, self.passes + 1):
            messages_by_pass.append(
                messages_by_pass[-1]
                .groupBy("address")
                .applyInArrow(make_combiner(pass_number), PARCELS)
            )
        return ShuffleRoute(messages_by_pass)
