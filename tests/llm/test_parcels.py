import numpy as np
import pyarrow as pa
import pytest

from dugout.llm.parcels import (
    Router,
    add_counts,
    decode_responses,
    build_responses,
    decode_messages,
)
from tests.support import assert_rows_equal


def test_message_round_trip_preserves_values_and_order():
    values = np.array([0, 2**64 - 1, 5, 2**63], np.uint64)
    messages = Router.between(1, 1).post(7, np.zeros(4, int), values, np.sort(values))
    assert decode_messages(messages).tolist() == [
        [0] * 4,
        [7] * 4,
        values.tolist(),
        sorted(values.tolist()),
    ]


@pytest.mark.parametrize(
    ("parties", "expected"),
    [(1, (1, 1)), (1024, (1, 1024)), (1025, (2, 33)), (10**7, (3, 216))],
)
def test_passes_grow_logarithmically_with_sender_or_shard_count(parties, expected):
    assert Router.between(parties, 1) == Router(1, *expected)
    assert Router.between(1, parties) == Router(parties, *expected)


def test_hot_keys_are_aggregated_with_bounded_fan_in(spark):
    router = Router(shards=200, passes=3, fan_out=6)
    senders = range(216)
    keys = np.arange(400)
    requests = [
        router.post(sender << 33, keys // 2, keys, keys + sender) for sender in senders
    ]
    assert max(map(len, requests)) == 6

    def merge_counts(records: np.ndarray) -> list[np.ndarray]:
        assert np.unique(records[2], return_counts=True)[1].max() <= 3 * router.fan_out
        return add_counts(records)

    def propagate_sums(
        records: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return records[1], sums[np.unique(records[2], return_inverse=True)[1]]

    def process_shard(shard: int, records: np.ndarray) -> pa.Table:
        assert (
            sorted(records[2])
            == [2 * shard] * router.fan_out + [2 * shard + 1] * router.fan_out
        )
        return build_responses(shard, *propagate_sums(records, add_counts(records)[2]))

    def decode_sums(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "sender": [key[0].as_py() >> 33],
                "sums": [decode_responses(messages).tolist()],
            }
        )

    route = router.send(spark.createDataFrame(pa.concat_tables(requests)), merge_counts)
    actual = route.back(route.in_shards(process_shard), propagate_sums).applyInArrow(
        decode_sums, "sender long, sums array<long>"
    )
    assert_rows_equal(
        actual,
        [(sender, (len(senders) * keys + sum(senders)).tolist()) for sender in senders],
    )
