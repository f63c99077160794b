"""Split a corpus into *blocks* of a few megabytes that exchange messages (parcels) with hash-partitioned *shards*.

A larger corpus has more blocks and shards rather than larger ones, so task memory is independent of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from dugout.llm.batches import rebatch_by_bytes, flatten_strings
from dugout.llm.parcels import PARCELS
from dugout.workspace import stage

BLOCK_BYTES = 2**22


def _serialize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    max_words = len(batch) + np.count_nonzero(
        flatten_strings(batch["text"])[0] <= ord(" ")
    )
    return pa.record_batch(
        {"most_words": [max_words], "rows": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


@dataclass(frozen=True)
class TextBlocks:
    """A corpus staged on shared storage as numbered blocks, so that every pass and retry reads the same blocks."""

    table: DataFrame
    count: int
    # Upper bound on the corpus word count, close to exact for typical text.
    words: int

    @classmethod
    def store(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TextBlocks":
        """Stage ``docs`` as blocks without a shuffle. ``text`` must be non-null and is never split across blocks."""
        schema = "most_words bigint, rows binary"
        serialized = docs.mapInArrow(
            lambda batches: map(
                _serialize_batch, rebatch_by_bytes(batches, block_bytes)
            ),
            schema,
        )
        table = stage(serialized.withColumn("block", monotonically_increasing_id()))
        num_blocks, max_words = table.agg(F.count("*"), F.sum("most_words")).first()
        return cls(table.select("block", "rows"), num_blocks, max_words or 0)

    def map(self, func: Callable[[int, pa.RecordBatch], pa.Table]) -> DataFrame:
        """Call ``func(block_id, rows)`` for each block and return the messages it emits, in the ``PARCELS`` schema."""

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"], batch["rows"], strict=True
                ):
                    yield from func(
                        block_id.as_py(), _deserialize_batch(payload)
                    ).to_batches()

        return self.table.mapInArrow(process_batches, PARCELS)

    def excerpt(
        self, selector: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> "TextBlocks":
        """Stage a copy of the blocks that keeps only what ``selector`` returns for each block's rows."""

        def apply_selector(block_id: int, rows: pa.RecordBatch) -> pa.Table:
            return pa.table(
                {
                    "address": [block_id],
                    "payload": _serialize_batch(selector(rows))["rows"],
                }
            )

        return replace(
            self, table=stage(self.map(apply_selector).toDF("block", "rows"))
        )

    def deliver(
        self,
        grouped_messages: GroupedData,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        **scalars: Column
    ) -> DataFrame:
        """Call ``func(block_id, rows, messages)`` for each block, including blocks that receive no messages.

        The values of any ``scalars``, such as scalar subqueries, are passed as keyword arguments.
        """

        def process_cogroup(
            key: tuple[pa.Scalar, ...], block: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return func(
                key[0].as_py(),
                _deserialize_batch(block["rows"][0]),
                messages,
                **{name: block[name][0].as_py() for name in scalar_names}
            )

        scalar_names = list(scalars)
        return (
            self.table.withColumns(scalars)
            .groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(process_cogroup, schema)
        )
