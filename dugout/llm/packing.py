"""Pack documents into training sequences with the Sum-of-Squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). A histogram tracks the number of open
windows (bins) at each fill level, and each document is placed to minimize the sum of the squared counts. This
keeps gaps of nearly every size available, so later documents tend to fill a window exactly.

Each task packs its own partition in one streaming pass, with no shuffle and a bounded number of open windows.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from dugout.llm.batches import rebatch_by_bytes
from dugout.llm.corpus import select_id_and_text
from dugout.llm.tokenizer import END_ID, broadcast_encoder

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_PIECE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES = pa.schema(
    {"n_tokens": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE)}
)

# A task flushes its open windows early once their total capacity reaches this many tokens.
_OPEN_TOKENS = 2**24
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindows:
    """Partially filled windows, indexed by fill level. Each window is a list of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._at_level = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squares. Ties go to the highest.

        Level 0 opens a new window. Empty and full windows are excluded from the sum.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, 2**30)
        insertion_cost = 1 + 2 * self.counts[size:]
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            self.capacity - size - int(np.argmin((removal_cost + insertion_cost)[::-1]))
        )

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to a window at the best fill level, and yield the window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._at_level[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.counts[level] += 1

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all open windows, filling gaps larger than ``max_padding`` by splitting the emptiest windows."""
        windows = deque(
            (level, window)
            for level in sorted(self._at_level)
            for window in self._at_level[level]
        )
        self._at_level.clear()
        self.counts[:] = 0
        pending_pieces = []
        while windows or pending_pieces:
            level, window = windows.pop() if windows else (0, [])
            while (pending_pieces or windows) and (
                level == 0 or self.capacity - level > max_padding
            ):
                pending_pieces = pending_pieces or windows.popleft()[1]
                piece, remainder = pending_pieces.pop().cut(self.capacity - level)
                window.append(piece)
                level += len(piece.ids)
                if len(remainder.ids):
                    pending_pieces.append(remainder)
            yield window


def _pack_documents(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    windows = OpenWindows(capacity)
    for doc_id, ids in documents:
        for start in range(0, len(ids), capacity):
            # Copy the slice so that a buffered piece does not keep its whole batch in memory.
            yield from windows.place(
                Piece(doc_id, len(ids), start, ids[start : start + capacity].copy())
            )
        if windows.counts.sum() * capacity >= _OPEN_TOKENS:
            yield from windows.close(max_padding)
    yield from windows.close(max_padding)


def _build_sequence(window: list[Piece], capacity: int, pad_id: int) -> dict:
    ids = np.full(capacity, pad_id, f"<u{ID_BYTES}")
    pieces = []
    n_tokens = 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        n_tokens += len(piece.ids)
    stored_length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "n_tokens": n_tokens,
        "ids": ids[:stored_length].tobytes(),
        "pieces": pieces,
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    max_padding: int = 32,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack a corpus into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids``, ``pieces``.

    ``ids`` is padded to ``capacity``, unless ``n_tokens`` is a power of two. Each entry in ``pieces`` maps
    ``length`` tokens from position ``start`` of document ``doc_id`` (``doc_tokens`` long in total) to ``offset``
    in the sequence. Sequence ids are unique but not consecutive.

    ``end_id`` is appended to every document, so a null or empty text becomes that single token. Long documents
    are split at multiples of ``capacity``. Otherwise, documents are split only when a task flushes its windows,
    so that all but the last have at most ``max_padding`` padding tokens; set it to ``capacity`` to disable these
    splits. Each row is packed once, even if its id is null or duplicated. An empty corpus returns no sequences.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in rebatch_by_bytes(batches):
            yield from zip(
                chunk["doc_id"].to_pylist(),
                get_encoder().encode_documents(chunk["text"], end_id),
                strict=True,
            )
            # Arrow's memory pool would otherwise retain freed buffers, which count against executor memory.
            pa.default_memory_pool().release_unused()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            _build_sequence(window, capacity, pad_id)
            for window in _pack_documents(tokenize(batches), capacity, max_padding)
        )
        while rows := list(islice(sequences, _TOKENS_PER_BATCH // capacity + 1)):
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCES)

    packed = select_id_and_text(docs).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES)
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its slice of ``ids`` and that slice's CRC-32."""
    piece_ids = expr(f"substring(ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})")
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
