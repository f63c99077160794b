"""Exact token counts. Very long texts are encoded in overlapping chunks, which are then stitched together.

A long text is split at fixed offsets. Each chunk is encoded independently, with overlap on both sides, and yields
its token count and the offsets of the tokens near its ends. Adjacent chunks are stitched at a shared *anchor*: a
token from which the encoding is provably identical regardless of the preceding text.

If they share no anchor, as in a long run of one letter, both are re-encoded with a wider overlap. Once the overlap
reaches half a chunk, chunks that still cannot be stitched are merged and encoded as one. Counts are never estimated.

Rows are counted independently, so ids may be null or duplicated. A null or empty text has zero bytes and zero
tokens, and an empty table gives an empty result.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dugout.llm.batches import to_python_list, rebatch_by_bytes
from dugout.llm.corpus import select_id_and_text, get_shuffle_partitions
from dugout.operators.columns import aggregate_by
from dugout.workspace import stage

CHUNK_CHARS, OVERLAP_CHARS = 2**14, 2**7
_WIDENING = 8

# Maximum lookahead or lookbehind of a normalizer or pre-tokenizer pattern.
_CONTEXT_CHARS = 16

# The tokenizer libraries need about 100 times their input size in memory.
_BYTES_PER_CALL = 2**18

# An anchor is packed into one integer: its offset in the full text, with the token id in this many low bits.
_ID_BITS = 24

# SentencePiece's whitespace marker.
_SPACE = "\u2581"

_CHUNK_COLUMNS = "text_no bigint, start bigint, stop bigint"


class TokenizedChunk(NamedTuple):
    """A chunk's tokens. A ``stable`` token is an anchor provided its span lies clear of the chunk's edges."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stable: np.ndarray


def _token_spans(
    offsets: np.ndarray | list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts, token ends and a mask of non-empty tokens that share no character with an earlier one."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    return starts, ends, (starts < ends) & (starts >= np.append(0, ends)[:-1])


class SentencePieceModel:
    """A ``sentencepiece`` model, which merges symbols across the whole text.

    A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that
    pair's text. Stitching at a shared token creates no new pairs, so any token is an anchor. A unigram model scores
    entire segmentations, so it has no anchors and its texts end up being encoded whole.
    """

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self._widths = np.array(
            [self._width(piece_id) for piece_id in range(self._model.vocab_size())]
        )
        self.context = _CONTEXT_CHARS + self._widths.max()
        self._is_bpe = not self._ranks_paths()

    def _width(self, piece_id: int) -> int:
        """Return the number of characters that start in a piece. Byte pieces have the form ``<0xE2>``."""
        piece = self._model.id_to_piece(piece_id)
        return (
            int(int(piece[1:-1], 16) & 0xC0 != 0x80)
            if self._model.is_byte(piece_id)
            else len(piece)
        )

    def _ranks_paths(self) -> bool:
        try:
            return bool(self._model.nbest_encode_as_ids("a", 2))
        except RuntimeError:
            return False

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [len(ids) for ids in self._model.encode_as_numpy(texts, num_threads=1)]

    def locate(self, text: str) -> TokenizedChunk:
        """Return a text's tokens with their character offsets."""
        ids = self._model.encode_as_numpy(text)
        normalized = self._model.normalize(text)
        if (
            normalized.endswith(text.replace(" ", _SPACE))
            and self._model.unk_id() not in ids
        ):
            # The pieces match the text exactly. Summing their widths is much faster than the library's offset mapping.
            ends = np.cumsum(self._widths[ids]) - (len(normalized) - len(text))
            offsets = np.stack([ends - self._widths[ids], ends], axis=1)
        else:
            offsets = self._model.encode_as_offset_mapping(text)["offsets"]
        starts, ends, starts_new_char = _token_spans(offsets)
        return TokenizedChunk(ids, starts, ends, starts_new_char & self._is_bpe)


class HuggingFaceModel:
    """A ``tokenizers`` model, which splits a text into words from left to right and encodes each independently.

    Pre-tokenization carries no state between words, so the first token of a complete word is an anchor.
    """

    def __init__(self, definition: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(definition)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.context = _CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [
            len(encoding)
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def locate(self, text: str) -> TokenizedChunk:
        """Return a text's tokens with their character offsets. Each token's end offset is that of its word."""
        encoding = self._model.encode(text, add_special_tokens=False)
        starts, ends, starts_new_char = _token_spans(encoding.offsets)
        word_ids = np.array(encoding.word_ids, np.int64)
        word_ends = ends[np.searchsorted(word_ids, word_ids, side="right") - 1]
        return TokenizedChunk(
            np.array(encoding.ids, np.int64),
            starts,
            word_ends,
            starts_new_char & (np.diff(word_ids, prepend=-1) > 0),
        )


TokenizerModel = SentencePieceModel | HuggingFaceModel


def _broadcast_model(spark: SparkSession, path: str) -> Callable[[], TokenizerModel]:
    """Broadcast a tokenizer file, whose size scales with its vocabulary. Each Python worker loads it once."""
    model_classes = {".model": SentencePieceModel, ".json": HuggingFaceModel}
    if (model_class := model_classes.get(Path(path).suffix)) is None:
        raise ValueError(f"Expected a {' or '.join(model_classes)} file: {path}")
    broadcast = spark.sparkContext.broadcast({"definition": Path(path).read_bytes()})

    def get_model() -> TokenizerModel:
        worker_cache = broadcast.value
        if "model" not in worker_cache:
            worker_cache["model"] = model_class(worker_cache["definition"])
        return worker_cache["model"]

    return get_model


def _encode_chunk(
    model: TokenizerModel, text: str, start: int, stop: int, overlap: int
) -> dict:
    """Count a chunk's tokens, including overlaps, and list its head and tail tokens: anchors packed, others null.

    Neither list extends past the chunk's midpoint, so its two stitch points cannot cross.
    """
    tokens = model.locate(text)
    offsets = max(start - overlap, 0) + tokens.starts
    midpoint = (start + stop + 1) // 2
    is_interior = (tokens.starts >= model.context) & (
        tokens.ends <= len(text) - model.context
    )
    anchors = pa.array(
        offsets << _ID_BITS | tokens.ids, mask=~(tokens.stable & is_interior)
    )
    head_end, tail_start = np.searchsorted(
        offsets, [min(start + overlap, midpoint), max(stop - overlap, midpoint)]
    )
    return {
        "n_tokens": len(anchors),
        "head": anchors[:head_end].to_pylist(),
        "tail": anchors[tail_start:].to_pylist(),
    }


def _encode_chunks(
    planned: DataFrame, model: Callable[[], TokenizerModel], overlap: int
) -> DataFrame:
    """Split each ``text`` into chunks by its ``spans``, then repartition and encode the chunks."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "text_no": text_no,
                        **span,
                        "text": text[
                            max(span["start"] - overlap, 0) : span["stop"] + overlap
                        ],
                    }
                    for text_no, text, spans in zip(
                        *batch.to_pydict().values(), strict=True
                    )
                    for span in spans
                ]
            )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_fields = dict.fromkeys(("text_no", "start", "stop", "n_tokens"), pa.int64())
        schema = pa.schema(
            int_fields | dict.fromkeys(("head", "tail"), pa.list_(pa.int64()))
        )
        for batch in rebatch_by_bytes(batches):
            rows = batch.to_pylist()
            encoded = [
                row
                | _encode_chunk(
                    model(), row["text"], row["start"], row["stop"], overlap
                )
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(encoded, schema)

    chunks_df = planned.select("text_no", "text", "spans").mapInArrow(
        split_batches, f"{_CHUNK_COLUMNS}, text string"
    )
    partitioned_df = chunks_df.repartition(
        get_shuffle_partitions(planned), "text_no", "start"
    )
    return partitioned_df.mapInArrow(
        encode_batches,
        f"{_CHUNK_COLUMNS}, n_tokens bigint, head array<bigint>, tail array<bigint>",
    )


def _stitch_chunks(encoded_df: DataFrame) -> DataFrame:
    """Add ``surplus``, the number of tokens double-counted with the next chunk, or null if they share no anchor.

    Also add ``follows``, which indicates whether a chunk could be stitched to the previous one.
    """
    window = "OVER (PARTITION BY text_no ORDER BY start)"
    anchor = "get(array_intersect(array_compact(tail), next_head), 0)"
    surplus = f"size(tail) - array_position(tail, {anchor}) + array_position(next_head, {anchor})"
    return (
        encoded_df.selectExpr("*", f"lead(head) {window} AS next_head")
        .selectExpr(
            "* EXCEPT (next_head)", f"if(next_head IS NULL, 0, {surplus}) AS surplus"
        )
        .selectExpr("*", f"lag(surplus, 1, 0) {window} IS NOT NULL AS follows")
    )


def _count_in_chunks(
    texts: DataFrame,
    model: Callable[[], TokenizerModel],
    chunk_chars: int,
    overlap: int,
) -> DataFrame:
    """Return ``n_tokens`` for each ``text``, keyed by its unique ``text_no``."""
    starts = f"sequence(0L, n_chars - 1, {chunk_chars})"
    spans = f"transform({starts}, at -> struct(at AS start, least(at + {chunk_chars}, n_chars) AS stop))"
    stitched_df = stage(
        _stitch_chunks(
            _encode_chunks(texts.selectExpr("*", f"{spans} AS spans"), model, overlap)
        )
    )
    is_resolved = expr("follows AND surplus IS NOT NULL")
    while not (unresolved_df := stitched_df.filter(~is_resolved)).isEmpty():
        if overlap < chunk_chars // 2:
            overlap = min(overlap * _WIDENING, chunk_chars // 2)
        else:
            runs_df = unresolved_df.selectExpr(
                "*",
                "count_if(follows) OVER (PARTITION BY text_no ORDER BY start) AS run",
            )
            unresolved_df = aggregate_by(
                runs_df, ["text_no", "run"], start="min(start)", stop="max(stop)"
            )
        retry_df = texts.join(
            aggregate_by(
                unresolved_df, ["text_no"], spans="collect_list(struct(start, stop))"
            ),
            "text_no",
        )
        reencoded_df = _encode_chunks(retry_df, model, overlap)
        stitched_df = stage(
            _stitch_chunks(
                stitched_df.filter(is_resolved)
                .select(*reencoded_df.columns)
                .unionByName(reencoded_df)
            )
        )
    return aggregate_by(stitched_df, ["text_no"], n_tokens="sum(n_tokens - surplus)")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text size (``n_bytes``) and full token count (``n_tokens``).

    A ``.model`` file is loaded with ``sentencepiece`` and a ``.json`` file with ``tokenizers``. No special tokens are
    added, and nothing is truncated or padded. Only texts longer than ``chunk_chars`` are shuffled. ``chunk_chars``
    and ``overlap_chars`` affect performance only, never the counts.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    get_model = _broadcast_model(docs.sparkSession, tokenizer_path)

    def count_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BYTES_PER_CALL):
            texts = to_python_list(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": get_model().count(
                        [text if len(text) <= chunk_chars else "" for text in texts]
                    ),
                    "n_chars": [len(text) for text in texts],
                    "text": pa.array(
                        [text if len(text) > chunk_chars else None for text in texts],
                        pa.string(),
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_bytes bigint, n_tokens bigint, n_chars bigint, text string"
    )
    scanned_df = select_id_and_text(docs).mapInArrow(count_short_texts, schema)
    staged_df = stage(scanned_df.withColumn("text_no", monotonically_increasing_id()))
    short_df = staged_df.filter(f"n_chars <= {chunk_chars}")
    long_df = staged_df.filter(f"n_chars > {chunk_chars}").drop("n_tokens")
    long_counts_df = long_df.join(
        _count_in_chunks(long_df, get_model, chunk_chars, overlap_chars), "text_no"
    )
    return short_df.unionByName(long_counts_df).select("doc_id", "n_bytes", "n_tokens")
