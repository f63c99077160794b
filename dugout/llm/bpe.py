"""Byte-level BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is split recursively at its midpoint, and the resulting leaves are encoded in separate tasks. The halves
are then merged bottom-up. Each merge re-encodes a window around the split point, doubling the window until it
shares a token with the left encoding before the split and with the right encoding after it.

The result is identical to encoding the whole text. A token sequence is the BPE encoding of its bytes if and only if
every adjacent pair is the encoding of its own bytes, and splicing at a shared token creates no new adjacent pairs.

Rows are encoded independently, so ``doc_id`` may be null or duplicated. A null or empty text produces no token ids,
a null or empty id array decodes to the empty string, and empty input produces an empty result.
"""

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    octet_length,
    posexplode,
    sha2,
    spark_partition_id,
)

from dugout.llm.batches import (
    sizes_to_offsets,
    rebatch_by_bytes,
    to_binary_array,
    flatten_strings,
    slice_by_size,
)
from dugout.llm.corpus import select_id_and_text, get_shuffle_partitions
from dugout.llm.tokenizer import Encoder, broadcast_encoder

_LEAF_BYTES = 2**15
_INITIAL_MERGE_WINDOW = 32

# The pre-tokenizer looks at most four characters ahead or behind.
_SPLIT_CONTEXT_BYTES = 16


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves, and the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + rank): byte for rank, byte in enumerate(non_printable)
    }


def _is_utf8_continuation(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _require_byte_level(tokenizer_path: str) -> None:
    with open(tokenizer_path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"Not a plain byte-level BPE tokenizer: {tokenizer_path}")


def split_into_leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Split UTF-8 text into ordered leaves of at most ``leaf_bytes``, respecting only character boundaries."""
    if len(text) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    while _is_utf8_continuation(text[middle]):
        middle -= 1
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


class BpeCodec(Encoder):
    """An encoder with a token-to-bytes lookup table, used to decode ids and concatenate encodings."""

    def __init__(self, definition: str):
        super().__init__(definition)
        alphabet = _build_byte_alphabet()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else bytes(map(alphabet.get, token))
            )
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        # The trailing empty entry is a placeholder for out-of-vocabulary ids.
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._bytes = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token) for token in tokens])
        self._inside_character = np.array(
            [any(map(_is_utf8_continuation, token[:1])) for token in tokens]
        )
        # Tokens within this many bytes of a split point may be artifacts of a split word or special token.
        self._margin = _SPLIT_CONTEXT_BYTES + max(
            (len(bytes_by_id[token_id]) for token_id in added_tokens), default=0
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self._bytes) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_strings(
            self._bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive parts of a text into the token ids of the whole text."""
        if len(parts) == 1:
            return parts[0]
        left = self.concatenate(parts[: len(parts) // 2])
        right = self.concatenate(parts[len(parts) // 2 :])
        ids = np.concatenate([left, right])
        radius = _INITIAL_MERGE_WINDOW
        while (merged := self._mend(ids, len(left), radius)) is None:
            radius *= 2
        return merged

    def _mend(
        self, ids: np.ndarray, split_index: int, radius: int
    ) -> np.ndarray | None:
        """Re-encode ``radius`` tokens on each side of ``split_index`` and splice the result into ``ids``.

        Return None if either side shares no token with the re-encoded window.
        """
        start = max(split_index - radius, 0)
        end = min(split_index + radius, len(ids))
        while self._inside_character[ids[start]]:
            start -= 1
        while end < len(ids) and self._inside_character[ids[end]]:
            end += 1
        old_ids = ids[start:end]
        window = flatten_strings(self._bytes.take(old_ids))[0].tobytes()
        new_ids = np.array(
            self.tokenizer.encode(window.decode(), add_special_tokens=False).ids,
            ids.dtype,
        )

        old_offsets = sizes_to_offsets(self._sizes[old_ids])
        new_offsets = sizes_to_offsets(self._sizes[new_ids])
        common_starts, old_idx, new_idx = np.intersect1d(
            old_offsets[:-1], new_offsets[:-1], True, return_indices=True
        )

        def find_splice_points(low: int, high: int) -> list[tuple[int, int]]:
            outside_margin = (common_starts >= low + self._margin) & (
                old_offsets[old_idx + 1] <= high - self._margin
            )
            is_match = outside_margin & (old_ids[old_idx] == new_ids[new_idx])
            return list(zip(old_idx[is_match], new_idx[is_match], strict=True))

        # A window that covers an entire side replaces that side, so no shared token is needed there.
        left_points = (
            find_splice_points(0, old_offsets[split_index - start])
            if start
            else [(0, 0)]
        )
        right_points = (
            find_splice_points(old_offsets[split_index - start], len(window))
            if end < len(ids)
            else [(len(old_ids), len(new_ids))]
        )
        if not (left_points and right_points):
            return None
        (old_from, new_from), (old_to, new_to) = left_points[-1], right_points[0]
        return np.concatenate(
            [ids[: start + old_from], new_ids[new_from:new_to], ids[start + old_to :]]
        )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    leaf_bytes: int = _LEAF_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the ``tokenizers`` library's output for the whole text.

    With ``round_trip``, also decode the ids into a ``text`` column. Only texts larger than ``leaf_bytes`` are shuffled.
    """
    _require_byte_level(tokenizer_path)
    if leaf_bytes < 8:
        raise ValueError(
            "leaf_bytes must be at least 8, so that each half holds a whole character"
        )
    get_codec = broadcast_encoder(docs.sparkSession, tokenizer_path, BpeCodec)

    def build_output(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": doc_ids, "ids": ids}
            | ({"text": get_codec().decode(ids)} if round_trip else {})
        )

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            yield build_output(chunk["doc_id"], get_codec().encode(chunk["text"]))

    def split_long_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            leaves = [
                split_into_leaves(text, leaf_bytes)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "leaves", pa.array(leaves, pa.list_(pa.string()))
            )

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            yield chunk.drop_columns("text").append_column(
                "ids", get_codec().encode(chunk["text"])
            )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        # Duplicate rows share a tree key, so the group contains one copy of each leaf per row.
        _, first_indices = np.unique(leaves["leaf"].to_numpy(), return_index=True)
        ids = get_codec().concatenate(
            [leaves["ids"][row].values.to_numpy() for row in first_indices]
        )
        num_copies = len(leaves) // len(first_indices)
        return pa.table(
            build_output(
                leaves["doc_id"][:num_copies].combine_chunks(),
                pa.array([ids] * num_copies),
            )
        )

    schema = "doc_id bigint, ids array<int>" + ", text string" * round_trip
    texts = select_id_and_text(docs)
    is_long = octet_length("text") > leaf_bytes
    tree_key = concat_ws(":", spark_partition_id(), "doc_id", sha2("text", 256))
    encoded_long_texts = (
        texts.filter(is_long)
        .withColumn("tree", tree_key)
        .mapInArrow(
            split_long_texts, "doc_id bigint, tree string, leaves array<string>"
        )
        .select("doc_id", "tree", posexplode("leaves").alias("leaf", "text"))
        .repartition(get_shuffle_partitions(docs), "tree", "leaf")
        .mapInArrow(
            encode_leaves, "doc_id bigint, tree string, leaf int, ids array<int>"
        )
        .groupBy("tree")
        .applyInArrow(merge_leaves, schema)
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .unionByName(encoded_long_texts)
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``, including special tokens."""
    _require_byte_level(tokenizer_path)
    get_codec = broadcast_encoder(encoded.sparkSession, tokenizer_path, BpeCodec)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["ids"]).fill_null(0)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "text": get_codec().decode(batch["ids"][row_slice]),
                    }
                )

    typed = encoded.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>"))
    return typed.mapInArrow(decode_batches, "doc_id bigint, text string")
