"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import os
from array import array
from collections.abc import Callable
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dugout.llm.batches import (
    to_python_list,
    to_binary_array,
    flatten_strings,
    number,
    slice_by_size,
)

# Production tokenizers: byte-level BPE, lowercase BPE with end-of-word markers, and SentencePiece BPE.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# The end-of-document token id used in packed sequences and token stores.
END_ID = 2

# Cache limits: the maximum number of pieces and the maximum size of a piece in bytes.
_CACHED_PIECES, _LONGEST_CACHED = 2**20, 32
_CACHE = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})
_MOST_CHUNKS = 500

_BYTES_PER_CALL = 2**12

# A separator that is a single token in most vocabularies and never occurs inside a word.
_DIVIDER = " ~"

# UTF-8 lead bytes that cannot start a whitespace character, and the punctuation that may follow a word.
_BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_MARKS = ".,;:!?#$%&*"
_IS_MARK = np.array([chr(byte) in _MARKS for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Probe text covering every kind of context around a split point.
_PROBE = "".join(
    map("".join, product(["the", "É", "7", ".", "!?", "'s", " ", "\n"], repeat=3))
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, begins_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits fall between texts, before a word's leading space, around its leading newline, and between a letter and
    punctuation. A text's trailing whitespace is never split, regardless of how the next text starts.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace = whitespace[
        begins_word[data[whitespace + 1]] & ~is_boundary[whitespace + 1]
    ]
    punctuation = np.flatnonzero(_IS_MARK[data])
    for offsets in (
        whitespace,
        whitespace[data[whitespace] == ord("\n")] + 1,
        punctuation[_IS_LETTER[data[punctuation - 1]]],
    ):
        is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Most tokenizers never look across word boundaries. For those, texts are split into pieces at the boundaries and
    only cache misses are passed to the library, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = _CACHE.empty_table()
        # The library extracts added tokens first, so whitespace before one behaves like trailing whitespace.
        self._begins_word = _BEGINS_WORD.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self._begins_word[token.content.encode()[0]] = False
        self._piecewise = self._pieces_are_independent()

    def _pieces_are_independent(self) -> bool:
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if (
                token.lstrip
                or token.rstrip
                or not set(token.content).isdisjoint(f"{_MARKS} \n")
            ):
                return False
        probe = pa.array([_PROBE])
        return self._encode_pieces(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, offsets = flatten_strings(
            self._encode_pieces(texts) if self._piecewise else self._encode_whole(texts)
        )
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def encode_documents(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Return the token ids of each text with ``end_id`` appended."""
        encoded = self.encode(texts)
        ends = encoded.offsets.to_numpy()[1:]
        return np.split(
            np.insert(encoded.flatten().to_numpy(), ends, end_id),
            ends + np.arange(len(ends)) + 1,
        )[:-1]

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text without splitting it, and return its ids as packed 32-bit integers."""
        packed_ids = []
        for rows in slice_by_size(pc.binary_length(texts), _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                to_python_list(texts[rows]), add_special_tokens=False
            )
            packed_ids += [array("i", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(packed_ids, pa.large_binary())

    def _encode_pieces(self, texts: pa.Array) -> pa.Array:
        """Encode each text piece by piece using the cache, with the same output as ``_encode_whole``."""
        data, text_offsets = flatten_strings(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets, self._begins_word)
        indices, pieces = number(to_binary_array(data, piece_offsets))
        ids, id_offsets = flatten_strings(
            self._look_up(pieces.cast(pa.large_string())).take(indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single-word pieces like ``_encode_whole``. The library is faster when many are joined into one text."""
        groups = slice_by_size(pc.binary_length(words), _BYTES_PER_CALL)
        texts = pa.array(
            [_DIVIDER.join([*to_python_list(words[rows]), ""]) for rows in groups],
            pa.string(),
        )
        ids = flatten_strings(self._encode_whole(texts))[0].view(np.int32)
        ends = np.flatnonzero(
            np.isin(ids, self.tokenizer.encode(_DIVIDER, add_special_tokens=False).ids)
        )
        if len(ends) != len(words):
            return self._encode_whole(words)
        return to_binary_array(
            np.delete(ids, ends).view(np.uint8),
            4 * np.append(0, ends - np.arange(len(ends))),
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the ids of distinct pieces. The cache is scanned against them, so it needs no hash table of its own."""
        hits = self._cache.filter(pc.is_in(self._cache["piece"], pieces))
        misses = pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        is_word = pc.and_(
            pc.starts_with(misses, " "),
            pc.utf8_is_alnum(pc.utf8_slice_codeunits(misses, 1)),
        )
        words = misses.filter(is_word)
        non_words = misses.filter(pc.invert(is_word))
        encoded = [words, self._encode_words(words)], [
            non_words,
            self._encode_whole(non_words),
        ]
        new_entries = pa.concat_tables(
            pa.table(columns, schema=_CACHE) for columns in encoded
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(new_entries["piece"]), _LONGEST_CACHED)
            )
        )
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["ids"].take(pc.index_in(pieces, entries["piece"])).combine_chunks()
        )

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._cache, new_entries])
        if len(cache) > _CACHED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            cache = cache[: _CACHED_PIECES // 2]
        self._cache = (
            cache.combine_chunks()
            if cache["piece"].num_chunks > _MOST_CHUNKS
            else cache
        )


def broadcast_encoder(
    spark: SparkSession, path: str, build: Callable[[str], Encoder] = Encoder
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get the encoder.

    The broadcast size scales with the vocabulary. Python workers retain broadcast values between tasks, so the
    encoder stored there is built once per worker and its cache stays warm.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_cache = broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = build(worker_cache["definition"])
        return worker_cache["encoder"]

    return get_encoder
