"""Vectorized NumPy and Arrow helpers for the batches of text that Spark passes to a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays use about 20x the memory of the input text, so tasks process it in chunks of this size.
CHUNK_BYTES = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(values)])
        if start < end
    ]


def slice_by_size(sizes: pa.Array, max_size: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is below ``max_size``."""
    return find_equal_runs(sizes_to_offsets(sizes.to_numpy())[:-1] // max_size)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), target_bytes):
            yield batch[row_slice]


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def number(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return the zero-based indices and the dictionary."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_python_list(values.cast(pa.large_binary()))),
        np.uint64,
        len(values),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and stored as one flat array of words."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(token_lists.flatten(), "")
        self.values = token_lists.flatten().filter(is_word)
        self.row = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))

    def __len__(self) -> int:
        return len(self.values)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word numbers or boolean flags for each text."""
        return np.diff(sizes_to_offsets(word_values)[sizes_to_offsets(self.counts)])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        end_rows = self.row[width - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any window beginning at ``starts``, which must be unique."""
        deltas = np.zeros(len(self) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        word_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(self.total(keep_mask)),
            self.values.filter(keep_mask).cast(pa.string()),
        )
        return pc.binary_join(word_lists, " ")
