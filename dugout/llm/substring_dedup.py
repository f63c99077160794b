"""Substring deduplication with a count-min sketch prefilter.

1. Each block of the corpus counts its sliding word windows. The count-min table (Cormode and Muthukrishnan, 2005)
   must grow with the corpus, so it is sharded and never materialised in one place. All counters for a window are
   in the same shard, and each block sends its sketch in sparse form, as keys and counts.
2. Each shard sums the sketches and returns to each block its keys with an estimated count of at least two.
   The sketch never underestimates, so no duplicate window is missed.
3. Only these candidate windows are grouped exactly, by a 128-bit digest of their words, which eliminates the
   sketch's false positives. Each block and each relay forwards only its first occurrence of a window. This limits
   skew: even a passage found in every document reaches a task at most about a thousand times.
4. Each block removes the words of every window that is not the first occurrence in its group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from dugout.llm.batches import (
    TokenizedTexts,
    flatten_strings,
    hash_strings,
    splitmix64,
    number,
)
from dugout.llm.blocks import BLOCK_BYTES, TextBlocks
from dugout.llm.corpus import select_id_and_text
from dugout.llm.parcels import (
    PARCELS,
    Router,
    add_counts,
    decode_responses,
    build_responses,
)

_WINDOWS_PER_SHARD = 2**20

# Three rows with four counters per window give a false positive rate of about 1%.
_SKETCH_ROWS = 3
_COUNTERS_PER_WINDOW = 4

_ROLLING_BASE = 0x9E3779B97F4A7C15


def estimate_counts(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Merge sparse sketches into a count-min table of the given width and return each key's estimated count."""
    estimates = np.full(len(keys), np.inf)
    for row in range(_SKETCH_ROWS):
        counter_indices = (splitmix64(keys * _SKETCH_ROWS + row) % width).astype(
            np.int64
        )
        np.minimum(
            estimates,
            np.bincount(counter_indices, counts)[counter_indices],
            out=estimates,
        )
    return estimates


def _hash_windows(words: TokenizedTexts, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 2 x N array with the two 64-bit halves of each window's digest."""
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    windows = map(
        data.tobytes().__getitem__,
        map(slice, offsets[starts].tolist(), offsets[starts + width].tolist()),
    )
    return (
        np.fromiter(map(xxh3_128_digest, windows), "V16", len(starts))
        .view(np.uint64)
        .reshape(-1, 2)
        .T
    )


def _flag_later_duplicates(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag all but the first occurrence of each digest, ordering by ``sort_keys`` and then by position."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
    return is_duplicate


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _candidates_by_sender(
    sketches: np.ndarray, suspects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, senders, keys, _ = sketches
    is_candidate = _is_in(keys, suspects)
    return senders[is_candidate], keys[is_candidate]


def _is_duplicate(nominations: np.ndarray) -> np.ndarray:
    addresses, _, high, low, doc_ids, blocks, _ = nominations
    return _flag_later_duplicates(high, low, doc_ids.view(np.int64), blocks) | (
        addresses.view(np.int64) < 0
    )


def _select_first_occurrences(nominations: np.ndarray) -> list[np.ndarray]:
    """Select a relay's first occurrence of each window, using its input index as the request id for responses."""
    indices = np.flatnonzero(~_is_duplicate(nominations))
    shards, _, *payload, _ = nominations[:, indices]
    return [shards, *payload, indices]


def _duplicates_by_sender(
    nominations: np.ndarray, beaten: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the senders and request ids of duplicates found locally or downstream (the indices in ``beaten``)."""
    is_duplicate = _is_duplicate(nominations)
    is_duplicate[beaten] = True
    _, senders, *_, request_ids = nominations
    return senders[is_duplicate], request_ids[is_duplicate]


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps of the duplicate search, defined in execution order."""

    width: int
    sketch_width: int
    router: Router

    def _windows(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start and key. A key holds the shard id in its upper 32 bits and selects the counters."""
        word_ids, vocabulary = number(words.values)
        word_hashes = hash_strings(vocabulary)[word_ids]
        rolling_hashes = np.zeros(max(len(words) - self.width + 1, 0), np.uint64)
        for offset in range(self.width):
            rolling_hashes *= _ROLLING_BASE
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
        starts = words.window_starts(self.width)
        return starts, splitmix64(rolling_hashes[starts]) % (self.router.shards << 32)

    def sketch(self, block: int, rows: pa.RecordBatch) -> pa.Table:
        keys, counts = np.unique(
            self._windows(TokenizedTexts(rows["text"]))[1], return_counts=True
        )
        return self.router.post(block, keys >> 32, keys, counts)

    def merge(self, shard: int, sketches: np.ndarray) -> pa.Table:
        _, senders, keys, counts = sketches
        is_candidate = estimate_counts(keys, counts, self.sketch_width) > 1
        return build_responses(shard, senders[is_candidate], keys[is_candidate])

    def nominate(
        self, block: int, rows: pa.RecordBatch, suspects: pa.Table
    ) -> pa.Table:
        """Send the first occurrence of each candidate window to its shard, using its start as the request id.

        Duplicates already found within the block are routed to the pass-through address ``~block``.
        """
        words = TokenizedTexts(rows["text"])
        starts, keys = self._windows(words)
        is_candidate = _is_in(keys, decode_responses(suspects))
        starts = starts[is_candidate]
        shards = keys[is_candidate] >> 32
        high, low = _hash_windows(words, starts, self.width)
        doc_ids = (
            rows["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[words.row[starts]]
        )
        is_duplicate = _flag_later_duplicates(high, low, doc_ids)
        addresses = np.where(is_duplicate, ~block, shards.view(np.int64))
        payload = [values * ~is_duplicate for values in (high, low, doc_ids)]
        return self.router.post(
            block, addresses, *payload, np.full(len(starts), block), starts
        )

    def settle(self, address: int, nominations: np.ndarray) -> pa.Table:
        return build_responses(
            address, *_duplicates_by_sender(nominations, beaten=np.empty(0, int))
        )

    def cut(self, block: int, rows: pa.RecordBatch, duplicates: pa.Table) -> pa.Table:
        words = TokenizedTexts(rows["text"])
        is_removed = words.covered(decode_responses(duplicates), self.width)
        counts = {"n_words": words.counts, "n_removed": words.total(is_removed)}
        return pa.table(
            {"doc_id": rows["doc_id"], **counts, "text": words.joined(~is_removed)}
        )


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 20,
    block_bytes: int = BLOCK_BYTES,
    windows_per_shard: int = _WINDOWS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by spaces.

    A word is removed if it is in a window of ``width`` words that also occurs earlier, either in a document with a
    smaller id or in the same text. Words are split on ASCII whitespace, and windows are compared before any removal.

    A null or empty text is returned as an empty string. Texts shorter than a window keep all their words, and long
    texts are never truncated. Null ids sort last. Rows with the same id are ranked in read order, so a duplicated row
    counts as a later occurrence. An empty corpus produces an empty result. ``block_bytes`` and ``windows_per_shard``
    control memory use per task and do not affect the result.
    """
    if width < 1:
        raise ValueError("width must be positive")
    blocks = TextBlocks.store(select_id_and_text(docs), block_bytes)
    router = Router.between(blocks.count, shards=blocks.words // windows_per_shard + 1)
    search = _DuplicateSearch(width, _COUNTERS_PER_WINDOW * windows_per_shard, router)
    sketches = router.send(blocks.map(search.sketch), add_counts)
    candidate_keys = sketches.back(
        sketches.in_shards(search.merge), _candidates_by_sender
    )
    occurrences = router.send(
        blocks.deliver(candidate_keys, search.nominate, PARCELS),
        _select_first_occurrences,
    )
    duplicates = occurrences.back(
        occurrences.in_shards(search.settle), _duplicates_by_sender
    )
    return blocks.deliver(
        duplicates,
        search.cut,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )
