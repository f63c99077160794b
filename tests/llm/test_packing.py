import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dugout.llm import packing, queries
from dugout.llm.packing import OpenWindows, Piece, pack_sequences
from dugout.llm.tokenizer import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    reference_token_ids,
    sample_documents,
)
from tests.support import plan_of, sample_dir


def assert_valid_packing(pieces, rows) -> float:
    """Assert that pieces cover each document and sequence without gaps or overlaps. Return the padding fraction."""
    expected = {
        doc_id: np.array([*reference_token_ids(WORD_TOKENIZER, text), 2], "<u4")
        for doc_id, text in rows
    }
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert (
        tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
        and max(tokens_per_sequence.values()) <= 4096
    )
    return 1 - sum(tokens_per_sequence.values()) / (4096 * len(tokens_per_sequence))


def test_each_placement_minimises_sum_of_squares():
    rng, windows, level_counts = random.Random(6), OpenWindows(12), Counter()
    for size in rng.choices(range(1, 13), k=500):
        outcomes = {
            level: level_counts
            - Counter([level])
            + Counter([level + size] if level + size < 12 else [])
            for level in [0, *level_counts]
            if level + size <= 12
        }
        best_level = min(
            outcomes,
            key=lambda level: (
                sum(count**2 for count in outcomes[level].values()),
                -level,
            ),
        )
        assert windows.best_level(size) == best_level
        assert len(list(windows.place(Piece(1, size, 0, np.zeros(size))))) == (
            best_level + size == 12
        )
        level_counts = outcomes[best_level]


@pytest.mark.parametrize(
    ("max_padding", "windows", "pieces"), [(10, 10, 10), (0, 6, 14)]
)
def test_lower_max_padding_splits_more_documents(max_padding, windows, pieces):
    packed = list(
        packing._pack_documents(
            [(doc_id, np.arange(6)) for doc_id in range(10)], 10, max_padding
        )
    )
    assert (len(packed), sum(map(len, packed))) == (windows, pieces)


def test_open_windows_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "_OPEN_TOKENS", 50)
    documents = iter([(doc_id, np.arange(6)) for doc_id in range(100)])
    next(packing._pack_documents(documents, 10, 0))
    assert next(documents)[0] == 5


def test_edge_case_tokens_are_packed_exactly_once(spark):
    sequences = pack_sequences(
        make_corpus(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(WORD_TOKENIZER),
        100,
        3,
        pad_id=7,
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        for doc_id, start, length, _, offset in sequence.pieces:
            actual.update(
                (doc_id, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    documents = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in documents for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_corpus(spark):
    assert pack_sequences(
        make_corpus(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()


def test_query_has_low_padding_few_splits_and_no_shuffle(spark):
    result = queries.packed_pieces(spark, sample_dir("sf0.01"))
    rows = sample_documents("sf0.01")
    pieces = result.collect()
    assert assert_valid_packing(pieces, rows) < 0.01 and len(pieces) < 1.2 * len(rows)
    assert "Exchange" not in plan_of(result)
