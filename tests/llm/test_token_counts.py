import random
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, lit
from sentencepiece import SentencePieceProcessor

from dugout.llm import queries, token_counts
from dugout.llm.token_counts import count_tokens
from dugout.llm.tokenizer import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    reference_token_ids,
    random_text,
    sample_documents,
)
from tests.support import assert_rows_equal, sample_dir

FRAGMENTS = [
    *" \n\t ́▁a1.'=éΣＡ漢😀ぁ",
    "the",
    " the",
    "ing",
    "'s",
    "<s>",
    "<unk>",
    "<|endoftext|>",
]


@cache
def piece_model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def expected_counts(path: str, rows) -> list[tuple]:
    def tokenize(text: str) -> list[int]:
        return (
            piece_model(path).encode(text)
            if path.endswith(".model")
            else reference_token_ids(Path(path).name, text)
        )

    return [
        (doc_id, len((text or "").encode()), len(tokenize(text or "")))
        for doc_id, text in rows
    ]


def random_edge_case_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 17, 150])
        for _ in range(rng.randrange(150))
    )


@pytest.fixture
def rounds(monkeypatch) -> list[tuple[int, list[int]]]:
    """Record the overlap and chunk sizes of each encoding round."""
    calls = []
    original_encode = token_counts._encode_chunks

    def encode_spy(plan_df, model, overlap):
        sizes = plan_df.select(inline("spans")).selectExpr("stop - start").collect()
        calls.append((overlap, sorted(size for (size,) in sizes)))
        return original_encode(plan_df, model, overlap)

    monkeypatch.setattr(token_counts, "_encode_chunks", encode_spy)
    return calls


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunked_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *[(seed, random_edge_case_text(seed)) for seed in range(100, 700)],
    ]
    path = resolve_tokenizer_path(name)
    docs_df = make_corpus(spark, rows).withColumns(
        dict.fromkeys(["text_no", "n_tokens", "n_chars"], lit("other"))
    )
    assert_rows_equal(
        count_tokens(docs_df, path, chunk_chars=201, overlap_chars=45),
        expected_counts(path, rows),
    )


def test_prose_chunks_are_stitched_in_one_round(spark, rounds):
    rows = [(1, random_text(1, 3000)), (2, random_text(2, 3000).replace(" ", ""))]
    path = resolve_tokenizer_path(PIECE_TOKENIZER)
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), path, chunk_chars=1000),
        expected_counts(path, rows),
    )
    assert len(rounds) == 1


def test_only_misaligned_chunks_are_retried_with_larger_overlap_then_merged(
    spark, rounds
):
    def make_text_with_run(length: int) -> str:
        return (
            random_text(3, 999)[: 4000 - length // 2 - 1]
            + "x"
            + "=" * length
            + random_text(4, 999)
        )[:8000]

    rows = [(1, make_text_with_run(302)), (2, make_text_with_run(3002))]
    path = resolve_tokenizer_path(PIECE_TOKENIZER)
    actual_df = count_tokens(
        make_corpus(spark, rows), path, chunk_chars=2000, overlap_chars=64
    )
    assert_rows_equal(actual_df, expected_counts(path, rows))
    assert rounds == [
        (64, [2000] * 8),
        (512, [2000] * 4),
        (1000, [2000] * 2),
        (1000, [4000]),
    ]


def test_unigram_model_falls_back_to_encoding_whole_text(spark, tmp_path, rounds):
    # Synthetic model: same vocabulary, with the model type field changed from BPE to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECE_TOKENIZER)).read_bytes() + b"\x12\x02\x18\x01"
    )
    rows = [(1, random_text(5, 999)[:3000])]
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), str(path), 200, 100),
        expected_counts(str(path), rows),
    )
    assert rounds[-1] == (100, [3000])


def test_normalizing_model_chunks_are_stitched_using_tokenizer_offsets(spark, tmp_path):
    # Synthetic model: same model, with the option to collapse consecutive spaces enabled.
    path = tmp_path / "shortening.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECE_TOKENIZER)).read_bytes() + b"\x1a\x02\x20\x01"
    )
    rows = [(seed, random_edge_case_text(seed)) for seed in range(300)]
    assert piece_model(str(path)).encode("a    b") == piece_model(str(path)).encode(
        "a b"
    )
    assert_rows_equal(
        count_tokens(make_corpus(spark, rows), str(path), 201, 45),
        expected_counts(str(path), rows),
    )


def test_empty_corpus_and_unsupported_tokenizer_format(spark):
    assert count_tokens(
        make_corpus(spark, []), resolve_tokenizer_path(PIECE_TOKENIZER)
    ).isEmpty()
    with pytest.raises(ValueError, match="Expected a .model or .json"):
        count_tokens(make_corpus(spark, []), "ranks.tiktoken")


def test_query_matches_reference_tokenizer(spark):
    expected = expected_counts(
        resolve_tokenizer_path(PIECE_TOKENIZER), sample_documents("sf0.01")
    )
    assert any(n_bytes > token_counts.CHUNK_CHARS for _, n_bytes, _ in expected)
    assert_rows_equal(
        queries.token_counts(spark, sample_dir("sf0.01")),
        [(*row, row[2] > 4096) for row in expected],
    )
