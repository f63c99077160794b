import json
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from dugout.llm import queries, tokenizer
from dugout.llm.bpe import BpeCodec, decode_ids, encode_texts, split_into_leaves
from dugout.llm.tokenizer import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    Encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    reference_token_ids,
    library_tokenizer,
    random_text,
    sample_documents,
)
from tests.support import assert_rows_equal, make_df, sample_dir, session_settings

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　́a1.'=éΣ漢😀",
    "the",
    "ing",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70])),
    max_size=60,
).map(lambda parts: "".join(fragment * repeats for fragment, repeats in parts))


def definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def encoder(name: str) -> Encoder:
    return (BpeCodec if name == BYTE_TOKENIZER else Encoder)(definition(name))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=150, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_piecewise_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name)._piecewise
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(name, t) for t in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_short_texts_encode_independently_within_batch(name):
    fragments = [
        "",
        "\n",
        " ",
        "\t",
        "\r",
        "\xa0",
        "the",
        "é",
        "7",
        ".",
        "'s",
        "<",
        "<|endoftext|>",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    texts += ["".join(parts) for parts in product(FRAGMENTS, repeat=3)]
    expected = {text: reference_token_ids(name, text) for text in [*texts, "Next"]}
    for batch in (texts, [text for original in texts for text in (original, "Next")]):
        assert encoder(name).encode(pa.array(batch)).to_pylist() == [
            expected[text] for text in batch
        ]


def test_queries_do_not_split_blank_line_at_end_of_text_or_before_special_token(
    spark, tmp_path
):
    rows = list(enumerate(["Hello.\n\n", "World\n\n", "The end.\n\n<|endoftext|>Next"]))
    make_corpus(spark, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(reference_token_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.token_round_trip(spark, str(tmp_path)).select("doc_id", "n_tokens"),
        expected,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(
            queries.stored_tokens(spark, str(tmp_path)).selectExpr(
                "doc_id", "n_tokens - 1"
            ),
            expected,
        )


def test_piece_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_PIECES", 200)
    small_cache_encoder = Encoder(definition(BYTE_TOKENIZER))
    for text in [random_text(seed % 3, 150) for seed in range(8)]:
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]
        assert len(small_cache_encoder._cache) <= 200


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(definition(BYTE_TOKENIZER)) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    prefix_encoder = Encoder(json.dumps(config))
    assert prefix_encoder.encode(pa.array(["two words"])).to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, "_two words")
    ]


@settings(deadline=None, max_examples=150, derandomize=True)
@given(text=TEXT_STRATEGY, leaf_bytes=st.sampled_from([8, 50, 300]))
@example(text="a" * 5001, leaf_bytes=300)
@example(text="x" + "=" * 9000 + " " * 700 + "0" * 3001, leaf_bytes=1000)
@example(text=random_text(40, 2000).replace(" ", ""), leaf_bytes=500)
def test_concatenated_leaves_match_whole_text_encoding(text, leaf_bytes):
    leaves = [
        np.array(reference_token_ids(BYTE_TOKENIZER, leaf.decode()))
        for leaf in split_into_leaves(text.encode(), leaf_bytes)
    ]
    assert encoder(BYTE_TOKENIZER).concatenate(leaves).tolist() == reference_token_ids(
        BYTE_TOKENIZER, text
    )


def test_edge_case_round_trip_matches_reference_tokenizer(spark):
    rows = [*EDGE_CASE_ROWS, (20, LONG_TEXT[:3000].replace(" ", ""))]
    actual = encode_texts(
        make_corpus(spark, rows).coalesce(1),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        True,
        leaf_bytes=150,
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, reference_token_ids(BYTE_TOKENIZER, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decode_handles_invalid_utf8_and_unknown_ids(spark):
    emoji_ids = reference_token_ids(BYTE_TOKENIZER, "😀漢")
    id_lists = [
        [],
        emoji_ids,
        emoji_ids[:-1],
        emoji_ids[1:],
        emoji_ids[::-1],
        [50256, 50257, 99_999, 64],
    ]
    encoded = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        *enumerate(id_lists),
        (None, None),
        (-1, [None, -5, 64]),
    )
    expected = [
        library_tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert_rows_equal(
        decode_ids(encoded, resolve_tokenizer_path(BYTE_TOKENIZER)),
        [*enumerate(expected), (None, ""), (-1, "a")],
    )


def test_accepts_empty_corpus_and_rejects_lossy_tokenizer(spark):
    assert encode_texts(
        make_corpus(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(make_corpus(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))


def test_query_matches_reference_tokenizer(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        return (
            doc_id,
            len(ids),
            *[
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ],
        )

    assert_rows_equal(
        queries.token_round_trip(spark, sample_dir("sf0.001")),
        [build_expected_row(*row) for row in sample_documents()],
    )
