import json
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from dugout.llm import queries
from dugout.llm.token_store import read_token_store, write_token_store
from dugout.llm.tokenizer import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    reference_token_ids,
    nulls_last,
    sample_documents,
)
from tests.support import assert_rows_equal, sample_dir, to_tuples


def serialize_tokens(text: str | None, dtype: str = "<u4", end_id: int = 2) -> bytes:
    return np.array(
        [*reference_token_ids(BYTE_TOKENIZER, text), end_id], dtype
    ).tobytes()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "odd store"
    write_token_store(
        make_corpus(spark, EDGE_CASE_ROWS),
        str(path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return path


def test_round_trip_in_id_order(spark, store):
    table = read_token_store(spark, str(store)).toArrow().sort_by("start")
    assert_rows_equal(
        table.select(["doc_id", "ids"]),
        [(doc_id, serialize_tokens(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert table["doc_id"].to_pylist() == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=nulls_last
    )
    *offsets, total_tokens = accumulate(table["n_tokens"].to_pylist(), initial=0)
    assert table["start"].to_pylist() == offsets
    assert json.loads((store / "manifest.json").read_text())["tokens"] == total_tokens
    assert len(list((store / "data").iterdir())) > 1


def test_point_lookup_skips_other_documents_and_corruption_is_detected(
    spark, store, tmp_path
):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    entry = spark.read.parquet(str(store_copy / "index")).filter("doc_id = -7").first()
    with open(store_copy / "data" / entry.file, "r+b") as file:
        # Simulate data corruption.
        file.seek(entry.offset + entry.length - 6)
        file.write(b"???")
    (store_copy / "data" / "left-by-a-lost-task.tokens").write_bytes(b"unfinished")
    assert to_tuples(
        read_token_store(spark, str(store_copy), "doc_id = 1").select("ids")
    ) == [(serialize_tokens(None),)]
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(store_copy), "doc_id = -7").collect()
    (store_copy / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(store_copy))


def test_write_to_existing_directory_raises(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_corpus(spark, []), str(store), resolve_tokenizer_path(BYTE_TOKENIZER)
        )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_tiny_corpora_and_token_ids_exceeding_uint16(spark, tmp_path, rows):
    write_token_store(
        make_corpus(spark, rows),
        str(tmp_path / "store"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=70_000,
    )
    actual_df = read_token_store(spark, str(tmp_path / "store")).select("doc_id", "ids")
    assert to_tuples(actual_df) == [
        (doc_id, serialize_tokens(text, end_id=70_000)) for doc_id, text in rows
    ]


def test_query_matches_reference_and_dictionary_improves_short_text_compression(
    spark, tmp_path
):
    documents = [
        (doc_id, serialize_tokens(text)) for doc_id, text in sorted(sample_documents())
    ]
    offsets = accumulate((len(ids) // 4 for _, ids in documents), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids) // 4, zlib.crc32(ids))
        for doc_id, ids in documents
    ]
    assert_rows_equal(
        queries.stored_tokens(spark, sample_dir("sf0.001"), str(tmp_path / "store")),
        expected,
    )

    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "store" / "dictionary.zstd").read_bytes()
    )
    holdout = [
        serialize_tokens(text[2000:2300], "<u2")
        for _, text in sample_documents()
        if len(text) > 2300
    ]
    compressors = (
        zstandard.ZstdCompressor(dict_data=dictionary),
        zstandard.ZstdCompressor(),
    )
    size_with_dict, size_without_dict = (
        sum(len(codec.compress(ids)) for ids in holdout) for codec in compressors
    )
    assert dictionary.dict_id() != 0 and size_with_dict < 0.95 * size_without_dict
