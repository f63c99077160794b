import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, spark_partition_id, xxhash64

from dugout.llm import exact_dedup, queries, queries_sql
from dugout.llm.corpus import null_to_empty, wrap_rows
from dugout.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_filter_result,
    make_corpus,
    nulls_last,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    plan_of,
    sample_dir,
    to_tuples,
)

# Skewed input: a third of the rows are duplicates of one text, and the rest have that text as a prefix.
SHARED_PREFIX_ROWS = [
    (i, "the same opening in every text" + ("" if i % 3 == 0 else f" {i // 2}"))
    for i in range(100, 1300)
]
ROWS = [
    *EDGE_CASE_ROWS,
    (50, LONG_TEXT),
    (51, LONG_TEXT + "."),
    (52, "word\0"),
    *SHARED_PREFIX_ROWS,
]


def brute_force(rows, keep: str) -> list[tuple]:
    groups = defaultdict(list)
    sign = 1 if keep == "smallest" else -1
    for doc_id, text in sorted(
        rows, key=lambda row: nulls_last(row[0] and sign * row[0])
    ):
        groups[text or ""].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_duplicate_groups_match_brute_force(spark, keep):
    assert_rows_equal(
        find_exact_duplicates(make_corpus(spark, ROWS), keep), brute_force(ROWS, keep)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    def colliding_key(content):
        return lpad(F.hex(xxhash64("row.doc_id")), 64, "0")

    monkeypatch.setattr(exact_dedup, "_sort_key", colliding_key)
    expected = brute_force(ROWS, "smallest")
    assert_rows_equal(find_exact_duplicates(make_corpus(spark, ROWS)), expected)
    assert_rows_equal(
        drop_exact_duplicates(make_corpus(spark, ROWS)).select("doc_id"),
        [row[:1] for row in expected if row[3]],
    )


def test_skewed_group_is_spread_across_range_partitions(spark):
    partitioned = exact_dedup._range_partition(
        wrap_rows(make_corpus(spark, SHARED_PREFIX_ROWS)),
        null_to_empty("row.text").cast("binary"),
    )
    partition_sizes = [
        size for _, size in to_tuples(partitioned.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.5 * len(SHARED_PREFIX_ROWS) / 8


def test_dedup_keeps_one_full_row_per_group(spark):
    first_row_by_text = {
        row[1] or "": row
        for row in sorted(ROWS, key=lambda row: nulls_last(row[0]), reverse=True)
    }
    docs = make_corpus(spark, ROWS)
    assert_filter_result(drop_exact_duplicates(docs), docs, first_row_by_text.values())


def test_dedup_avoids_staging_and_filters_before_shuffle(spark, tmp_path):
    make_corpus(spark, ROWS).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    deduplicated = drop_exact_duplicates(docs, keep="largest")
    assert set(deduplicated.inputFiles()) == set(docs.inputFiles())
    shuffle_subplans = re.split("Exchange shufflepartitionid", plan_of(deduplicated))[
        1:
    ]
    assert [
        bool(re.search("Filter .*divides", subplan.partition("FileScan")[0]))
        for subplan in shuffle_subplans
    ] == [True] * 2
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [row[:1] for row in brute_force(ROWS, "largest") if row[3]],
    )


def test_dedup_compares_normalised_text_and_preserves_original(spark):
    docs = make_corpus(spark, [(1, " Two\tWords\n"), (2, "two words"), (3, "twowords")])
    assert_filter_result(
        drop_exact_duplicates(docs, normalise=fold_case_and_space),
        docs,
        [(1, " Two\tWords\n"), (3, "twowords")],
    )


def test_empty_corpus(spark):
    assert (
        find_exact_duplicates(make_corpus(spark, [])).isEmpty()
        and drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.exact_duplicates(spark, data_dir),
            data_dir,
            queries_sql.EXACT_DUPLICATES,
        )
        == 1000
    )
