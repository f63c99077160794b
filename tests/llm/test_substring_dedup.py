import random

import numpy as np
import pytest

from dugout.llm import parcels, queries, queries_sql, substring_dedup
from dugout.llm.substring_dedup import estimate_counts, remove_repeated_passages
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    nulls_last,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, sample_dir

PASSAGE = random_text(30, 20)
ROWS = [
    *EDGE_CASE_ROWS,
    (60, f"{random_text(31, 5)} {PASSAGE}"),
    (59, PASSAGE.replace(" ", "\n\t") + " tail"),
    (61, " ".join(PASSAGE.split()[:19])),
    (62, PASSAGE.upper()),
    (63, "echo " * 50),
    (64, LONG_TEXT[-900:]),
    *[
        (
            100 + i,
            f"{random_text(100 + i, 7)} {random_text(32, 55)} {random_text(300 + i, 7)}",
        )
        for i in range(100)
    ],
]


def brute_force(rows, window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if window in seen else ()
            )
            seen.add(window)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 2000, "windows_per_shard": 3000}]
)
def test_matches_brute_force_regardless_of_partitioning(spark, monkeypatch, sizes):
    monkeypatch.setattr(parcels, "_MOST_PARCELS", 8)
    assert_rows_equal(
        remove_repeated_passages(make_corpus(spark, ROWS), **sizes),
        brute_force(ROWS, 20),
    )


@pytest.mark.parametrize("most_parcels", [4, 8])
def test_multi_stage_shuffle_keeps_first_occurrence_of_passage_shared_by_all_blocks(
    spark, monkeypatch, most_parcels
):
    monkeypatch.setattr(parcels, "_MOST_PARCELS", most_parcels)
    rows = [
        (2 - i % 5, f"{random_text(400 + i, 3)} {PASSAGE} {random_text(i % 7, 21)}")
        for i in range(50)
    ]
    actual_df = remove_repeated_passages(
        make_corpus(spark, rows), block_bytes=1, windows_per_shard=100
    )
    assert_rows_equal(actual_df, brute_force(rows, 20))


def test_false_positives_from_saturated_sketch_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_COUNTERS_PER_WINDOW", 1)
    monkeypatch.setattr(substring_dedup, "_SKETCH_ROWS", 1)
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices(["a", "b", "ab", "é"], k=rng.randrange(30))))
        for i in rng.sample(range(99), 99)
    ]
    assert_rows_equal(
        remove_repeated_passages(make_corpus(spark, rows), 6, 300, 100),
        brute_force(rows, 6),
    )


def test_sketch_never_underestimates_and_filters_most_unique_windows():
    keys = np.concatenate([np.arange(50_000), np.arange(1000)]).astype(np.uint64)
    estimates = estimate_counts(keys, np.ones(len(keys)), width=4 * len(keys))
    assert estimates[:1000].min() >= 2 and estimates.min() >= 1
    assert 0 < np.mean(estimates[1000:50_000] > 1) < 0.02


def test_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    assert assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        data_dir,
        queries_sql.REPEATED_PASSAGES,
    )
