import random

import pytest
from xxhash import xxh64_intdigest

from dugout.llm import bloom, queries
from dugout.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_filter_result,
    make_corpus,
    nulls_last,
    sample_documents,
    split_words,
)
from tests.support import assert_rows_equal, make_df, sample_dir, to_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    (40, LONG_TEXT + " more"),
    (41, "two\twords"),
    (42, "É"),
    (43, "é"),
]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def brute_force(rows, shingle_size: int = 3, max_distance: int = 3) -> list[tuple]:
    """Return each row with its fingerprint and the canonical (lowest-ID) row of its connected component."""
    hashed_rows = [
        (row, simhash(row[1], shingle_size))
        for row in sorted(rows, key=lambda row: nulls_last(row[0]))
    ]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    canonical_rows = {
        components[fingerprint]: row for row, fingerprint in reversed(hashed_rows)
    }
    return [
        (row, fingerprint, canonical_rows[components[fingerprint]])
        for row, fingerprint in hashed_rows
    ]


def test_edge_cases_match_brute_force_with_custom_settings(spark):
    expected = [
        (row[0], to_signed_int64(value), canonical[0])
        for row, value, canonical in brute_force(ROWS, 2, 5)
    ]
    assert_rows_equal(
        find_near_duplicates(make_corpus(spark, ROWS), shingle_words=2, max_distance=5),
        expected,
    )


@pytest.mark.parametrize("largest_bucket", [24, 1024])
def test_skewed_buckets_preserve_connected_components(spark, largest_bucket):
    rng, centre = random.Random(2), 0xF0E1D2C3B4A59687
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(400)
    }
    fingerprints |= {(1 << 3 * step) - 1 for step in range(22)}
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        *[(to_signed_int64(value),) for value in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in to_tuples(link_fingerprints(fingerprints_df, 3, largest_bucket))
    ]
    expected = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert (
        connected_components(fingerprints, edges) == expected
        and len(set(expected.values())) > 20
    )


@pytest.mark.parametrize("filter_words", [1, 2**23])
def test_deduplication_keeps_one_complete_row_per_component(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "_MOST_WORDS", filter_words)
    docs_df = make_corpus(spark, ROWS)
    canonical_rows = {canonical for _, _, canonical in brute_force(ROWS)}
    assert (2**62, LONG_TEXT) not in canonical_rows
    assert_filter_result(drop_near_duplicates(docs_df), docs_df, canonical_rows)


def test_empty_corpus(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    expected = [
        (row[0], f"{value:016x}", canonical[0])
        for row, value, canonical in brute_force(sample_documents())
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir("sf0.001")), expected)
