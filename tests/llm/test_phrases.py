import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dugout.llm import bloom, parcels, phrases, queries, queries_sql
from dugout.llm.blocks import TextBlocks
from dugout.llm.phrases import mine_phrases, score_collocations, top_collocations
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    sample_dir,
    to_tuples,
)

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"
SCORED_COLUMNS = (
    "lang rank phrase count left_count right_count total_words score".split()
)


def random_phrase_text(seed: int) -> str:
    rng = random.Random(seed)
    words = [
        *"a a a b b c d É é İ 😀 ￿ x y".split(" "),
        "New York",
        "ad hoc rule",
        "as it were now",
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    return "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(120))
    )


LANGUAGES = ["en", "en", "en", None, "und", "", "a.b c"]
ROWS = [
    *[("en", text) for _, text in EDGE_CASE_ROWS],
    *[(LANGUAGES[seed % 7], random_phrase_text(seed)) for seed in range(150)],
    *[("fr", "la " * 12)] * 2,
]


def documents(spark, rows):
    df = with_conflicting_columns(make_df(spark, "lang string, text string", *rows))
    return df.withColumns(dict.fromkeys(["phrase", "count", "rank"], lit("other")))


def count_frequent_phrases(
    rows, min_count: int, max_words: int = 4
) -> dict[tuple[str, tuple], int]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:stop])
                    for stop in stops
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def counts_to_rows(counts: dict) -> list[tuple]:
    return [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    ]


def rank_phrases(counts: dict, top_k: int) -> list[tuple]:
    scored = []
    for (lang, words), count in counts.items():
        phrase = " ".join(words)
        superphrase_counts = [
            n
            for (other_lang, other_words), n in counts.items()
            if other_lang == lang and f" {phrase} " in f" {' '.join(other_words)} "
        ]
        if (
            len(words) > 1
            and sum(
                100 * other_count >= 80 * count for other_count in superphrase_counts
            )
            == 1
        ):
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    *weakest_split,
                    counts[lang, ()],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    ranks, rows = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        rows += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return rows


@pytest.mark.parametrize(("fraction", "passes"), [(0, {4}), (0.3, {2, 3, 4}), (1, {1})])
def test_sample_fraction_affects_passes_but_not_counts(spark, fraction, passes):
    result = mine_phrases(documents(spark, ROWS), min_count=5, sample_fraction=fraction)
    assert_rows_equal(result.counts, counts_to_rows(count_frequent_phrases(ROWS, 5)))
    assert result.passes in passes


def test_counts_are_exact_with_multi_hop_routing_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "_MOST_PARCELS", 3)
    monkeypatch.setattr(bloom, "_MOST_WORDS", 32)
    result = mine_phrases(
        documents(spark, ROWS),
        min_count=4,
        max_words=5,
        sample_fraction=0.05,
        block_bytes=4000,
    )
    assert_rows_equal(
        result.counts, counts_to_rows(count_frequent_phrases(ROWS, 4, max_words=5))
    )


def test_pass_counts_candidates_and_negative_border_without_recounting(spark):
    def get_counted_phrases(*rounds: list[str]) -> set[str]:
        candidate_dfs = [
            make_df(
                spark,
                "lang string, phrase string",
                *[("en", text) for text in candidates],
            )
            for candidates in rounds
        ]
        counts = phrases._count_pass(
            blocks,
            [phrases._broadcast_bloom_filter(df) for df in candidate_dfs],
            longest=4,
            least=1,
        )
        return {row.phrase for row in counts.collect()}

    blocks = TextBlocks.store(
        make_df(spark, "lang string, text string", ("en", "a b c d"))
    )
    first_round = ["a", "b", "c", "a b"]
    second_round = ["a", "b", "c", "a b", "b c"]
    assert get_counted_phrases(first_round) == {"", *first_round, "d", "b c"}
    assert get_counted_phrases(first_round, second_round) == {"a b c"}


def test_scores_subsumed_phrases_and_ranks_match_brute_force(spark):
    counts = count_frequent_phrases(ROWS, 6)
    scored = score_collocations(make_df(spark, COUNTS_SCHEMA, *counts_to_rows(counts)))
    for top_k in (15, 2000):
        assert_rows_equal(
            top_collocations(scored, top_k).select(*SCORED_COLUMNS),
            rank_phrases(counts, top_k),
        )


def test_scoring_is_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 2**62
    counts = {
        "": 2**63 - 1,
        "a": large_count + 5,
        "b": large_count + 9,
        "c": large_count + 7,
        "a b": large_count + 3,
        "b c": large_count,
        "a b c": large_count,
    }
    counts_df = make_df(
        spark,
        COUNTS_SCHEMA,
        *[
            ("en", phrase, len(phrase.split()), count)
            for phrase, count in counts.items()
        ],
    )
    actual = score_collocations(counts_df).select(
        "phrase", "left_count", "right_count", "score"
    )
    assert to_tuples(actual) == [("a b c", large_count + 5, large_count, 999_999)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert top_collocations(
        score_collocations(mine_phrases(documents(spark, rows), 1).counts), 5
    ).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.collocations(spark, data_dir), data_dir, queries_sql.COLLOCATIONS
        )
        > 100
    )
