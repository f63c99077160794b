import re
from collections import Counter
from itertools import pairwise

import pytest

from dugout.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_filter_result,
    make_corpus,
    random_text,
    sample_documents,
    split_words,
)
from tests.support import assert_rows_equal, plan_of, sample_dir, sample_rows, to_tuples

CLEAN_TEXT = random_text(20, 60)

# Synthetic texts keyed by the single quality rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(21, 19),
    "repeated_passages": f"{random_text(22, 10)} {random_text(23, 40)} {random_text(22, 10)}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "read more\n" * 4 + CLEAN_TEXT,
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(str(number) for number in range(100, 160)),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "very_long": random_text(24, 100_001),
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(map(str.isupper, words)),
        sum(word == next_word for word, next_word in pairwise(words)),
    )


@pytest.fixture(scope="module")
def spoiled_ledger(spark, tmp_path_factory):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (-1, CLEAN_TEXT),
        (-2, "SHORT AND LOUD"),
    ]
    return quality.build_metrics_table(
        make_corpus(spark, rows), str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_metrics_match_brute_force(spark):
    edge_case_texts = [
        "a " * 8,
        "a " * 9,
        "a b c d e f g",
        "h a b c d e f g h",
        "x\n\nx\r\nx\n \n \nx",
        "end",
        "end <&>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*edge_case_texts, *LOW_QUALITY_TEXTS.values()], 100),
    ]
    metrics = quality.build_metrics_table(make_corpus(spark, rows).coalesce(1))
    assert_rows_equal(
        metrics.drop("failure_bits"),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_failure_bit(spoiled_ledger):
    expected = [(position, 1 << position) for position in range(len(quality.RULES))]
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    assert_rows_equal(
        spoiled_ledger.select("doc_id", "failure_bits"),
        [*expected, (-1, 0), (-2, 0b1000001)],
    )


def test_policies_filter_on_stored_failure_bits(spoiled_ledger):
    def get_passing_ids(version: int) -> set[int]:
        return {
            row.doc_id
            for row in spoiled_ledger.filter(
                quality.passes(quality.POLICIES[version])
            ).collect()
        }

    assert get_passing_ids(1) == {-1, 2, 3, 4, 5, 6, 7, 8}
    assert get_passing_ids(2) == {-1, 8}


def test_ablation_reports_marginal_effect_of_each_rule(spoiled_ledger):
    effects = {
        rule: effect
        for rule, *effect in to_tuples(quality.compute_rule_ablation(spoiled_ledger))
    }
    assert effects["too_short"] == [True, 2, 1, 19]
    assert effects["shouting"] == [True, 2, 1, 60]
    assert effects["very_long"] == [False, 1, 1, 100_001]


def test_filter_keeps_full_rows_and_computes_metrics_once_without_shuffle(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    filtered = quality.drop_low_quality(docs)
    assert plan_of(filtered).count("_measure(") == 1 and "Exchange" not in plan_of(
        filtered
    )
    assert_filter_result(
        filtered,
        docs,
        [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 20],
    )


def test_empty_corpus(spark):
    metrics = quality.build_metrics_table(make_corpus(spark, []))
    assert metrics.isEmpty()
    assert {row[2:] for row in to_tuples(quality.compute_rule_ablation(metrics))} == {
        (0, 0, 0)
    }


def test_query_matches_brute_force_and_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_dir("sf0.01")).collect()
    }
    for doc_id, text in sample_documents("sf0.01"):
        n_words, n_chars, n_symbols, _, n_dup_lines, n_repeated, *_ = reference_metrics(
            text
        )
        assert results_by_id[doc_id][1:7] == (
            n_words,
            n_chars,
            n_symbols,
            n_dup_lines,
            n_repeated,
            n_words < 20 or n_repeated > 0.3 * n_words,
        )
    labelled = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in sample_rows("sf0.01", "labels")
    ]
    assert all(
        row.kept == bool(is_good and not row.base_failed) for row, is_good in labelled
    )
