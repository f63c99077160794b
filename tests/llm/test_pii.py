"""All addresses, numbers and accounts in these tests are synthetic."""

import random
import re
from hashlib import sha256

from dugout.llm import queries
from dugout.llm.pii import find_pii, mask_pii
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_filter_result,
    make_corpus,
    sample_documents,
)
from tests.support import assert_rows_equal, plan_of, sample_dir, to_tuples


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(to_tuples(find_pii(make_corpus(spark, enumerate(texts)), **options)))
    return [
        [(s["kind"], texts[i][s["start"] : s["end"]], s["score"]) for s in spans]
        for i, spans in rows
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = "a@b.c _ @ . - + ( ) 😀 é x 7 00 256 1.2.3.4 0.0.0.0255 4111111111111111 4111-1111 +1 5550100123".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(1, 40)))
        for _ in range(1500)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (0, "a@b.c_d@e.f 1.2.3.99999999999999999999 +378282246310005"),
        *enumerate(texts),
    ]
    spans = (
        find_pii(make_corpus(spark, rows))
        .selectExpr("doc_id", "inline(spans)")
        .drop("score")
    )
    actual = spans.filter(spans.kind.isin(*REFERENCE_RULES))
    expected = [
        (doc_id, *span) for doc_id, text in rows for span in reference_spans(text)
    ]
    assert {kind for _, kind, _, _ in expected} == set(REFERENCE_RULES)
    assert_rows_equal(actual, expected)


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "x 4111 1111 1111 1111 y": [("card", "4111 1111 1111 1111", 0.7)],
        "Visa 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is the order": [("card", "4111111111111111", 0.5)],
        "card 4111111111111112": [],
        "4111111111111112 4111111111111111": [("listed_card", "4111111111111111", 0.6)],
        "invoice 4111111111111111 20240101": [],
        "+1 (202) 555-0143 10.20.30.41": [
            ("listed_phone", "+1 (202) 555-0143", 0.6),
            ("ip", "10.20.30.41", 0.7),
        ],
        "to GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: NO9386011117947.": [("iban", "NO9386011117947", 1.0)],
        "IBAN: NO9386011117948.": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "SSN 666-45-6789": [],
        "lessn 123-45-6789": [],
        "ssn" + " far" * 20 + " 123-45-6789": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143", 0.6)],
        "TÉLÉPHONE +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "License, Version 2.0. In 1999 it cost 12.50": [],
    }
    assert detect_spans(spark, list(cases)) == list(cases.values())


def test_higher_min_score_rejects_matches_with_negative_context(spark):
    assert detect_spans(spark, ["version 1.2.3.4", "1.2.3.4"], min_score=0.6) == [
        [],
        [("ip", "1.2.3.4", 0.7)],
    ]


def test_long_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1",
        "x@y" + ".z" * 100_000,
        "é a@b.example " * 20_000,
    ]
    assert [len(spans) for spans in detect_spans(spark, texts)] == [0, 0, 1, 20_000]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.example﻿ and 10.0.0.1": "😀 [EMAIL]﻿ and [IP]",
        "me@10.0.0.1.example, +1 202 555 0143 é": "[EMAIL], [PHONE] é",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    }
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, *enumerate(cases)])
    assert_filter_result(
        mask_pii(docs), docs, [*EDGE_CASE_ROWS, *enumerate(cases.values())]
    )


def test_empty_corpus(spark):
    assert find_pii(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_and_runs_in_jvm_without_shuffle(spark):
    documents = dict(sample_documents("sf0.01"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        # Document 254 and its duplicates contain two adjacent valid card numbers, which the base pattern matches as one.
        extra_spans = (
            ",listed_card:473:489,listed_card:490:506"
            if text[460:520] == documents[254][460:520]
            else ""
        )
        assert not extra_spans or is_card(text[473:489]) and is_card(text[490:506])
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans + extra_spans,
        )

    result = queries.pii_spans(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", plan_of(result))
    assert_rows_equal(result, [build_expected_row(*row) for row in documents.items()])
