"""Small test corpora and helpers. All text here is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dugout.llm.tokenizer import resolve_tokenizer_path
from tests.support import make_df, sample_rows, to_tuples

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row tie key range run content leads kept keep_id fingerprint root spans n_words failure_bits block address
    held_out score ids start offset length file tree leaf payload size identity a.b
""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(random_text(seed, 500) for seed in range(1000, 1060))

EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "Two  WORDS\n"),
    (6, "﻿École 😀 漢字 é İ ΟΔΟΣ a b  c \x00 \x1c\x85 it's <|endoftext|> end "),
    (-7, random_text(1, 60)),
    (8, random_text(1, 60)),
    (9, random_text(2, 40)),
    (9, random_text(2, 40)),
    (10, random_text(3, 30)),
    (10, random_text(4, 30)),
    (None, random_text(1, 60)),
    (None, random_text(5, 25)),
    (None, None),
    (2**62, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(name if len(name) % 2 else None).cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


def make_corpus(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a corpus DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``, some of them null."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", *rows))


def sample_documents(scale: str = "sf0.001") -> list[Row]:
    return [(row["doc_id"], row["text"]) for row in sample_rows(scale, "documents")]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_filter_result(
    actual: DataFrame, docs: DataFrame, expected: Iterable[Row]
) -> None:
    """Assert that a filter returned exactly the expected ``make_corpus`` rows, with all columns unchanged."""
    assert actual.dtypes == docs.dtypes
    extra_values = tuple(
        name if len(name) % 2 else None for name in CONFLICTING_COLUMNS
    )
    assert Counter(to_tuples(actual)) == Counter(row + extra_values for row in expected)
