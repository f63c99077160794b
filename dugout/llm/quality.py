"""Rule-based quality filtering, backed by a metrics table with a failure bitmask.

Texts are scanned once. The metrics table stores every metric and one bit per failed rule, so applying a different
policy or running a rule ablation only takes bitwise operations on a table about 1% the size of the corpus.

Words are delimited by ASCII whitespace and lines by ``\\n``. Each row is evaluated independently and in full,
regardless of its length or whether its id is null or duplicated. A null or empty text has all-zero metrics and
fails only ``too_short``. An empty corpus produces an empty metrics table.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from dugout.llm.batches import TokenizedTexts, number, slice_by_size
from dugout.llm.corpus import select_id_and_text, null_to_empty, wrap_rows
from dugout.sources.storage import write_current
from dugout.workspace import stage

METRICS_TABLE = "quality_ledger"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # characters that match _SYMBOL_PATTERN
    "n_lines",  # non-blank lines
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in an n-gram of _REPEAT_NGRAM_SIZE words that occurs more than once in the text
    "n_letter_words",  # words containing a letter of any script
    "n_upper_words",  # words whose cased letters are all uppercase
    "n_echo_words",  # words identical to the previous word
)

# Failure condition per rule. Append only: a rule's position is its bit index, and stored tables outlive releases.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "very_long": "n_words > 100000",
}

# Rules enforced by each policy version. No version rejects a text just for being long.
POLICIES = {
    1: ("too_short", "repeated_passages"),
    2: (
        "too_short",
        "repeated_passages",
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[2]

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 8

# Small enough for one slice's hash tables to fit in the CPU cache.
_SLICE_BYTES = 2**19


def _flag_repeated_words(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. N-grams get collision-free ids by prefix doubling."""
    ngram_ids = number(words.row * len(words) + word_ids)[0]
    width = 1
    while width < _REPEAT_NGRAM_SIZE:
        step = min(width, _REPEAT_NGRAM_SIZE - width)
        ngram_ids = number(ngram_ids[:-step] * len(words) + ngram_ids[step:])[0]
        width = width + step
    return words.covered(
        np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1), _REPEAT_NGRAM_SIZE
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_line_rows = np.unique(
        number(lines.flatten().filter(has_word))[0] * len(texts) + line_rows
    ) % len(texts)
    return np.bincount(line_rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _compute_slice_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    word_ids, vocabulary = number(words.values)
    line_counts, distinct_line_counts = _count_lines(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[word_ids])

    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)
        ),
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": words.total(_flag_repeated_words(words, word_ids)),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_echo_words": words.total(
            (np.diff(word_ids, prepend=-1) == 0) & (np.diff(words.row, prepend=-1) == 0)
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
            yield _compute_slice_metrics(texts[row_slice])


def _with_quality_metrics(df: DataFrame, key: str, text: Column) -> DataFrame:
    metrics_udf = arrow_udf(
        _measure, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    failure_bits = [
        expr(f"if({condition}, {rule_mask([name])}L, 0L)")
        for name, condition in RULES.items()
    ]
    # Wrap in a generator so the optimiser does not duplicate the UDF call for each rule in a downstream filter.
    metrics_df = df.select(key, inline(array(metrics_udf(text))))
    return metrics_df.withColumn("failure_bits", reduce(Column.bitwiseOR, failure_bits))


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    bits = {name: 1 << position for position, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def build_metrics_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, ``METRIC_COLUMNS`` and ``failure_bits``, and return the stored table.

    ``path`` must not already exist. If it is omitted, the table is kept for the lifetime of the application.
    """
    metrics_df = _with_quality_metrics(select_id_and_text(docs), "doc_id", col("text"))
    if path is None:
        return stage(metrics_df)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def passes(policy: Iterable[str] = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for metrics rows that pass every rule in the policy."""
    return col("failure_bits").bitwiseAND(rule_mask(policy)) == 0


def compute_rule_ablation(
    metrics_df: DataFrame, policy: Iterable[str] = CURRENT_POLICY
) -> DataFrame:
    """Report the impact of each ``rule`` under a policy, and whether it is ``enforced`` by that policy.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no other rule in the
    policy, and ``words_decided`` is their total word count. These documents would be recovered by removing the
    rule, or dropped by adding it. An empty metrics table produces zero counts.
    """
    policy_mask = rule_mask(policy)
    counts_df = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_matching(column: str, mask: int, bit: int) -> Column:
        return expr(
            f"coalesce(sum({column}) FILTER (WHERE (failure_bits & {mask}) = {bit}), 0)"
        )

    def rule_stats(name: str) -> Column:
        bit = rule_mask([name])
        return struct(
            lit(name).alias("rule"),
            lit(bool(policy_mask & bit)).alias("enforced"),
            sum_matching("docs", bit, bit).alias("n_failed"),
            sum_matching("docs", policy_mask | bit, bit).alias("n_decided"),
            sum_matching("words", policy_mask | bit, bit).alias("words_decided"),
        )

    return counts_df.agg(array(*map(rule_stats, RULES)).alias("effects")).select(
        inline("effects")
    )


def drop_low_quality(
    docs: DataFrame,
    policy: Iterable[str] = CURRENT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rows are carried alongside their metrics to avoid a shuffle.

    If ``output_dir`` is set, the metrics of all rows are written there as the current ``quality_ledger`` table.
    """
    metrics_df = _with_quality_metrics(
        wrap_rows(docs), "row", null_to_empty("row.text")
    )
    if output_dir is None:
        return metrics_df.filter(passes(policy)).select("row.*")
    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    passing_row = when(passes(policy), col("row"))
    staged_df = stage(
        metrics_df.select(
            doc_id, *METRIC_COLUMNS, "failure_bits", passing_row.alias("row")
        )
    )
    write_current(staged_df.drop("row"), output_dir, METRICS_TABLE)
    return staged_df.filter("row IS NOT NULL").select("row.*")
