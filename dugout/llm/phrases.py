"""Mine frequent phrases with exact counts using sampled candidates, and score them as collocations.

This follows Toivonen, "Sampling Large Databases for Association Rules" (1996):

1. Count a sample of the documents against a lowered threshold to generate *candidate* phrases.
2. Scan all documents to count the candidates and their *negative border*: non-candidates whose prefix (without the
   last word) and suffix (without the first) are both candidates. Every single word is in one set or the other.
3. A border phrase that turns out to be frequent is a *failure*, since longer phrases containing it were not counted.
   All frequent phrases found so far become the candidates, and another pass counts the new part of their border,
   until there are no failures. These passes read only the text segments in which the first of them finds an
   uncounted phrase.

The sample therefore affects the cost but never the result. The border is too large to materialize, so membership is
tested during the scan with a Bloom filter of the candidates. False positives only cause extra phrases to be counted.

A-Z are lowercased. A phrase is a sequence of words that does not cross any of ``.,;:!?`` or a line break, and words
are split on spaces and tabs. Each language is counted separately, with a null ``lang`` treated as ``und``. Texts are
never truncated, null or empty texts have no words, and duplicate rows are each counted. Only ``text`` and ``lang``
are read. An empty table returns an empty result.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, expr, lit

from dugout.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    to_binary_array,
    flatten_strings,
    hash_strings,
    splitmix64,
    number,
)
from dugout.llm.blocks import BLOCK_BYTES, TextBlocks
from dugout.llm.bloom import BloomFilter, build_bloom_words
from dugout.llm.corpus import null_to_empty
from dugout.llm.tallies import Tally, count_strings
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.joins import join_lookup
from dugout.operators.ranking import top_n_per_key
from dugout.workspace import stage

UNKNOWN_LANGUAGE = "und"

# A phrase becomes a candidate when its sample count reaches this fraction of min_count scaled to the sample size.
_SAMPLE_THRESHOLD_FACTOR = 0.8

_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Byte translation table that lowercases ASCII letters and maps every phrase delimiter to a period.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_PHRASE_DELIMITERS, b"." * len(_PHRASE_DELIMITERS)).lower(),
    np.uint8,
)

_PHRASE_KEYS = ["lang", "phrase"]


class FrequentPhrases(NamedTuple):
    """The mined phrase counts and the number of ``passes`` run after sampling.

    ``counts`` has ``lang``, ``phrase``, ``n_words`` and ``count`` for every frequent phrase and word. Each language
    with at least one of these also has an empty-phrase row holding its total word count.
    """

    counts: DataFrame
    passes: int


class _PhraseBuffer:
    """The words of a record batch as one flat array, in which a phrase is identified by start index and length."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = flatten_strings(rows["text"])
        segments = pc.split_pattern(
            to_binary_array(_NORMALIZATION_TABLE[data], offsets).view(
                pa.large_string()
            ),
            ".",
        )
        words = TokenizedTexts(segments.flatten())
        word_ids, vocabulary = number(words.values)
        row_lang_ids, self._langs = number(rows["lang"].cast(pa.large_string()))
        self._pieces = segments.flatten()
        self._words = words.values
        self._piece = words.row
        self._lang = row_lang_ids[pc.list_parent_indices(segments).to_numpy()][
            words.row
        ]
        self._word_hashes = hash_strings(vocabulary)[word_ids]

    def _spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Build ``<phrase>.<lang>`` keys. The period is a safe separator because words never contain one."""
        space, period = (pa.scalar(char, pa.large_string()) for char in " .")
        phrases = pc.binary_join_element_wise(
            *[self._words.take(starts + position) for position in range(length)], space
        )
        return pc.binary_join_element_wise(
            phrases, self._langs.take(self._lang[starts]), period
        )

    def _word_totals(self) -> Tally:
        keys = pa.array(
            [f".{lang}" for lang in self._langs.to_pylist()], pa.large_string()
        )
        return Tally(
            keys,
            np.bincount(self._lang, minlength=len(keys)),
            hash_strings(self._langs),
        )

    def _uncounted(
        self, candidate_filters: Sequence[BloomFilter], longest: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each length, the start indices and hashes of the latest candidates and their negative border.

        Phrases counted in the passes for earlier filters are excluded. With no filters, all phrases are yielded.
        """
        starts = np.arange(len(self._lang))
        hashes = hash_strings(self._langs)[self._lang]
        covered = np.ones((max(len(candidate_filters), 1), len(starts)), bool)
        for length in range(1, longest + 1):
            hashes = splitmix64(hashes ^ self._word_hashes[starts + (length - 1)])
            is_new = ~covered[:-1].any(axis=0)
            yield starts[is_new], hashes[is_new]
            for mask, bloom_filter in zip(covered, candidate_filters, strict=False):
                mask &= bloom_filter.may_hold(hashes)
            # A pass covers a phrase one word longer if its prefix and suffix are both candidates in that pass.
            covered = covered[:, :-1] & covered[:, 1:]
            is_contiguous = (np.diff(starts) == 1) & (np.diff(self._piece[starts]) == 0)
            extendable = np.flatnonzero(is_contiguous & covered[-1])
            starts = starts[extendable]
            hashes = hashes[extendable]
            covered = covered.take(extendable, axis=1)

    def tally(self, candidate_filters: Sequence[BloomFilter], longest: int) -> Tally:
        """Count the phrases not yet counted, plus each language's total words unless an earlier full pass did."""
        uncounted = enumerate(self._uncounted(candidate_filters, longest), 1)
        phrase_counts = [
            Tally.of(self._spell(starts, length), hashes)
            for length, (starts, hashes) in uncounted
        ]
        return Tally.chain(
            phrase_counts + [self._word_totals()] * (len(candidate_filters) <= 1)
        )

    def excerpt(
        self, candidate_filters: Sequence[BloomFilter], longest: int
    ) -> pa.RecordBatch:
        """Return the text segments that contain an uncounted phrase.

        The shortest missed subphrase of any missed frequent phrase is one of these uncounted phrases, so the
        segments contain every occurrence of the frequent phrase.
        """
        starts = np.concatenate(
            [starts for starts, _ in self._uncounted(candidate_filters, longest)]
        )
        segment_ids, first_indices = np.unique(self._piece[starts], return_index=True)
        langs = self._langs.take(self._lang[starts[first_indices]])
        return pa.record_batch({"lang": langs, "text": self._pieces.take(segment_ids)})


def _hash_phrases(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    """Compute the same phrase hashes as ``_PhraseBuffer``."""
    words = TokenizedTexts(phrases)
    hashes = hash_strings(langs)
    word_hashes = hash_strings(words.values)
    offsets = sizes_to_offsets(words.counts)[:-1]
    for position in range(words.counts.max(initial=0)):
        has_word = words.counts > position
        hashes[has_word] = splitmix64(
            hashes[has_word] ^ word_hashes[offsets[has_word] + position]
        )
    return pa.array(hashes.view(np.int64))


def _broadcast_bloom_filter(phrases: DataFrame) -> Broadcast:
    hashes = phrases.select(
        arrow_udf(_hash_phrases, "bigint")(*_PHRASE_KEYS).alias("hash")
    )
    return phrases.sparkSession.sparkContext.broadcast(
        build_bloom_words(hashes, phrases.count())
    )


def _load_bloom_filters(filter_broadcasts: Sequence[Broadcast]) -> list[BloomFilter]:
    return [BloomFilter(broadcast.value) for broadcast in filter_broadcasts]


def _count_pass(
    blocks: TextBlocks,
    filter_broadcasts: Sequence[Broadcast],
    longest: int,
    least: int,
    fraction: float = 1.0,
) -> DataFrame:
    """Run one counting pass over a ``fraction`` of the documents and return the phrases with count >= ``least``."""

    def count_block(block: int, rows: pa.RecordBatch) -> Tally:
        sampled_rows = rows.filter(
            np.random.default_rng(block).random(len(rows)) < fraction
        )
        return _PhraseBuffer(sampled_rows).tally(
            _load_bloom_filters(filter_broadcasts), longest
        )

    counts = count_strings(blocks, count_block, least).selectExpr(
        "substring(key, instr(key, '.') + 1) AS lang",
        "substring_index(key, '.', 1) AS phrase",
        "count",
    )
    return stage(
        counts.selectExpr(
            *_PHRASE_KEYS,
            "if(phrase = '', 0, size(split(phrase, ' '))) AS n_words",
            "count",
        )
    )


def mine_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sample_fraction: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> FrequentPhrases:
    """Find every phrase of up to ``max_words`` words that occurs at least ``min_count`` times, including overlaps.

    ``sample_fraction`` and ``block_bytes`` affect performance but not the counts. Each pass completes at least one
    more phrase length, so there are at most ``max_words`` passes.
    """
    if min(min_count, max_words) < 1 or not 0 <= sample_fraction <= 1:
        raise ValueError(
            "min_count and max_words must be positive, and sample_fraction between 0 and 1"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    blocks = TextBlocks.store(
        docs.select(lang.alias("lang"), null_to_empty("text").alias("text")),
        block_bytes,
    )

    # Maximum-length phrases need not be candidates: they are counted via their prefix and suffix, and never extended.
    is_extendable = col("n_words").between(1, max_words - 1)
    sample_threshold = max(
        int(min_count * sample_fraction * _SAMPLE_THRESHOLD_FACTOR), 1
    )
    candidates = _count_pass(
        blocks, [], max_words - 1, sample_threshold, sample_fraction
    ).filter(is_extendable)
    filter_broadcasts, counts_by_pass = [], []
    for pass_number in count(1):
        filter_broadcasts.append(_broadcast_bloom_filter(candidates))
        if pass_number == 2:
            blocks = blocks.excerpt(
                lambda rows: _PhraseBuffer(rows).excerpt(
                    _load_bloom_filters(filter_broadcasts), max_words
                )
            )
        counts_by_pass.append(
            _count_pass(blocks, filter_broadcasts, max_words, min_count)
        )
        failures = (
            counts_by_pass[-1]
            .filter(is_extendable)
            .join(candidates, _PHRASE_KEYS, "left_anti")
        )
        if failures.isEmpty():
            for broadcast in filter_broadcasts:
                broadcast.unpersist()
            return FrequentPhrases(union_all(counts_by_pass), pass_number)
        candidates = union_all(counts_by_pass).filter(is_extendable)


def score_collocations(counts: DataFrame, subsumed_percent: int = 80) -> DataFrame:
    """Score each frequent multi-word phrase by its minimum Dice coefficient over all two-way splits.

    Adds ``left_count`` and ``right_count`` for the two sides of the weakest split, the language's ``total_words``,
    and ``score`` as an integer in millionths. Ties go to the leftmost split. A phrase is dropped if a longer
    frequent phrase containing it has at least ``subsumed_percent`` percent of its count.
    """
    phrases = counts.filter("n_words > 1")
    splits = phrases.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    for count_col, word_count_expr in {
        "left_count": "cut",
        "right_count": "cut - n_words",
    }.items():
        join_keys = {
            "lang": "lang",
            "phrase": expr(f"substring_index(phrase, ' ', {word_count_expr})"),
        }
        splits = join_lookup(
            splits,
            counts.selectExpr(*_PHRASE_KEYS, f"count AS {count_col}"),
            join_keys,
            how="inner",
        )
    dice_expr = "CAST(count AS decimal(20)) * 2000000 DIV (CAST(left_count AS decimal(20)) + right_count)"
    weakest_splits = aggregate_by(
        splits,
        [*_PHRASE_KEYS, "n_words", "count"],
        cut=f"min(struct({dice_expr} AS score, cut, left_count, right_count))",
    )

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is sufficient.
    subphrases_expr = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    subphrases = counts.filter("n_words > 2").selectExpr(
        "lang", f"explode({subphrases_expr}) AS phrase", "count"
    )
    with_extension_counts = weakest_splits.join(
        aggregate_by(subphrases, _PHRASE_KEYS, longer="max(count)"),
        _PHRASE_KEYS,
        "left",
    )
    not_subsumed = f"CAST(longer AS decimal(20)) * 100 < CAST(count AS decimal(20)) * {subsumed_percent:d}"
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS total_words")
    return (
        with_extension_counts.filter(f"longer IS NULL OR {not_subsumed}")
        .join(totals, "lang")
        .select(
            *_PHRASE_KEYS,
            "n_words",
            "count",
            "cut.left_count",
            "cut.right_count",
            "total_words",
            "cut.score",
        )
    )


def top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return the top rows per language with a 1-based ``rank``: by descending score and count, then phrase bytes."""
    return top_n_per_key(
        scored, ["lang"], [desc("score"), desc("count"), "phrase"], per_language, "rank"
    )
