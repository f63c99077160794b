import random
import zlib
from collections import Counter
from math import isclose, log10

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from dugout.llm import parcels, queries
from dugout.llm.language_model import score_texts, score_with_model, write_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    sample_documents,
    split_words,
)
from tests.support import assert_rows_equal, sample_dir, to_tuples

END = None


class ReferenceNgramModel:
    """Reference n-gram model that recurses over a dictionary of counts instead of using an automaton."""

    def __init__(self, texts, order: int):
        self.order, self.counts = order, Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[token,] for token in self.vocabulary)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (END, *split_words(ascii_lower(text)), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                self.tokens + 0.1 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        return (
            (self.counts[ngram] + 10 * context_count**0.8 * backoff_prob)
            / (context_count + 10 * context_count**0.8)
            if context_count
            else backoff_prob
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        n_in_vocab = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_score = sum(log10(self.probability(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            n_in_vocab,
            self.tokens,
            unigram_score,
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )


def brute_force(rows, is_training, order: int) -> list[tuple]:
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training(doc_id)], order
    )
    return [
        (doc_id, not is_training(doc_id), *model.scores(text)) for doc_id, text in rows
    ]


def markov_chain_text(rng: random.Random, length: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    word = rng.randrange(40)
    return " ".join(
        f"W{(word := (3 * word + rng.randrange(3)) % 40)}" for _ in range(length)
    )


@pytest.mark.parametrize(
    ("order", "sizes"),
    [(1, {}), (2, {}), (4, {"block_bytes": 900, "ngrams_per_shard": 20_000})],
)
def test_traversal_matches_recursive_reference(spark, monkeypatch, order, sizes):
    monkeypatch.setattr(parcels, "_MOST_PARCELS", 8)
    rng = random.Random(4)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (100 + i, markov_chain_text(rng, rng.choice([1, 2, 3, 30, 600])))
            for i in range(40)
        ],
    ]
    actual = score_texts(
        make_corpus(spark, rows), col("doc_id") % 3 != 0, order, **sizes
    )
    assert_rows_equal(
        actual, brute_force(rows, lambda doc_id: bool(doc_id and doc_id % 3), order)
    )


@pytest.mark.parametrize(
    "history", [(), (END,), ("a",), (END, "a"), ("a", "b"), ("c", "c"), ("new", "b")]
)
def test_reference_probabilities_sum_to_one(history):
    model = ReferenceNgramModel(["a b c a b", "b a", "", "a"], 3)
    assert isclose(
        sum(
            model.probability((*history, token))
            for token in [*model.vocabulary, "unknown"]
        ),
        1,
    )


def test_word_order_affects_held_out_scores(spark):
    rng = random.Random(5)
    fluent_text = markov_chain_text(rng, 200)
    rows = [
        (0, fluent_text),
        (1, " ".join(rng.sample(fluent_text.split(), 200))),
        (2, markov_chain_text(rng, 20_000)),
    ]
    original, shuffled, _ = (
        score_texts(make_corpus(spark, rows), col("doc_id") == 2)
        .orderBy("doc_id")
        .collect()
    )
    assert isclose(original.base_score, shuffled.base_score)
    assert (
        original.score > original.base_score + 50
        and shuffled.score < shuffled.base_score
    )


def test_empty_training_set_and_empty_corpus(spark):
    assert to_tuples(score_texts(make_corpus(spark, [(1, "a b")]), lit(False))) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(make_corpus(spark, []), lit(True)).isEmpty()


@pytest.mark.parametrize(
    ("order", "sizes"), [(2, {}), (3, {"block_bytes": 900, "ngrams_per_shard": 10_000})]
)
def test_saved_model_scores_another_corpus(spark, tmp_path, monkeypatch, order, sizes):
    monkeypatch.setattr(parcels, "_MOST_PARCELS", 8)
    rng = random.Random(6)
    path = str(tmp_path / "model")
    train_rows, eval_rows = (
        [*EDGE_CASE_ROWS[start:], *[(i, markov_chain_text(rng, 80)) for i in range(30)]]
        for start in (4, 0)
    )
    write_model(make_corpus(spark, train_rows), path, order, **sizes)
    model = ReferenceNgramModel([text for _, text in train_rows], order)
    expected = [(doc_id, *model.scores(text)) for doc_id, text in eval_rows]
    assert_rows_equal(
        score_with_model(make_corpus(spark, eval_rows), path, **sizes), expected
    )


def test_empty_model_scores_zero_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "model")
    docs = make_corpus(spark, [(1, "a b")])
    write_model(make_corpus(spark, []), path)
    with pytest.raises(FileExistsError):
        write_model(docs, path)
    assert to_tuples(score_with_model(docs, path)) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_with_model(make_corpus(spark, []), path).isEmpty()


def test_partially_written_model_raises(spark, tmp_path):
    (tmp_path / "counts").mkdir()
    with pytest.raises(Py4JJavaError, match="model.json"):
        score_with_model(make_corpus(spark, [(1, "a b")]), str(tmp_path))


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(spark):
    expected = brute_force(
        sample_documents(), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0, 2
    )
    assert_rows_equal(queries.language_scores(spark, sample_dir("sf0.001")), expected)
    gains = sorted(
        score - unigram_score
        for _, held_out, *_, unigram_score, score in expected
        if held_out
    )
    assert gains[len(gains) // 2] > 0
