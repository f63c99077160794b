"""Score texts with a smoothed n-gram language model trained on a subset of the same corpus.

The model keeps every n-gram of every training text, so it grows with the corpus and is never collected or
broadcast. Each block of texts hash-partitions its distinct n-grams, with their training counts, across shards. The
shards sum the counts and return the global totals. Each block then builds exactly the part of the backoff
automaton that its texts can reach and uses it to score them. N-grams are identified by 64-bit hashes. For large
corpora, intermediate combiners pre-aggregate the counts so that the most frequent words do not skew their shards.

``score_texts`` trains and scores in a single job. Alternatively, ``write_model`` persists the counts of a trusted
corpus, and ``score_with_model`` scores any number of other corpora against them. A saved model directory contains::

    counts/      Parquet: each n-gram's key and count
    model.json   the n-gram order and the totals; written last
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from dugout.llm.automaton import ROOT, BackoffAutomaton, NgramTrie, Smoothing
from dugout.llm.batches import number
from dugout.llm.blocks import BLOCK_BYTES, TextBlocks
from dugout.llm.corpus import select_id_and_text
from dugout.llm.files import resolve_new_path
from dugout.llm.parcels import (
    PARCELS,
    Router,
    add_counts,
    decode_responses,
    build_responses,
)
from dugout.workspace import publish_text, read_text

DEFAULT_SMOOTHING = Smoothing()

_NGRAMS_PER_SHARD = 2**21

_COUNTS_SCHEMA = "key bigint, count bigint"
_TOTALS_SCHEMA = "tokens bigint, types bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def _sorted_keys(trie: NgramTrie) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of all non-root nodes and the indices that sort them. Unigrams have odd keys."""
    keys = (trie.key >> 1 << 1 | (trie.prefix == ROOT))[1:]
    sort_indices = np.argsort(keys)
    return keys[sort_indices], sort_indices


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys >> 32) * num_shards >> 32


def _emit_block_counts(
    router: Router, order: int, block: int, rows: pa.RecordBatch
) -> pa.Table:
    """Encode a block's n-gram training counts as messages to their shards.

    Shards own ascending key ranges, so responses align with the sorted keys and do not need to include them.
    """
    trie = NgramTrie(rows["text"], order)
    keys, sort_indices = _sorted_keys(trie)
    counts = trie.count(~rows["held_out"].to_numpy(zero_copy_only=False))
    return router.post(
        block, _assign_shards(keys, router.shards), keys, counts[sort_indices]
    )


def _count_tokens(shard: int, reports: np.ndarray) -> pa.Table:
    """Return one row with a shard's total (``tokens``) and distinct (``types``) training token counts."""
    _, _, keys, counts = reports
    is_seen_token = (keys & 1 == 1) & (counts > 0)
    return pa.table(
        {
            "tokens": [int(counts[is_seen_token].sum())],
            "types": [len(pc.unique(keys[is_seen_token]))],
        }
    )


def _sums_by_sender(
    reports: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map ``sums``, one per distinct key in ascending order, back to the senders of a combiner's input records."""
    _, senders, keys, _ = reports
    return senders, sums[np.unique(keys, return_inverse=True)[1]]


def _build_model_rows(shard: int, reports: np.ndarray) -> pa.Table:
    """Build a shard's rows of the saved model, sorted by key so that each batch read back spans few shards."""
    _, keys, sums = add_counts(reports)
    return pa.table({"key": keys.view(np.int64), "count": sums.astype(np.int64)})


def _emit_stored_counts(
    router: Router, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route saved counts like block counts, but with negative sender ids so that no response is sent."""
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy().view(np.uint64)
        counts = batch["count"].to_numpy()
        yield from router.post(
            ~int(keys[0] >> 1), _assign_shards(keys, router.shards), keys, counts
        ).to_batches()


def _look_up(shard: int, reports: np.ndarray) -> pa.Table:
    _, senders, keys, counts = reports
    key_indices = number(keys)[0]
    return build_responses(
        shard, senders, np.bincount(key_indices, counts)[key_indices]
    )


def _score_block(
    order: int,
    smoothing: Smoothing,
    block: int,
    rows: pa.RecordBatch,
    answers: pa.Table,
    totals: Mapping[str, int],
) -> pa.Table:
    trie = NgramTrie(rows["text"], order)
    counts = np.zeros(len(trie.key))
    counts[1 + _sorted_keys(trie)[1]] = decode_responses(answers)
    automaton = BackoffAutomaton(
        trie, counts, totals["tokens"], totals["types"], smoothing
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": trie.lengths,
            "n_known": trie.total(automaton.seen[trie.stream].astype(np.int64)),
            "train_tokens": np.full(len(rows), totals["tokens"]),
            "base_score": trie.total(automaton.read_at_root(trie.stream)),
            "score": trie.total(automaton.traverse(trie.stream)),
        }
    )


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    order: int = 2,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_shard: int = _NGRAMS_PER_SHARD,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows where ``learn_from`` is true, and score all rows.

    Texts are split on ASCII whitespace, A-Z are lowercased, and an end token is appended. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (how many of its tokens were seen in training), the corpus's
    ``train_tokens``, and two log10 probabilities: ``base_score`` under the unigram model and ``score`` under the
    full model. Each additional order shuffles roughly as many bytes as the input text.

    A null or empty text is a single end token, and long texts are not truncated. Ids may be null or duplicated,
    and duplicate rows each count in training. Rows where ``learn_from`` is null are held out. If all rows are held
    out, every token is out of vocabulary and scores are 0. An empty corpus returns an empty result.
    ``block_bytes`` and ``ngrams_per_shard`` control per-task memory and do not affect the result.
    """
    if order < 1:
        raise ValueError("order must be positive")
    held_out = (~learn_from.eqNullSafe(True)).alias("held_out")
    blocks = TextBlocks.store(select_id_and_text(docs, held_out), block_bytes)
    router = Router.between(
        blocks.count, shards=order * blocks.words // ngrams_per_shard + 1
    )
    route = router.send(
        blocks.map(partial(_emit_block_counts, router, order)), add_counts
    )
    counts = route.back(route.in_shards(_look_up), _sums_by_sender)
    # As a scalar subquery, the totals reuse the route's shuffles. Collecting them first would run the shuffles twice.
    totals = route.in_shards(_count_tokens, _TOTALS_SCHEMA).selectExpr(
        "struct(sum(tokens) AS tokens, sum(types) AS types)"
    )
    return blocks.deliver(
        counts,
        partial(_score_block, order, smoothing),
        _SCORES_SCHEMA,
        totals=totals.scalar(),
    )


def write_model(
    docs: DataFrame,
    path: str,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_shard: int = _NGRAMS_PER_SHARD,
) -> None:
    """Train an n-gram model of the given ``order`` on all rows and save it to a new directory.

    Texts are tokenized and counted as in ``score_texts``. An empty corpus gives a valid model with no vocabulary.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    path = resolve_new_path(docs.sparkSession, path)
    blocks = TextBlocks.store(
        select_id_and_text(docs, lit(False).alias("held_out")), block_bytes
    )
    router = Router.between(
        blocks.count, shards=order * blocks.words // ngrams_per_shard + 1
    )
    route = router.send(
        blocks.map(partial(_emit_block_counts, router, order)), add_counts
    )
    route.in_shards(_build_model_rows, _COUNTS_SCHEMA).write.parquet(f"{path}/counts")

    model_counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
    totals = model_counts.selectExpr(
        "count(*) AS ngrams",
        "coalesce(sum(count) FILTER (WHERE (key & 1) = 1), 0) AS tokens",
        "count_if((key & 1) = 1) AS types",
    )
    publish_text(
        spark,
        f"{path}/model.json",
        json.dumps({"order": order, **totals.first().asDict()}, indent=2),
    )


def score_with_model(
    docs: DataFrame,
    path: str,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_shard: int = _NGRAMS_PER_SHARD,
) -> DataFrame:
    """Score texts with a model saved by ``write_model``, returning the ``score_texts`` columns except ``held_out``.

    Edge cases are handled as in ``score_texts``, and a partially written model raises an error. The shard count
    is recomputed from the combined size of the model and the corpus, so either may be far larger than the other.
    """
    spark = docs.sparkSession
    metadata = json.loads(read_text(spark, f"{path}/model.json"))
    blocks = TextBlocks.store(
        select_id_and_text(docs, lit(True).alias("held_out")), block_bytes
    )
    num_ngrams = metadata["order"] * blocks.words + metadata["ngrams"]
    router = Router.between(blocks.count, shards=num_ngrams // ngrams_per_shard + 1)
    model_counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
    model_messages = model_counts.mapInArrow(
        partial(_emit_stored_counts, router), PARCELS
    )
    route = router.send(
        blocks.map(partial(_emit_block_counts, router, metadata["order"])).union(
            model_messages
        ),
        add_counts,
    )
    counts = route.back(route.in_shards(_look_up), _sums_by_sender)
    score_fn = partial(_score_block, metadata["order"], smoothing, totals=metadata)
    return blocks.deliver(counts, score_fn, _SCORES_SCHEMA).drop("held_out")
