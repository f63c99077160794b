"""Near-duplicate detection using SimHash with pigeonhole blocking.

However their bits are split into blocks, two fingerprints within Hamming distance ``d`` differ in at most ``d``
blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each distinct fingerprint is therefore
assigned to one bucket per combination of matching blocks, and distances are verified only within buckets. Oversized
buckets are split recursively on the bits that vary within them, which bounds the group size per task without losing
any edges. Each bucket emits a spanning forest of its connected components rather than all matching pairs.

Texts are never truncated. A text with no words, including a null or empty one, has fingerprint zero and is matched
like any other. Rows are clustered by text only, so ids may be null or duplicated. An empty corpus produces an
empty result.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, lit
from xxhash import xxh64_intdigest

from dugout.llm.bloom import bloom_might_contain
from dugout.llm.corpus import select_id_and_text, null_to_empty, row_key, wrap_rows
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.graph import connected_components
from dugout.operators.joins import allow_skew_split
from dugout.operators.ranking import first_per_key
from dugout.workspace import stage

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16

# With three matching blocks, a distance of 3 gives 20 buckets per fingerprint with keys of about 32 bits.
# Single 16-bit blocks would fill every bucket with false positives well before a billion documents.
_MATCHING_BLOCKS = 3

# Buckets with more fingerprints than this are split further.
_MAX_BUCKET_SIZE = 1024


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a bigint.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (or the whole
    text, if shorter) is joined with spaces and hashed with XXH64. A bit is set if it is set in over half the hashes.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(simhash_batch, "bigint")(text.cast("binary"))


def _spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a 2 x N array of edges from each fingerprint to the first in its connected component in this bucket."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.argmax(adjacency, axis=1)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(members)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return np.stack([members, members[labels]])[:, labels != np.arange(len(members))]


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Explode to one row per fingerprint and ``mask``. The bucket key is the mask plus the masked ``bits``."""
    return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "bits", expr("fingerprint & mask")
    )


def _initial_masks(max_distance: int) -> Column:
    num_blocks = max_distance + _MATCHING_BLOCKS
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(combo) for combo in combinations(block_masks, _MATCHING_BLOCKS)], np.uint64
    )
    return lit(masks.view(np.int64))


def _refined_masks(max_distance: int) -> Column:
    """Build ``max_distance + 1`` masks, each with a bucket's constant bits plus one block of its ``varying`` bits."""
    varying_bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (varying & bit) != 0)"
    block_bits = (
        f"filter({varying_bits}, (bit, place) -> place % {max_distance + 1} = block)"
    )
    return expr(
        f"transform(sequence(0, {max_distance}), block -> aggregate({block_bits}, ~varying, (a, b) -> a | b))"
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = _MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` between ``fingerprint`` values, with the same connectivity as an all-pairs comparison.

    ``max_bucket_size`` affects performance but not the connected components.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and a bucket must hold 2 ** max_distance fingerprints"
        )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = np.hstack(
                [
                    _spanning_edges(bucket.values.to_numpy(), max_distance)
                    for bucket in batch["members"]
                ]
            )
            yield pa.record_batch({"a": edges[0], "b": edges[1]})

    bucket_key = ["mask", "bits"]
    small_bucket_dfs = []
    bucketed_df = _assign_buckets(
        fingerprints_df.select("fingerprint").distinct(), _initial_masks(max_distance)
    )
    while True:
        stats_df = aggregate_by(
            bucketed_df,
            bucket_key,
            size="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        collisions_df = stage(stats_df.filter("size > 1"))
        small_bucket_dfs.append(
            bucketed_df.join(
                collisions_df.filter(col("size") <= max_bucket_size),
                bucket_key,
                "left_semi",
            )
        )
        oversized_df = collisions_df.filter(col("size") > max_bucket_size)
        if oversized_df.isEmpty():
            break
        bucketed_df = stage(
            _assign_buckets(
                bucketed_df.join(oversized_df, bucket_key), _refined_masks(max_distance)
            ).distinct()
        )
    members_df = aggregate_by(
        union_all(small_bucket_dfs),
        bucket_key,
        members="sort_array(collect_set(fingerprint))",
    )
    return members_df.select("members").mapInArrow(find_edges, "a bigint, b bigint")


def _with_component_roots(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``root`` column holding the representative fingerprint of each row's connected component."""
    fingerprints_df = stage(fingerprints_df)
    roots_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    return fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. A component with only null
    ids has a null ``component_id``.
    """
    fingerprints_df = select_id_and_text(docs).select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    clustered_df = _with_component_roots(fingerprints_df, max_distance)
    components_df = aggregate_by(clustered_df, ["root"], component_id="min(doc_id)")
    return clustered_df.join(allow_skew_split(components_df), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per connected component, unchanged: the one with the smallest id (nulls last).

    Rows are selected by key. Only texts that a Bloom filter flags as possible duplicates are shuffled.
    """
    text = null_to_empty("row.text")
    doc_id = col("row.doc_id")
    keyed_df = wrap_rows(docs).withColumn("key", row_key())
    fingerprints_df = keyed_df.select(
        doc_id, "key", fingerprint(text, shingle_words).alias("fingerprint")
    )
    clustered_df = _with_component_roots(fingerprints_df, max_distance)
    components_df = aggregate_by(
        clustered_df,
        ["root"],
        winner="min(struct(doc_id IS NULL, doc_id, key)).key",
        size="count(*)",
    )
    duplicates_df = allow_skew_split(
        clustered_df.join(allow_skew_split(components_df.filter("size > 1")), "root")
    )
    key_stats_df = aggregate_by(
        duplicates_df, ["key"], loses="bool_or(key != winner)", copies="count(*)"
    )
    duplicate_keys_df = stage(key_stats_df.filter("loses OR copies > 1"))

    is_candidate = bloom_might_contain(col("key"), duplicate_keys_df.select("key"))
    retained_df = keyed_df.filter(is_candidate).join(
        duplicate_keys_df.filter("loses"), "key", "left_anti"
    )
    return (
        keyed_df.filter(~is_candidate)
        .unionByName(first_per_key(allow_skew_split(retained_df), ["key"], ["tie"]))
        .select("row.*")
    )
