"""Build a prefix trie over conversations to find shared prefixes and the bytes saved by deduplicating them.

Each conversation is pivoted into a row with one turn-id column per position. ``ROLLUP`` over those columns
aggregates all prefixes at once, and ``grouping_id`` gives the length of each prefix. A long conversation spans
several rows, or *blocks*, each keyed by the node at which the previous block ended.

A turn id is a 128-bit hash of the turn's position, role and text, and a node id is the XOR of the turn ids on its
path. Each block's key is therefore a running aggregate, and a single ``ROLLUP`` covers all depths. Texts are
shuffled once, to sort the turns. Prefixes shared by many conversations are partially aggregated before the shuffle,
and long conversations are split across tasks.

A null role or text is treated as empty, and texts of any length are compared in full. Null turn numbers sort first,
and ties are broken by role and then text. A duplicate row counts as an extra turn. Rows with a null ``conv_id`` are
dropped and other columns are ignored. Empty input produces an empty trie with no root.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, shiftright, substring

from dugout.llm.batches import to_python_list
from dugout.llm.corpus import null_to_empty
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.joins import allow_skew_split
from dugout.workspace import stage

# ROLLUP emits one row with this many columns per turn, so wider blocks shuffle more data.
BLOCK_TURNS = 8

# Blocks per *stretch*, the largest segment of one conversation that is assigned to a task.
_STRETCH_BLOCKS = 4096

# The fields of a turn id, each mapped to the aggregate function that combines it into a node id.
_FOLDS = {"high": "bit_xor", "low": "bit_xor", "n_bytes": "sum"}

# Range partitioning samples the sort keys, so they must be short.
_RANGE_KEY_CHARS = 32

# Conversation ids that differ only in this many low bits are collected into one row (a band).
_BAND_BITS = 16
_DIGESTS_AT_ONCE = 10_000


class ConversationTrie(NamedTuple):
    """A prefix trie. ``nodes`` has one row per distinct conversation prefix, including the empty prefix.

    A node's *members* are the conversations that start with its prefix. Its *subtree* is itself and its descendants.

    - ``node_id``, ``parent_id``: 16-byte ids. ``parent_id`` is null for the root.
    - ``conv_id``, ``parent_conv_id``: the smallest member id of the node and of its parent.
    - ``depth``, ``n_bytes``: the number of turns in the prefix, and the UTF-8 size of the last turn's text.
    - ``n_convs``, ``n_children``, ``n_leaves``: the number of members, of children, and of leaves in the subtree.
    - ``saved_bytes``: the text bytes saved by storing each node of the subtree once instead of once per member.

    ``ends`` maps each ``conv_id`` to the ``node_id`` at which the conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def index_turns(conversations: DataFrame) -> DataFrame:
    """Index rows of ``conv_id``, ``turn``, ``role`` and ``text`` within each conversation, and drop the text.

    Return ``conv_id``, ``turn``, the zero-based ``position``, a ``digest`` of role and text, and the text's
    ``n_bytes``.
    """
    turns = conversations.select(
        col("conv_id").cast("bigint"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).filter("conv_id IS NOT NULL")
    sort_cols = "conv_id", "turn", "role"
    partitioned = turns.repartitionByRange(
        *sort_cols, substring("text", 1, _RANGE_KEY_CHARS)
    )
    numbered = stage(
        partitioned.sortWithinPartitions(*sort_cols, "text").selectExpr(
            "conv_id",
            "turn",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
            "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS digest",
            "bigint(octet_length(text)) AS n_bytes",
        )
    )
    partition_stats = aggregate_by(
        numbered, ["conv_id", "part"], first="min(serial)", size="count(*)"
    )
    offset_sql = (
        "sum(size) OVER (PARTITION BY conv_id ORDER BY part) - size - first AS shift"
    )
    with_offsets = numbered.join(
        partition_stats.selectExpr("conv_id", "part", offset_sql), ["conv_id", "part"]
    )
    return with_offsets.selectExpr(
        "conv_id", "turn", "serial + shift AS position", "digest", "n_bytes"
    )


def _aggregate_id_sql(id_col: str, clause: str = "") -> str:
    """Return SQL that aggregates the ids in ``id_col`` into one id, with an optional OVER or FILTER ``clause``."""
    return f"struct({', '.join(f'coalesce({agg}({id_col}.{field}) {clause}, 0) AS {field}' for field, agg in _FOLDS.items())})"


def _combine_ids_sql(*id_cols: str) -> str:
    """Return SQL that combines the ids in ``id_cols`` into one id, ignoring nulls."""
    terms = {
        field: [f"coalesce({id_col}.{field}, 0)" for id_col in id_cols]
        for field in _FOLDS
    }
    field_exprs = [
        (" + " if agg == "sum" else " ^ ").join(terms[field]) + f" AS {field}"
        for field, agg in _FOLDS.items()
    ]
    return f"struct({', '.join(field_exprs)})"


def _id_to_bytes_sql(id_expr: str) -> str:
    return f"unhex(concat(lpad(hex({id_expr}.high), 16, '0'), lpad(hex({id_expr}.low), 16, '0')))"


def _build_turn_blocks(turns: DataFrame, turn_cols: list[str]) -> DataFrame:
    """Pivot turns into one row per conversation and ``block``, with the turn ids in ``turn_cols``.

    ``prior`` is the node at which the block starts. ``end`` is the conversation's final node, at depth ``n_turns``.
    """
    width = len(turn_cols)
    hashes_sql = (
        "xxhash64(1, position, digest) AS high, xxhash64(2, position, digest) AS low"
    )
    partitioned = turns.selectExpr(
        "conv_id",
        f"coalesce(position DIV {width}, 0) AS block",
        f"coalesce(position DIV {width * _STRETCH_BLOCKS}, 0) AS stretch",
        f"position % {width} AS place",
        f"if(position IS NULL, NULL, struct({hashes_sql}, n_bytes)) AS id",
    ).repartition("conv_id", "stretch")
    pivot_exprs = {
        name: f"if(count_if(place = {index}) > 0, {_aggregate_id_sql('id', f'FILTER (WHERE place = {index})')}, NULL)"
        for index, name in enumerate(turn_cols)
    }
    blocks = aggregate_by(
        partitioned,
        ["conv_id", "stretch", "block"],
        id=_aggregate_id_sql("id"),
        **pivot_exprs,
    )

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    segments = aggregate_by(
        partitioned,
        ["conv_id", "stretch"],
        id=_aggregate_id_sql("id"),
        n_turns="count(place)",
    ).selectExpr(
        "conv_id",
        "stretch",
        _aggregate_id_sql(
            "id", f"OVER (PARTITION BY conv_id ORDER BY stretch {preceding_frame})"
        )
        + " AS carried",
        _aggregate_id_sql("id", "OVER (PARTITION BY conv_id)") + " AS end",
        "sum(n_turns) OVER (PARTITION BY conv_id) AS n_turns",
    )
    running_id_sql = _aggregate_id_sql(
        "id", f"OVER (PARTITION BY conv_id, stretch ORDER BY block {preceding_frame})"
    )
    joined = blocks.selectExpr("*", f"{running_id_sql} AS within").join(
        segments, ["conv_id", "stretch"]
    )
    return joined.selectExpr(
        "conv_id",
        "n_turns",
        "end",
        "block",
        f"{_combine_ids_sql('carried', 'within')} AS prior",
        *turn_cols,
    )


def _aggregate_nodes(
    blocks: DataFrame, turn_cols: list[str], **aggregates: str
) -> DataFrame:
    """Return one row per node, with the minimum ``conv_id`` and the named ``aggregates`` over its members."""
    turn_cols_sql = ", ".join(turn_cols)
    aggregates_sql = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    prefixes = blocks.sparkSession.sql(
        f"""
        SELECT block, prior, {turn_cols_sql}, {len(turn_cols)} - bit_count(grouping_id()) AS taken,
               min(conv_id) AS conv_id, {aggregates_sql}
        FROM {{blocks}}
        GROUP BY block, prior, ROLLUP({turn_cols_sql})
        """,
        blocks=blocks,
    )
    # Drop the empty prefix of later blocks, which duplicates the previous block's last node, and any prefix that
    # extends past the end of its conversation.
    nodes = prefixes.selectExpr(
        "*",
        f"get(array({turn_cols_sql}), taken - 1) AS last",
        f"{_combine_ids_sql('prior', *turn_cols)} AS id",
    )
    return nodes.filter("if(taken = 0, block = 0, last IS NOT NULL)").selectExpr(
        f"{_id_to_bytes_sql('id')} AS node_id",
        f"if(taken = 0, NULL, {_id_to_bytes_sql(_combine_ids_sql('id', 'last'))}) AS parent_id",
        f"block * {len(turn_cols)} + taken AS depth",
        "coalesce(last.n_bytes, 0) AS n_bytes",
        "id.n_bytes - coalesce(last.n_bytes, 0) AS bytes_before",
        "conv_id",
        *aggregates,
    )


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> ConversationTrie:
    """Build the trie from the output of ``index_turns``. Pass ``conv_ids`` to include conversations with no turns.

    ``block_turns`` affects performance only, never the result.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("block_turns must be between 1 and 32")
    turn_cols = [f"turn_{index}" for index in range(block_turns)]
    turns = turns.select("conv_id", "position", "digest", "n_bytes")
    if conv_ids is not None:
        turns = union_all(
            [turns, conv_ids.select("conv_id").filter("conv_id IS NOT NULL")]
        )
    blocks = stage(_build_turn_blocks(turns, turn_cols))
    node_owners = stage(_aggregate_nodes(blocks, turn_cols, longest="max(n_turns)"))

    # Each node is owned by its member with the smallest id. A conversation shares its turns with lower-id
    # conversations up to the first node it owns, and owns every node after that. Subtree sums can therefore be
    # computed as sums over members.
    owner_stats = aggregate_by(
        node_owners,
        ["conv_id"],
        shared="min(bytes_before)",
        owns_leaf="bool_or(longest = depth)",
    )
    blocks_with_stats = blocks.join(allow_skew_split(owner_stats), "conv_id", "left")
    nodes = _aggregate_nodes(
        blocks_with_stats.withColumn("shared", coalesce("shared", "end.n_bytes")),
        turn_cols,
        n_convs="count(*)",
        n_leaves="count_if(owns_leaf)",
        shared_by_others="sum(shared) - min_by(shared, conv_id)",
    )
    child_counts = aggregate_by(
        node_owners.filter("depth > 0"),
        [col("parent_id").alias("node_id")],
        n_children="count(*)",
    )
    parents = node_owners.filter("longest > depth").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    joined = nodes.join(child_counts, "node_id", "left").join(
        parents, "parent_id", "left"
    )
    return ConversationTrie(
        joined.selectExpr(
            *(
                "node_id",
                "parent_id",
                "conv_id",
                "parent_conv_id",
                "depth",
                "n_bytes",
                "n_convs",
            ),
            "coalesce(n_children, 0) AS n_children",
            "n_leaves",
            "shared_by_others - (n_convs - 1) * bytes_before AS saved_bytes",
        ),
        blocks.filter("block = 0").selectExpr(
            "conv_id", f"{_id_to_bytes_sql('end')} AS node_id"
        ),
    )


def _hash_id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(
                to_python_list(batch["node_id"]),
                to_python_list(batch["ids"]),
                strict=True,
            )
        )
        for node_id, bands in groupby(rows, itemgetter(0)):
            digest = sha256()
            for index, (_, ids) in enumerate(bands):
                digest.update(b"," + ids if index else ids)
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while chunk := list(islice(digests, _DIGESTS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(chunk)


def with_end_digests(trie: ConversationTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ``conv_id``s ending at each.

    Ids are sorted and serialized in parallel, in bands. SHA-256 cannot be parallelized, so each node's bands are
    then streamed through the hash in order.
    """
    band = shiftright("conv_id", _BAND_BITS).alias("band")
    id_list_sql = "binary(array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ','))"
    bands = aggregate_by(trie.ends, ["node_id", band], ids=id_list_sql)
    sorted_bands = bands.repartition("node_id").sortWithinPartitions("node_id", "band")
    digests = sorted_bands.mapInArrow(
        _hash_id_lists, "node_id binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        sha256().hexdigest(), ["ends_sha256"]
    )
