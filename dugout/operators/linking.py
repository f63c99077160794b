"""Record linkage: find IDs missing from a crosswalk and match them across providers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dugout.functions.core import quoted
from dugout.operators.columns import aggregate_by, union_all, with_expressions
from dugout.operators.joins import join_null_safe, join_lookup, allow_skew_split
from dugout.operators.ranking import top_n_per_key
from dugout.operators.rows import distinct_rows, filter_not_null
from dugout.workspace import stage


def find_unlinked(
    source: DataFrame, crosswalk: DataFrame, key: str, required_column: str
) -> DataFrame:
    """Return rows whose ``key`` has no crosswalk row, or has one with a null ``required_column``.

    Each row is returned once, even if several crosswalk rows match. ``source`` may be a streaming DataFrame.
    """
    linked = aggregate_by(
        crosswalk, [key], complete=f"every({quoted(required_column)} IS NOT NULL)"
    ).filter("complete")
    return join_lookup(
        source, allow_skew_split(linked.select(key)), {key: key}, how="left_anti"
    )


def outer_join_by_name(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join the inputs' distinct rows on ``key``, using null-safe equality.

    The inputs must share no other column. Spark cannot split skewed keys in a full outer join, so each input is
    padded with a null row for every key that it lacks, after which inner joins produce the same result.
    """
    tagged = union_all(
        df.selectExpr("*", f"{1 << index} AS _frame") for index, df in enumerate(dfs)
    )
    deduplicated = stage(distinct_rows(tagged))
    key_bitmasks = aggregate_by(deduplicated, [key], _frames="bit_or(_frame)")

    def pad_missing_keys(index: int, columns: list[str]) -> DataFrame:
        source_rows = deduplicated.filter(f"_frame = {1 << index}").select(*columns)
        return union_all(
            [
                source_rows,
                key_bitmasks.filter(f"_frames & {1 << index} = 0").select(key),
            ]
        )

    padded_dfs = [pad_missing_keys(index, df.columns) for index, df in enumerate(dfs)]
    return reduce(
        lambda joined, df: join_null_safe(allow_skew_split(joined), df, [key]),
        padded_dfs,
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, blocking_key: str = "clue"
) -> tuple[DataFrame, DataFrame]:
    """Return ID pairs that share a ``blocking_key`` unique to one ID on at least one side, and the ambiguous rows.

    Both inputs have an ID column and a blocking key column. There are never more pairs than input rows. A key
    shared by several IDs on both sides, such as a common name, is ambiguous: its rows are returned separately
    so that they can be resolved with a more specific key.
    """
    id_columns = [
        next(name for name in df.columns if name != blocking_key)
        for df in (left, right)
    ]
    combined = stage(union_all([left, right]))
    is_unambiguous = " OR ".join(
        f"min({quoted(key)}) = max({quoted(key)})" for key in id_columns
    )
    blocks = allow_skew_split(
        aggregate_by(combined, [blocking_key], is_telling=f"({is_unambiguous})")
    )
    left, right = (
        filter_not_null(combined, key).select(key, blocking_key) for key in id_columns
    )
    pairs = (
        allow_skew_split(
            left.join(blocks.filter("is_telling"), blocking_key, "left_semi")
        )
        .join(right, blocking_key)
        .drop(blocking_key)
    )
    return pairs, combined.join(
        blocks.filter("NOT is_telling"), blocking_key, "left_semi"
    )


def mark_mutual_best(
    pairs: DataFrame, id_columns: Sequence[str], cost_sql: str
) -> DataFrame:
    """Add ``is_best``: whether a pair's ``cost_sql`` is strictly lower than that of every other pair sharing an ID."""
    flagged = pairs.selectExpr("*", "true AS is_best")
    for key in id_columns:
        lowest_two = top_n_per_key(
            pairs.selectExpr(quoted(key), f"{cost_sql} AS cost"), [key], ["cost"], 2
        )
        unique_min = aggregate_by(
            lowest_two,
            [key],
            _sole="if(count(*) = 1 OR min(cost) < max(cost), min(cost), NULL)",
        )
        joined = join_lookup(flagged, allow_skew_split(unique_min), {key: key})
        flagged = with_expressions(
            joined, {"is_best": f"is_best AND _sole <=> {cost_sql}"}
        ).drop("_sole")
    return flagged
