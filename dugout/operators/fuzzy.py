"""An exact edit-distance join that avoids comparing all pairs.

Two strings within ``d`` edits become equal after deleting at most ``d`` characters from each, so they can be
joined on a shared deletion variant. Long strings have too many variants, so they are split into ``d + 1``
segments instead: ``d`` edits must leave at least one segment intact and shifted by at most ``d`` positions.
"""

from pyspark.sql import DataFrame

_MAX_SHORT_TEXT_LENGTH = 40


def _deletion_variants(texts: DataFrame, max_deletions: int) -> DataFrame:
    variants = texts.selectExpr("text", "text AS form", "1 AS position")
    for _ in range(max_deletions):
        # Positions never decrease, so each set of deletions is generated once. The last position is a no-op.
        positions = variants.selectExpr(
            "text", "form", "explode(sequence(position, length(form) + 1)) AS position"
        )
        variants = positions.selectExpr(
            "text", "overlay(form, '', position, 1) AS form", "position"
        )
    return variants.selectExpr("text", "xxhash64(form) AS key")


def _pieces(texts: DataFrame, num_segments: int, tolerance: int) -> DataFrame:
    """Generate a join key per segment of each string, for every length difference and shift within ``tolerance``."""
    start = f"size * piece DIV {num_segments}"
    end = f"size * (piece + 1) DIV {num_segments}"
    return (
        texts.selectExpr(
            "text",
            f"explode(sequence(length(text) - {tolerance}, length(text) + {tolerance})) AS size",
        )
        .selectExpr("*", f"explode(sequence(0, {num_segments - 1})) AS piece")
        .selectExpr("*", f"explode(sequence({-tolerance}, {tolerance})) AS shift")
        .filter(f"{start} + shift >= 0")
        .selectExpr(
            "text",
            f"xxhash64(size, piece, substr(text, {start} + shift + 1, {end} - {start})) AS key",
        )
    )


def find_fuzzy_matches(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return every pair of strings within ``max_distance`` edits, with their Levenshtein ``distance``.

    Each input must have a single column. The two column names must differ and are preserved in the result.
    """

    def build_join_keys(df: DataFrame, tolerance: int) -> DataFrame:
        # Each string explodes into hundreds of keys, so repartition even small inputs across all cores.
        texts = (
            df.toDF("text")
            .repartition(df.sparkSession.sparkContext.defaultParallelism, "text")
            .distinct()
        )
        deletion_keys = _deletion_variants(
            texts.filter(f"length(text) <= {_MAX_SHORT_TEXT_LENGTH + tolerance}"),
            max_distance,
        )
        segment_keys = _pieces(
            texts.filter(f"length(text) > {_MAX_SHORT_TEXT_LENGTH - tolerance}"),
            max_distance + 1,
            tolerance,
        )
        return deletion_keys.union(segment_keys)

    candidates = (
        build_join_keys(left, 0)
        .toDF("a", "key")
        .join(
            build_join_keys(right, max_distance).toDF("b", "key").hint("merge"), "key"
        )
    )
    distances = (
        candidates.select("a", "b")
        .distinct()
        .selectExpr("*", f"levenshtein(a, b, {max_distance}) AS distance")
    )
    return distances.filter("distance >= 0").toDF(
        *left.columns, *right.columns, "distance"
    )
