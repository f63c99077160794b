"""Sort-based exact deduplication of texts. Rows are processed with built-in Spark functions only.

1. Sampled boundaries range-partition the normalised bytes into ranges of roughly equal row counts.
2. Each range is sorted, spilling to disk if needed, so that equal texts are adjacent with the preferred id first.
3. Each text is compared in full with the previous one. A difference starts a new run.

A boundary key consists of a text prefix, a hash of the text and a salt, so neither a common prefix nor a large
duplicate group can skew a range. The few runs that may be split by a boundary are merged afterwards by sorting one
text from each. Hashes are used only for partitioning; equality is always checked on the bytes.

A null text equals the empty string, and texts of any length are compared in full. Null ids rank last. Among rows
with the same id and text, exactly one is kept. An empty corpus produces an empty result.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    inline,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    split,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from dugout.functions.core import let
from dugout.llm.corpus import (
    select_id_and_text,
    null_to_empty,
    get_shuffle_partitions,
    wrap_rows,
)
from dugout.workspace import stage

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SAMPLE_PER_RANGE = 100
_LARGEST_SAMPLE = 1_000_000

# A sort key is the hex encoding of this many leading bytes of the text, an 8-byte hash and an 8-byte salt.
_HEAD_BYTES = 16
_UNSALTED_DIGITS = 2 * (_HEAD_BYTES + 8)


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse runs of ASCII whitespace to a single space, and trim it."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def _sort_key(content: Column) -> Column:
    prefix = rpad(F.hex(substring(content, 1, _HEAD_BYTES)), 2 * _HEAD_BYTES, "0")
    hashes = xxhash64(content), xxhash64("row.doc_id", spark_partition_id())
    return concat(prefix, *[lpad(F.hex(value), 16, "0") for value in hashes])


def _sample_range_boundaries(keyed_df: DataFrame, num_ranges: int) -> list[str]:
    """Return up to ``num_ranges - 1`` sorted boundary keys. The sample affects only how balanced the ranges are."""
    sample_size = min(_SAMPLE_PER_RANGE * num_ranges, _LARGEST_SAMPLE)
    sample_df = keyed_df.select("key").sample(
        min(1.0, sample_size / max(keyed_df.count(), 1)), seed=0
    )
    sample = sorted(row.key for row in sample_df.collect())
    return (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


def _place(key: Column, boundaries: list[str]) -> Column:
    """Find a key's ``range`` by binary search, and set ``divides`` if a boundary may split its duplicate group."""
    boundary_array = array_remove(split(lit(",".join(boundaries)), ","), "")
    steps = lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(range_id: Column, step: Column) -> Column:
        return when(
            get(boundary_array, range_id + step - 1) <= key, range_id + step
        ).otherwise(range_id)

    def build_result(range_id: Column) -> Column:
        unsalted_key = substring(key, 1, _UNSALTED_DIGITS)
        matches_lower, matches_upper = (
            get(boundary_array, index).startswith(unsalted_key)
            for index in (range_id - 1, range_id)
        )
        return struct(
            range_id.alias("range"),
            coalesce(matches_lower | matches_upper, lit(False)).alias("divides"),
        )

    return aggregate(steps, lit(0), advance, build_result)


def _range_partition(rows: DataFrame, content: Column) -> DataFrame:
    keyed_df = rows.withColumn("key", _sort_key(content))
    boundaries = _sample_range_boundaries(keyed_df, get_shuffle_partitions(rows))
    with_ranges = keyed_df.select(
        "row", "tie", inline(array(let("key", lambda key: _place(key, boundaries))))
    )
    return with_ranges.repartitionById(len(boundaries) + 1, "range")


def _dedup_key(normalise: Normaliser) -> Column:
    return normalise(null_to_empty("row.text")).cast("binary")


def _partition_by_content(docs: DataFrame, content: Column) -> DataFrame:
    return _range_partition(wrap_rows(docs), content).select(
        "*", content.alias("content"), "row.doc_id"
    )


def _keep_order(keep: KeepPolicy) -> list[Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return [
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id"),
        asc("tie"),
    ]


def _is_group_start(window: WindowSpec) -> Column:
    return ~lag("content").over(window).eqNullSafe(col("content"))


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return one row per input row, describing its duplicate group (the rows with the same normalised text).

    The columns are ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept`` (whether this row
    is the retained one) and ``text_sha256`` (the digest of the normalised text).
    """
    keep_order = _keep_order(keep)
    content = _dedup_key(normalise)
    partitioned = _partition_by_content(select_id_and_text(docs), content)

    range_window = Window.partitionBy("range").orderBy("content", *keep_order)
    with_runs = partitioned.withColumn("leads", _is_group_start(range_window)).select(
        *("range", "divides", "leads", "doc_id", "tie"),
        count_if("leads")
        .over(range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("run"),
        sha2("content", 256).alias("text_sha256"),
        when(col("leads") & col("divides"), col("row")).alias("row"),
    )
    run_window = Window.partitionBy("range", "run")
    first_doc_id = F.max(when(col("leads"), col("doc_id")))
    runs = stage(
        with_runs.withColumns(
            {
                "run_id": first_doc_id.over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )

    # Only the runs at either end of a range can be split, so this table is about as small as the boundary list.
    split_runs = runs.filter("leads AND divides").withColumn("content", content)
    group_window = Window.partitionBy("content").orderBy(*keep_order, "range")
    merged_runs = split_runs.select(
        "range",
        "run",
        (row_number().over(group_window) == 1).alias("wins"),
        first("doc_id").over(group_window).alias("united_id"),
        F.sum("run_size").over(Window.partitionBy("content")).alias("united_size"),
    )
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").selectExpr(
        "doc_id",
        "coalesce(united_id, run_id) AS keep_id",
        "coalesce(united_size, run_size) AS group_size",
        "leads AND coalesce(wins, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Keep one unmodified row per duplicate group. Full rows go through the sort, and nothing is staged.

    Whether a boundary splits a group depends only on its text. Those few groups are therefore selected in a separate
    scan and merged, while the first row of every other group goes directly from the sort to the result.
    """
    keep_order = _keep_order(keep)
    partitioned = _partition_by_content(docs, _dedup_key(normalise))

    def deduplicate_within(rows: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(partition_col).orderBy("content", *keep_order)
        return rows.withColumn("leads", _is_group_start(window)).filter("leads")

    merged_groups = deduplicate_within(
        deduplicate_within(partitioned.filter("divides"), "range"), "content"
    )
    return (
        deduplicate_within(partitioned.filter("NOT divides"), "range")
        .union(merged_groups)
        .select("row.*")
    )
