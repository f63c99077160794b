import math
import random
import statistics
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import expr

from dugout.operators.casting import select_numeric_columns, filter_valid_dates
from dugout.operators.columns import rename_by_position, aggregate_by, union_tagged
from dugout.operators.distribution import median_from_ranks_sql, compute_value_ranks
from dugout.operators.features import (
    compute_prior_day_means,
    impute_by_day,
    impute_mean,
    override_current,
    standardise,
    compute_vector_means,
)
from dugout.operators.joins import join_crosswalk, join_null_safe
from dugout.operators.linking import (
    find_unlinked,
    mark_mutual_best,
    outer_join_by_name,
    find_candidate_pairs,
)
from dugout.operators.merging import replace_groups
from dugout.operators.ranking import sort_with_row_numbers
from dugout.operators.rows import split_by_date, count_rows_by_stage
from dugout.operators.timeline import (
    latest_as_of,
    compute_prior_totals,
    with_previous_row,
)
from tests.support import assert_rows_equal, make_df, session_settings, to_tuples

TODAY = date(2018, 6, 15)
YESTERDAY = date(2018, 6, 14)


def test_rename_by_position_requires_matching_column_count(spark):
    df = make_df(spark, "a int, b int")
    assert rename_by_position(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError, match="Expected 3 columns but found 2"):
        rename_by_position(df, ["x", "y", "z"])


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    left_df = make_df(spark, "a int, b int", (1, 2), (1, 2))
    right_df = make_df(spark, "c int, a int", (3, 4))
    expected = [("L", 1, 2, None), ("L", 1, 2, None), ("R", 4, None, 3)]
    assert_rows_equal(union_tagged({"L": left_df, "R": right_df}, "side"), expected)


def test_numeric_columns_skip_string_cleaning(spark):
    df = make_df(
        spark,
        "id int, rate string, size double",
        (1, "-2.5 %", -12345678.0),
        (2, "N/A", math.nan),
    )
    assert_rows_equal(
        select_numeric_columns(df, ["id"], ["size", "rate"]),
        [(1, -12345678.0, -2.5), (2, None, None)],
    )
    assert_rows_equal(
        select_numeric_columns(df, [], ["size", "rate"], keep_sign=False),
        [(12345678.0, 2.5), (None, None)],
    )


def test_invalid_dates_are_filtered_without_error(spark):
    raw_dates = [
        20160229,
        20180229,
        20180631,
        20181301,
        20180001,
        20180100,
        0,
        -(2**63),
        2**63 - 1,
        None,
    ]
    df = make_df(
        spark, "game_date bigint", *[(raw_date,) for raw_date in raw_dates]
    ).repartition(2)
    assert_rows_equal(
        filter_valid_dates(df).filter("game_date < '2020-01-01'"),
        [(date(2016, 2, 29),)],
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    facts_df = make_df(spark, "id int", (1,), (2,), (None,))
    link_df = make_df(spark, "id int, to int", (1, 7), (1, 8), (None, 9))
    assert_rows_equal(
        join_crosswalk(facts_df, link_df, "id"),
        [(1, 7), (1, 8), (2, None), (None, None)],
    )
    assert_rows_equal(
        join_null_safe(facts_df, link_df, ["id"]), [(1, 7), (1, 8), (None, 9)]
    )


def test_mean_imputation_fills_only_missing_values(spark):
    df = make_df(
        spark,
        "a double, b double",
        (1.0, None),
        (None, None),
        (math.nan, None),
        (4.0, None),
    )
    assert_rows_equal(
        impute_mean(df, ["a", "b"]),
        [(1.0, None), (2.5, None), (2.5, None), (4.0, None)],
    )


def test_nulls_are_imputed_with_mean_of_strictly_earlier_days(spark):
    rows = [
        (1, [None, None]),
        (2, [2.0, None]),
        (2, [None, None]),
        (3, [4.0, None]),
        (5, [None, 1.0]),
    ]
    df = make_df(spark, "day int, v array<double>", *rows)
    imputed_df = impute_by_day(df, "v", compute_prior_day_means(df, "v", "day"))
    assert_rows_equal(imputed_df, [*rows[:-1], (5, [3.0, 1.0])])
    assert compute_vector_means(df, "v", 3) == [3.0, 1.0, None]


def test_constant_columns_standardise_to_zero(spark):
    df = make_df(spark, "a double, b double", (1.0, 0.1), (3.0, 0.1), (None, 0.1))
    assert_rows_equal(
        standardise(df, ["a", "b"]), [(-1.0, 0.0), (1.0, 0.0), (0.0, 0.0)]
    )


def test_current_day_values_are_overridden_even_by_null(spark):
    df = make_df(
        spark,
        "day date, temp int, forecast int",
        (TODAY, 50, None),
        (TODAY, 50, 80),
        (YESTERDAY, None, 80),
    )
    expected = [(TODAY, None), (TODAY, 80), (YESTERDAY, None)]
    assert_rows_equal(
        override_current(df, "day", TODAY, {"temp": "forecast"}), expected
    )


def test_split_is_disjoint_and_complete(spark):
    train_rows = [(YESTERDAY,), (date(2018, 6, 16),), (None,)]
    train_df, valid_df = split_by_date(
        make_df(spark, "day date", (TODAY,), *train_rows), "day", TODAY
    )
    assert_rows_equal(train_df, train_rows)
    assert_rows_equal(valid_df, [(TODAY,)])


def test_empty_stages_are_counted(spark):
    assert_rows_equal(
        count_rows_by_stage({"some": spark.range(3), "none": spark.range(0)}),
        [("some", 3), ("none", 0)],
    )


def test_report_is_numbered_across_partitions_with_nulls_last(spark):
    rng = random.Random(1)
    names = [
        rng.choice([None, "Zed", "Éd", f"n{rng.randrange(300)}"]) for _ in range(2000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report_df = sort_with_row_numbers(
            make_df(spark, "name string", *[(name,) for name in names]), ["name"]
        )
    assert report_df.rdd.getNumPartitions() > 1
    assert to_tuples(report_df) == list(
        enumerate(sorted(names, key=lambda name: (name is None, name)), 1)
    )


def test_link_with_null_name_counts_as_unlinked(spark):
    players_df = make_df(spark, "id int", (1,), (2,), (3,), (None,))
    link_df = make_df(
        spark,
        "id int, name string",
        (1, "Al"),
        (2, "Bo"),
        (2, None),
        (2, None),
        (None, "Cy"),
    )
    assert_rows_equal(
        find_unlinked(players_df, link_df, "id", "name"), [(2,), (3,), (None,)]
    )


def test_name_join_fans_out_on_duplicates_and_matches_nulls(spark):
    left_df = make_df(
        spark,
        "name string, a int",
        ("Al", 1),
        ("Al", 1),
        ("Al", 2),
        (None, 3),
        ("Bo", None),
    )
    right_df = make_df(
        spark, "name string, b int", ("Al", 7), ("Al", 8), (None, 9), ("Cy", 6)
    )
    same_name_rows = [("Al", a, b) for a in (1, 2) for b in (7, 8)]
    assert_rows_equal(
        outer_join_by_name([left_df, right_df], "name"),
        [*same_name_rows, (None, 3, 9), ("Bo", None, None), ("Cy", None, 6)],
    )


def test_blocking_keys_frequent_on_both_sides_are_returned_unpaired(spark):
    left_df = make_df(
        spark,
        "a int, clue string",
        (1, "common"),
        (2, "common"),
        (1, "rare"),
        (1, "rare"),
        (3, "alone"),
    )
    right_df = make_df(
        spark,
        "b int, clue string",
        (7, "common"),
        (8, "common"),
        (7, "rare"),
        (9, "rare"),
    )
    pairs_df, oversized_blocks_df = find_candidate_pairs(left_df, right_df)
    assert_rows_equal(pairs_df.distinct(), [(1, 7), (1, 9)])
    assert_rows_equal(
        oversized_blocks_df.select("a", "b"),
        [(1, None), (2, None), (None, 7), (None, 8)],
    )


def test_mutual_best_requires_strictly_lowest_cost_on_both_sides(spark):
    expected = [
        (1, 1, 0, True),
        (1, 2, 1, False),
        (2, 2, 1, False),
        (3, 3, 2, True),
        (4, 4, 1, False),
        (4, 5, 1, False),
    ]
    pairs_df = make_df(spark, "a int, b int, cost int", *[row[:3] for row in expected])
    assert_rows_equal(mark_mutual_best(pairs_df, ["a", "b"], "cost"), expected)


def test_latest_group_replaces_stored_rows_unless_they_are_newer(spark):
    schema = "key int, value string, version int"
    stored_df = make_df(
        spark,
        schema,
        (1, "a", None),
        (1, "b", None),
        (2, "c", 9),
        (3, "d", None),
        (None, "e", None),
    )
    incoming_df = make_df(
        spark,
        schema,
        (1, "old", 1),
        (1, None, 2),
        (1, "y", 2),
        (2, "late", 5),
        (4, "z", 1),
        (None, "x", 1),
    )
    assert_rows_equal(
        replace_groups(stored_df, incoming_df, ["key"], ["version"]),
        [
            (1, None, 2, "updated"),
            (1, "y", 2, "updated"),
            (2, "c", 9, "kept"),
            (3, "d", None, "kept"),
            (4, "z", 1, "inserted"),
            (None, "e", None, "kept"),
        ],
    )


def test_prior_totals_exclude_current_day(spark):
    df = make_df(
        spark,
        "id int, day int, hits int",
        (1, 1, 2),
        (1, 1, None),
        (1, 3, 5),
        (1, 4, None),
        (2, 3, 1),
    )
    expected = [(1, 1, 0, 0), (1, 3, 2, 2), (1, 4, 3, 7), (2, 3, 0, 0)]
    assert_rows_equal(
        compute_prior_totals(df, ["id"], "day", games="1", hits="hits"), expected
    )


def test_as_of_join_returns_latest_known_version_including_nulls(spark):
    days_df = make_df(
        spark, "id int, day int", (1, 1), (1, 2), (1, 2), (1, 4), (1, 6), (2, 6)
    )
    versions_df = make_df(
        spark,
        "id int, since int, age int, value string",
        (1, 2, 1, "a"),
        (1, 3, 3, None),
        (1, 5, 2, "late"),
    )
    assert_rows_equal(
        latest_as_of(days_df, versions_df, ["id"], "day", "since", ["age"]),
        [
            (1, 1, None, None, None),
            (1, 2, 2, 1, "a"),
            (1, 4, 3, 3, None),
            (1, 6, 3, 3, None),
            (2, 6, None, None, None),
        ],
    )


@pytest.mark.parametrize("period", [1, 7, 1000])
def test_previous_row_is_independent_of_period(spark, period):
    rng, last_by_key, rows = random.Random(2), {}, []
    for timestamp in range(200):
        key = rng.choice([1, 1, 1, 2, None])
        value = rng.choice([None, 1, 2, 3])
        rows.append((key, timestamp, value, *last_by_key.get(key, (None, None))))
        last_by_key[key] = timestamp, value
    df = make_df(spark, "key int, moment int, value int", *[row[:3] for row in rows])
    result_df = with_previous_row(
        df, ["key"], ["moment"], expr(f"moment DIV {period}"), ["moment", "value"]
    )
    assert_rows_equal(
        result_df.selectExpr(
            "key", "moment", "value", "previous.moment AS a", "previous.value AS b"
        ),
        rows,
    )


@pytest.mark.parametrize("band_width", [0.1, 3, 1000])
def test_ranks_and_medians_are_independent_of_band_width(spark, band_width):
    rng = random.Random(3)
    groups = defaultdict(list, {9: [4.5]})
    for _ in range(150):
        groups[rng.randrange(6)].append(rng.randrange(-20, 20) / 2)
    df = make_df(
        spark,
        "key int, value double",
        *[(key, value) for key, values in groups.items() for value in values],
    )
    ranks_df = compute_value_ranks(df, ["key"], "value", band_width)
    assert_rows_equal(
        ranks_df,
        [
            (
                key,
                value,
                values.count(value),
                sum(other < value for other in values),
                len(values),
            )
            for key, values in groups.items()
            for value in set(values)
        ],
    )
    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(
        aggregate_by(ranks_df, ["key"], median=median_from_ranks_sql("value")), medians
    )
