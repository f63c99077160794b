"""Tests for query plan properties that only matter at scale, such as skew handling, shuffles and broadcasts."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from dugout.operators.columns import aggregate_by
from dugout.operators.graph import join_node_values
from dugout.operators.joins import join_labels, join_null_safe, allow_skew_split
from dugout.operators.linking import find_unlinked
from dugout.operators.ranking import first_per_key, top_n_per_key
from dugout.operators.timeline import (
    SALT_COLUMN,
    find_skewed_keys,
    union_facts_and_events,
    prior_sum_sql,
)
from dugout.plans import merges
from dugout.plans.context import batter_situations, pitcher_situations, with_split_keys
from dugout.plans.downloads import load_downloaded_files
from dugout.plans.form import rolling_batter_form
from dugout.plans.matrix import label_games, merge_features
from dugout.plans.matrix_checks import matrix_stage_counts
from dugout.plans.point_in_time import (
    build_point_in_time_datasets,
    build_point_in_time_games,
)
from dugout.settings import RUN_DATE
from dugout.sources.landing import read_pages
from dugout.sources.records import parse_pages, read_records
from dugout.sources.registry import SOURCES, select_sources
from dugout.sources.tables import StoredTables
from dugout.workspace import stage_with_small_splits
from tests.pages import feed_text
from tests.support import (
    assert_rows_equal,
    page,
    plan_of,
    write_file,
    sample_dir,
    session_settings,
    to_tuples,
    write_data_dir,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

JOIN_CASES = {
    "to an aggregate": lambda facts: facts.join(
        allow_skew_split(aggregate_by(facts, ["key"], n="count(*)")), "key"
    ),
    "null-safe": lambda facts: join_null_safe(
        facts,
        allow_skew_split(aggregate_by(facts, ["key"], n="count(*)")),
        ["key"],
        "left",
    ),
    "unlinked": lambda facts: find_unlinked(
        facts, facts.selectExpr("key", "id AS name"), "key", "name"
    ),
    "along edges": lambda facts: join_node_values(
        facts, aggregate_by(facts, ["key"], n="count(*)"), "key"
    ),
}


@pytest.mark.parametrize("name", JOIN_CASES)
def test_aqe_splits_skewed_join_partitions(spark, name):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id < 50000, 0, id) AS key"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        joined = JOIN_CASES[name](facts)
        joined.collect()
    assert "skew=true" in plan_of(joined)


def test_rank_limit_is_applied_before_shuffle(spark):
    assert "Partial" in plan_of(
        first_per_key(
            spark.range(9).selectExpr("id", "id DIV 2 AS key"), ["key"], ["id"]
        )
    )


def test_rank_limit_above_pushdown_threshold_is_applied_per_salt_first(spark):
    ranked = top_n_per_key(
        spark.range(20_000).selectExpr("id", "0 AS key"), ["key"], [desc("id")], 1001
    )
    assert sorted(to_tuples(ranked.select("place", "id"))) == [
        (rank, 20_000 - rank) for rank in range(1, 1002)
    ]
    assert re.search(r"hashpartitioning\(.*_share", plan_of(ranked))


def test_staging_with_small_splits_increases_parallelism_without_shuffle(spark):
    staged = stage_with_small_splits(
        spark.range(200_000, numPartitions=1).selectExpr(
            "sha2(string(id), 256) AS text"
        )
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        assert staged.select(spark_partition_id()).distinct().count() >= 4
    assert staged.count() == 200_000 and "Exchange" not in plan_of(staged)


def test_all_formats_are_parsed_in_one_scan_without_a_shuffle(spark):
    plan = plan_of(read_records(read_pages(spark, sample_dir("sf0.001")), SOURCES))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_filter_on_parsed_column_does_not_repeat_parsing(spark):
    parsed = parse_pages(
        read_pages(spark, sample_dir("sf0.001")),
        select_sources("player_games"),
        ["guru_id"],
    )
    assert plan_of(parsed.filter("guru_id > 0")).count("regexp_extract(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = plan_of(rolling_batter_form(spark, sample_dir("sf0.001")))
    assert "EqualTo(p_h,H)" in plan
    assert re.findall(r"(\w+):\w+", plan.split("ReadSchema: ")[1]) == [
        "mlb_id",
        "p_h",
        "game_date",
        "dk_points",
    ]


def test_matrix_stage_counts_does_not_broadcast_player_days(spark):
    assert "Broadcast" not in plan_of(matrix_stage_counts(spark, sample_dir("sf0.001")))


def test_join_labels_does_not_broadcast_even_small_inputs(spark):
    labelled = join_labels(
        spark.range(3),
        spark.range(1, 9).selectExpr("id", "2 * id AS hr"),
        ["id"],
        "_bd",
    )
    assert sorted(to_tuples(labelled)) == [(1, 2), (2, 4)]
    assert "Broadcast" not in plan_of(labelled)


@pytest.mark.parametrize("situations", [batter_situations, pitcher_situations])
def test_split_statistics_are_not_broadcast(spark, situations):
    tables = StoredTables(spark, sample_dir("sf0.001"))
    plan = plan_of(situations(with_split_keys(tables["player_games"]), tables, ["obp"]))
    assert set(re.findall(r"(\w+Join) \[fg_id", plan)) == {"SortMergeJoin"}


def test_training_on_points_alone_does_not_broadcast_the_game_logs(spark):
    tables = StoredTables(spark, sample_dir("sf0.001"))
    train, _ = label_games(merge_features(tables, RUN_DATE), tables, RUN_DATE)
    assert "Broadcast" not in plan_of(train.select("dk_points", "fd_points"))


def test_point_in_time_matrix_is_not_shuffled_for_label_join(spark):
    data_dir = sample_dir("sf0.001")
    with session_settings(spark, LARGE_SCALE_CONF):
        train, _ = build_point_in_time_datasets(
            StoredTables(spark, data_dir), read_pages(spark, data_dir), RUN_DATE
        )
        assert "hashpartitioning" not in plan_of(train)


def test_skewed_key_facts_are_salted_and_events_replicated_to_each_salt(spark):
    key_expr = "CASE WHEN id < 200 THEN 1 WHEN id = 200 THEN 2 END AS key"
    facts = spark.range(300).selectExpr("id", key_expr, "id % 3 AS day")
    events = spark.range(6).selectExpr(
        "int(1 + id % 2) AS key", "id DIV 2 AS day", "10 AS amount"
    )
    timeline = union_facts_and_events(
        facts, events, ["key"], "day", find_skewed_keys(facts, ["key"], per_share=50)
    )
    total_expr = prior_sum_sql("amount", ["key", SALT_COLUMN], "day")
    result = timeline.selectExpr("*", f"{total_expr} AS total").filter(
        "fact IS NOT NULL"
    )
    assert sorted(to_tuples(result.select("fact.id", "total"))) == [
        (n, 10 * (n % 3) * (n <= 200)) for n in range(300)
    ]
    assert dict(
        to_tuples(
            aggregate_by(result, ["key"], shares=f"count(DISTINCT {SALT_COLUMN})")
        )
    ) == {1: 4, 2: 1, None: 2}


def test_staging_with_small_splits_uses_zstd_compression(spark):
    (file,) = stage_with_small_splits(spark.range(9, numPartitions=1)).inputFiles()
    assert (
        pq.read_metadata(file.removeprefix("file://"))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_batter_features_are_computed_after_last_join_and_shuffle(spark):
    data_dir = sample_dir("sf0.001")
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(
            build_point_in_time_games(
                StoredTables(spark, data_dir),
                read_pages(spark, data_dir),
                RUN_DATE,
                "gs = 1",
            )
        )
    last_stage = plan.partition("Exchange")[0]
    assert (
        "Window" in last_stage
        and "Join" not in last_stage
        and last_stage.count("Sort [") == 1
    )


def test_downloaded_files_report_is_not_broadcast(spark, tmp_path):
    write_file(
        tmp_path
        / "table_name=fg_batters/run_date=2018-06-16/1_20180616T090000.000000_east.page",
        "no export",
    )
    report = load_downloaded_files(spark, str(tmp_path), tables=["fg_batters"])
    assert to_tuples(report.select("page_id", "status")) == [(1, "broken")]
    assert "Broadcast" not in plan_of(report)


def test_initial_upsert_joins_only_potentially_affected_rows(spark, tmp_path):
    existing_rows = [
        {"guru_id": 1, "game_id": game_id, "pa": 1} for game_id in ("a", "m", "z", None)
    ]
    pages = [
        page(1, "player_games", feed_text({"guru_id": 1, "game_id": "m", "pa": 2}))
    ]
    with patch.object(
        merges, "replace_groups", wraps=merges.replace_groups
    ) as replace_groups_spy:
        merged = merges.upsert_game_feed(
            spark,
            write_data_dir(tmp_path, player_games=existing_rows, landed_pages=pages),
        )
    assert to_tuples(replace_groups_spy.call_args.args[0].select("game_id")) == [("m",)]
    unchanged_rows = [(game_id, 1, "kept") for game_id in ("a", "z", None)]
    assert_rows_equal(
        merged.select("game_id", "pa", "action"), [("m", 2, "updated"), *unchanged_rows]
    )


def test_large_timeline_uses_more_partitions_than_session_default(spark):
    facts = spark.range(3).selectExpr("id AS key", "0 AS day")
    timeline = union_facts_and_events(
        facts,
        facts,
        ["key"],
        "day",
        find_skewed_keys(facts, ["key"]),
        total_rows=400_000_000,
    )
    assert re.search(
        r"hashpartitioning\(.*, 1001\), REPARTITION_BY_NUM", plan_of(timeline)
    )
