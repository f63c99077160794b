"""Tests for how an initial merge handles stored rows that the incoming pages do not affect."""

from datetime import date
from unittest.mock import patch

from dugout.plans.merges import merged_table, upsert_game_feed
from dugout.sources.storage import write_version
from tests.pages import feed_text
from tests.support import assert_rows_equal, make_df, page, plan_of, write_data_dir


def test_initial_merge_partitions_by_day_without_rebalancing(spark, tmp_path):
    stored_rows = [
        {"guru_id": 1, "game_id": f"g{day}", "game_date": 20180500 + day, "pa": 1}
        for day in range(7)
    ]
    pages = [page(1, "player_games", feed_text({**stored_rows[6], "pa": 2}))]
    with patch(
        "dugout.sources.merged_table.write_version", wraps=write_version
    ) as write_spy:
        merged_df = upsert_game_feed(
            spark,
            write_data_dir(tmp_path, player_games=stored_rows, landed_pages=pages),
        )
    assert "REBALANCE" not in plan_of(write_spy.call_args.args[0])
    actual_df = merged_df.selectExpr(
        "game_date", "pa", r"regexp_extract(input_file_name(), r'day=([\d-]*)')"
    )
    expected_dated_rows = [
        (date(2018, 5, day), 2 if day == 6 else 1, f"2018-05-0{day}")
        for day in range(1, 7)
    ]
    assert_rows_equal(actual_df, [(None, 1, ""), *expected_dated_rows])


def test_merge_candidate_filter_uses_whole_stage_codegen(spark, tmp_path):
    table = merged_table(spark, str(tmp_path), "player_games")
    games_df = spark.range(9).selectExpr("string(id) game_id")
    incoming_df = make_df(
        spark,
        "game_id string, game_date date",
        ("2", None),
        ("4", None),
        ("7", date(2018, 5, 1)),
    )
    candidates_df = games_df.filter(table.within_reach(incoming_df))
    assert_rows_equal(candidates_df, [("2",), ("3",), ("4",), ("7",)])
    assert "*(1) Filter" in plan_of(candidates_df)
    assert games_df.filter(~table.within_reach(incoming_df.limit(0))).count() == 9
