"""Tests for broadcast and shuffle behaviour when building the matrix."""

import re
from unittest.mock import patch

from dugout import workspace
from dugout.plans.matrix import build_feature_table, merge_features
from dugout.plans.portfolio import projected_players
from dugout.settings import RUN_DATE
from dugout.sources.landing import read_pages
from dugout.sources.tables import StoredTables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    plan_of,
    session_settings,
    write_data_dir,
)


def make_single_game_tables(spark, folder) -> StoredTables:
    game = {
        "mlb_id": 1,
        "p_h": "H",
        "hand": "L",
        "team": "aaa",
        "h_a": "h",
        "game_date": 20180601,
    }
    data_dir = write_data_dir(
        folder,
        player_games=[game],
        fg_batters_daily=[
            {"fg_id": "a", "game_date": "2018-06-01", "hr": hr} for hr in (1, 2)
        ],
        player_link=[{"mlb_id": 1, "fg_id": "a"}],
        team_link=[{"team_guru": "aaa", "team_park": "Park"}],
        park_factor=[{"team": "Park", "side": "LHB"}],
    )
    return StoredTables(spark, data_dir)


def test_player_tables_are_not_broadcast(spark, tmp_path):
    with patch.object(workspace, "_store", wraps=workspace._store) as store_spy:
        merged = merge_features(make_single_game_tables(spark, tmp_path), RUN_DATE)
    staged_dfs = [call.args[0] for call in store_spy.call_args_list]
    plans = "".join(
        map(
            plan_of,
            [
                *staged_dfs,
                merged.feature_values(),
                merged.with_features(merged.games, {}),
            ],
        )
    )
    broadcast_joins = [
        line for line in plans.splitlines() if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and not [
        line for line in broadcast_joins if "_id#" in line or "_row#" in line
    ]


def test_games_are_staged_once_and_shuffled_only_by_batter_row(spark, tmp_path):
    with session_settings(spark, NO_BROADCAST_CONF), patch.object(
        workspace, "_store", wraps=workspace._store
    ) as store_spy:
        train_df, _ = build_feature_table(
            make_single_game_tables(spark, tmp_path), RUN_DATE
        )
        assert set(re.findall(r"hashpartitioning\((\w+)", plan_of(train_df))) == {
            "batter_row"
        }
    assert (
        sum("dk_points" in call.args[0].columns for call in store_spy.call_args_list)
        == 1
    )
    assert_rows_equal(train_df.select("hr_bd"), [(1.0,), (2.0,)])


def test_projections_prune_name_and_position_columns_before_staging(spark, tmp_path):
    with patch.object(workspace, "_store", wraps=workspace._store) as store_spy:
        projected_players(
            make_single_game_tables(spark, tmp_path),
            read_pages(spark, str(tmp_path)),
            RUN_DATE,
        )
    staged_columns = {
        name for call in store_spy.call_args_list for name in call.args[0].columns
    }
    assert "dk_salary" in staged_columns and not staged_columns & {
        "name_first_last",
        "team",
        "dk_pos",
        "fd_pos",
        "features",
    }
