"""Enrich hitter games with player IDs, batter and pitcher statistics, park factors and weather.

The helper functions are the steps that build the batter feature matrix. The jobs below them expose each
step's result separately.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.baseball import (
    batter_hand_split,
    home_away_split,
    pitcher_hand_split,
)
from dugout.functions.weather import encode_wind
from dugout.operators.casting import (
    select_numeric_columns,
    filter_valid_dates,
    with_date_column,
)
from dugout.operators.columns import project_columns, suffix_columns
from dugout.operators.features import impute_mean, override_current
from dugout.operators.joins import (
    join_crosswalk,
    join_current_forecast,
    join_matching_side,
    join_null_safe,
    join_overall_stats,
    join_role_crosswalk,
    join_split_stats,
    join_lookup,
    prevent_broadcast,
)
from dugout.operators.rows import distinct_rows
from dugout.operators.vectors import pack_numbers, unpack_vector
from dugout.plans import job
from dugout.plans.games import read_hitter_rows, distinct_id_pairs, with_venue_and_hand
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    PARK_FACTORS,
    PITCHING_SPLIT_STATS,
    SEASON_STATS,
    WEATHER,
)
from dugout.settings import RUN_DATE
from dugout.sources.tables import StoredTables, Tables, read_table
from dugout.workspace import stage, stage_all

BATTER_SPLIT_KEYS = ("mlb_id", "hand_split", "venue_split")
PITCHER_SPLIT_KEYS = ("oppt_pitch_mlb_id", "side_split")

_PLATOON_STATS = ("w_oba", "k_perc", "bb_perc")


def with_split_keys(games: DataFrame) -> DataFrame:
    """Add ``venue``, ``bat_hand`` and the three split join keys to each hitter row."""
    return with_venue_and_hand(games).withColumns(
        {
            "hand_split": pitcher_hand_split(),
            "venue_split": home_away_split(),
            "side_split": batter_hand_split(),
        }
    )


def _pack_split_stats(
    df: DataFrame, split_names: tuple[str, str], stats: Sequence[str], keep_sign: bool
) -> DataFrame:
    return prevent_broadcast(
        pack_numbers(
            df.filter(f"split IN {split_names}"), ["fg_id", "split"], stats, keep_sign
        )
    )


def batter_situations(
    games: DataFrame, tables: Tables, stats: Sequence[str], keep_sign: bool = True
) -> DataFrame:
    """Look up ``fg_id`` and the ``stats_bh`` and ``stats_ha`` vectors per distinct ``BATTER_SPLIT_KEYS`` in ``games``.

    Each batter has only a few key combinations regardless of game count. Joining on the distinct keys avoids
    skew from frequent players, and the games then need a single join instead of one per table.
    """
    crosswalk = prevent_broadcast(tables["player_link"].select("mlb_id", "fg_id"))
    splits = tables["fg_batter_splits"]
    batters = join_crosswalk(
        distinct_rows(games, *BATTER_SPLIT_KEYS), crosswalk, "mlb_id"
    )
    batters = join_split_stats(
        batters,
        _pack_split_stats(splits, ("lhp", "rhp"), stats, keep_sign),
        "fg_id",
        "hand_split",
        "_bh",
    )
    return join_split_stats(
        batters,
        _pack_split_stats(splits, ("home", "away"), stats, keep_sign),
        "fg_id",
        "venue_split",
        "_ha",
    )


def pitcher_situations(
    games: DataFrame, tables: Tables, stats: Sequence[str], keep_sign: bool = True
) -> DataFrame:
    """Look up the starter's ``stats_ph`` vector against the batting side per distinct ``PITCHER_SPLIT_KEYS`` in ``games``."""
    crosswalk = prevent_broadcast(tables["player_link"].select("mlb_id", "fg_id"))
    pitchers = join_role_crosswalk(
        distinct_rows(games, *PITCHER_SPLIT_KEYS),
        crosswalk,
        "oppt_pitch_mlb_id",
        "mlb_id",
        "_pl",
    )
    splits = _pack_split_stats(
        tables["fg_pitcher_splits"], ("lhb", "rhb"), stats, keep_sign
    )
    return join_split_stats(
        pitchers, splits, "fg_id", "side_split", "_ph", foreign_key="fg_id_pl"
    )


def join_player_stats(
    games: DataFrame,
    batters: DataFrame,
    pitchers: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join the staged batter and pitcher split statistics to the games.

    ``transform`` runs between the two joins, so it can use batter columns before pitcher statistics widen the rows.
    """
    with_batter = join_null_safe(games, batters, BATTER_SPLIT_KEYS, "left")
    return join_null_safe(
        transform(with_batter) if transform else with_batter,
        pitchers,
        PITCHER_SPLIT_KEYS,
        "left",
    )


def venue_sides(tables: Tables, run_date: date, current_only: bool = True) -> DataFrame:
    """Return park factors (_pf) and the day's first forecast (_wt) for each venue and batting ``side``."""
    forecasts = with_date_column(tables["weather_today"], "today")
    order_by = ["game_time", *WEATHER]
    venues = join_current_forecast(
        tables["team_link"],
        forecasts,
        "team_weather",
        "team",
        run_date,
        order_by,
        "_wt",
        current_only,
    )
    park_factors = suffix_columns(tables["park_factor"], "_pf", keep=["side"])
    # Without staging, the planner estimates this join as larger than the games and broadcasts the games instead.
    return stage(
        join_lookup(venues, park_factors, {"team_pf": "team_park"}, how="inner")
    )


def join_park_and_weather(
    games: DataFrame, venue_lookup: DataFrame, run_date: date
) -> DataFrame:
    """Join the output of ``venue_sides`` to the games, dropping unmatched games.

    Games on ``run_date`` have not been played yet, so their weather is replaced with the forecast.
    """
    joined_df = join_matching_side(
        games, venue_lookup, "venue", "team_guru", "bat_hand"
    )
    return override_current(
        joined_df, "game_date", run_date, {name: f"{name}_wt" for name in WEATHER}
    )


@job
def link_batters_and_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the statistics provider's IDs for the batter and the opposing starter (_pl) to each hitter game."""
    crosswalk = read_table(spark, data_dir, "player_link")
    batters = join_crosswalk(read_hitter_rows(spark, data_dir), crosswalk, "mlb_id")
    return join_role_crosswalk(
        batters, crosswalk, "oppt_pitch_mlb_id", "mlb_id", "_pl"
    ).select(
        "guru_id",
        "game_id",
        "mlb_id",
        "fg_id",
        "dk_name",
        "oppt_pitch_mlb_id",
        "fg_id_pl",
        "dk_name_pl",
    )


@job
def batter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each batter's season statistics (_b) with Statcast batted-ball metrics (_sc)."""
    tables = StoredTables(spark, data_dir)
    id_columns = ["fg_id", "name"]
    season_stats = suffix_columns(
        select_numeric_columns(tables["fg_batters"], id_columns, SEASON_STATS),
        "_b",
        keep=id_columns,
    )
    linked_df = join_crosswalk(
        season_stats, distinct_id_pairs(tables["player_link"]), "fg_id"
    )
    batted_balls = select_numeric_columns(
        tables["statcast_batters"], ["mlb_id"], BATTED_BALL_STATS
    )
    profiles = join_overall_stats(linked_df, batted_balls, "mlb_id", "_sc")
    return profiles.selectExpr(*id_columns, "mlb_id", "* EXCEPT (fg_id, name, mlb_id)")


@job
def platoon_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the batter's and the opposing starter's rates for the matching splits to each hitter game."""
    tables = StoredTables(spark, data_dir)
    games = with_split_keys(read_hitter_rows(spark, data_dir))
    batters, pitchers = stage_all(
        batter_situations(games, tables, _PLATOON_STATS),
        pitcher_situations(games, tables, _PLATOON_STATS),
    )
    matchups = join_player_stats(games, batters, pitchers)
    vectors = {
        f"stats{suffix}": [name + suffix for name in _PLATOON_STATS]
        for suffix in ("_bh", "_ha", "_ph")
    }
    matchups = project_columns(
        matchups,
        ["guru_id", "game_id", "mlb_id", "oppt_pitch_hand", "bat_hand", *vectors],
    )
    for vector, names in vectors.items():
        matchups = unpack_vector(matchups, vector, names)
    return matchups


@job
def park_and_weather_context(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add park factors for the batting side and the weather (forecast on ``run_date``) to each hitter game."""
    games = with_venue_and_hand(filter_valid_dates(read_hitter_rows(spark, data_dir)))
    venue_lookup = venue_sides(StoredTables(spark, data_dir), run_date)
    enriched_df = join_park_and_weather(games, venue_lookup, run_date).withColumn(
        "wind", encode_wind()
    )
    factor_renames = {f"{name}_pf": name for name in PARK_FACTORS}
    game_columns = [
        "guru_id",
        "game_id",
        "mlb_id",
        "game_date",
        "venue",
        "team_park",
        "bat_hand",
    ]
    return project_columns(
        enriched_df, [*game_columns, *factor_renames, *WEATHER, "wind"], factor_renames
    )


@job
def impute_pitcher_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pitcher split rates as numbers and impute nulls with the column mean, counting them per row in ``gaps``."""
    splits = read_table(spark, data_dir, "fg_pitcher_splits")
    numeric_df = select_numeric_columns(
        splits, ["split", "fg_id", "name"], PITCHING_SPLIT_STATS
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in PITCHING_SPLIT_STATS)
    return impute_mean(
        numeric_df.selectExpr("*", f"{null_count_sql} AS gaps"), PITCHING_SPLIT_STATS
    )
