"""Individual steps of the batter matrix and link audit pipelines, each applied to a full stored table.

Use these jobs to debug an unexpected value in the matrix by running one transformation or join in isolation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.baseball import (
    derive_venue,
    pitcher_hand_split,
    resolve_switch_hand,
)
from dugout.functions.dates import normalize_date
from dugout.functions.numbers import clean_numeric
from dugout.functions.text import invert_name, normalize_code
from dugout.functions.weather import encode_wind
from dugout.operators.casting import (
    select_numeric_columns,
    filter_valid_dates,
    with_date_column,
    with_string_key,
)
from dugout.operators.columns import (
    coalesce_ids,
    project_columns,
    suffix_columns,
    union_tagged,
)
from dugout.operators.features import with_null_targets, impute_mean, override_current
from dugout.operators.joins import (
    join_crosswalk,
    join_current_forecast,
    join_derived_key,
    join_labels,
    join_matching_side,
    join_overall_stats,
    join_role_crosswalk,
    join_split_stats,
)
from dugout.operators.ranking import sort_with_row_numbers
from dugout.operators.rows import (
    distinct_rows,
    filter_role,
    split_by_date,
    count_rows_by_stage,
)
from dugout.plans import job
from dugout.plans.games import read_hitter_rows
from dugout.plans.links import ID_SOURCES, pivot_unlinked_players, unlinked_players
from dugout.plans.matrix import LABEL_KEYS, build_feature_table, extract_game_outcomes
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    BATTING_SPLIT_STATS,
    ID_COLUMNS,
    POINT_TARGETS,
    SEASON_STATS,
    TARGETS,
    WEATHER,
)
from dugout.settings import RUN_DATE
from dugout.sources.tables import StoredTables, read_table

_GAME_KEYS = ("guru_id", "game_id")


def _read_hitter_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return project_columns(read_hitter_rows(spark, data_dir), [*_GAME_KEYS, *columns])


@job
def hitter_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the game feed to the hitter rows that the matrix is built from."""
    return filter_role(read_table(spark, data_dir, "player_games"))


@job
def hitter_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the matrix's identifier columns for each hitter row, leaving the feed's date unparsed."""
    return project_columns(
        read_hitter_rows(spark, data_dir),
        ID_COLUMNS,
        {"name_first_last": "name", "game_date": "raw_date"},
    )


@job
def game_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each hitter row's venue, identified by the home team's code."""
    return _read_hitter_columns(spark, data_dir, "team", "oppt", "h_a").withColumn(
        "venue", derive_venue()
    )


@job
def batting_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each hitter's batting side, resolving switch hitters by the pitcher's handedness."""
    return _read_hitter_columns(spark, data_dir, "hand", "oppt_pitch_hand").withColumn(
        "bat_hand", resolve_switch_hand()
    )


@job
def wind_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game's wind direction as a number."""
    return _read_hitter_columns(spark, data_dir, "w_dir").withColumn(
        "wind", encode_wind()
    )


@job
def park_side_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the one-letter join key for each park factor's batting side, in original and upper case."""
    sides = read_table(spark, data_dir, "park_factor").select("team", "side")
    return sides.withColumns(
        {
            "initial": normalize_code("side", width=1),
            "upper_initial": normalize_code("side", upper=True, width=1),
        }
    )


@job
def game_log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game log's raw date string and its parsed date."""
    logs = read_table(spark, data_dir, "fg_batters_daily").selectExpr(
        "fg_id", "game_date AS raw_date"
    )
    return logs.withColumn("game_date", normalize_date("raw_date"))


@job
def season_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the batters' season percentages and parse each string as a signed and an unsigned number."""
    season_stats = read_table(spark, data_dir, "fg_batters")
    unpivoted = season_stats.unpivot(
        "fg_id",
        [name for name in season_stats.columns if name.endswith("_perc")],
        "stat",
        "text",
    )
    return unpivoted.withColumns(
        {
            "value": clean_numeric("text"),
            "unsigned_value": clean_numeric("text", keep_sign=False),
        }
    )


@job
def batted_ball_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Statcast player names to the "First Last" format used by the other providers."""
    batted_balls = read_table(spark, data_dir, "statcast_batters")
    return batted_balls.select(
        "mlb_id", "name", invert_name("name").alias("name_first_last")
    )


@job
def suffixed_batted_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the matrix's ``_sc`` suffix to the Statcast batted-ball columns."""
    return suffix_columns(read_table(spark, data_dir, "statcast_batters"), "_sc")


@job
def crosswalk_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both crosswalk IDs to strings so they can join to tables with any inferred key type."""
    return with_string_key(
        with_string_key(read_table(spark, data_dir, "player_link"), "mlb_id"), "fg_id"
    )


@job
def hand_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the batters' splits against left- and right-handed pitchers, tagged with the feed's handedness code."""
    splits = read_table(spark, data_dir, "fg_batter_splits")
    splits_by_hand = {
        "L": splits.filter("split = 'lhp'"),
        "R": splits.filter("split = 'rhp'"),
    }
    return union_tagged(splits_by_hand, "oppt_pitch_hand").drop("split")


@job
def games_with_batter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hitter rows to the player crosswalk on the batter's ID."""
    games = _read_hitter_columns(
        spark, data_dir, "mlb_id", "game_date", "oppt_pitch_hand"
    )
    return join_crosswalk(
        with_date_column(games), read_table(spark, data_dir, "player_link"), "mlb_id"
    )


@job
def games_with_pitcher_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hitter rows to the player crosswalk on the opposing starter's ID."""
    crosswalk = read_table(spark, data_dir, "player_link")
    return join_role_crosswalk(
        _read_hitter_columns(spark, data_dir, "oppt_pitch_mlb_id"),
        crosswalk,
        "oppt_pitch_mlb_id",
        "mlb_id",
        "_pl",
    )


@job
def games_with_venue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the venue's park factor and weather forecast join keys to each hitter row."""
    games = with_date_column(
        _read_hitter_columns(
            spark,
            data_dir,
            "game_date",
            "team",
            "oppt",
            "h_a",
            "hand",
            "oppt_pitch_hand",
            *WEATHER,
        )
    )
    return join_derived_key(
        games, read_table(spark, data_dir, "team_link"), "team_guru", derive_venue()
    )


@job
def games_with_batted_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hitter rows to the batter's Statcast batted-ball stats."""
    batted_balls = select_numeric_columns(
        read_table(spark, data_dir, "statcast_batters"), ["mlb_id"], BATTED_BALL_STATS
    )
    return join_overall_stats(
        _read_hitter_columns(spark, data_dir, "mlb_id"), batted_balls, "mlb_id", "_sc"
    )


@job
def games_with_hand_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hitter rows, via the crosswalk, to the batter's split for the starter's handedness."""
    splits = select_numeric_columns(
        read_table(spark, data_dir, "fg_batter_splits"),
        ["fg_id", "split"],
        BATTING_SPLIT_STATS,
    )
    return join_split_stats(
        games_with_batter_links(spark, data_dir),
        splits,
        "fg_id",
        pitcher_hand_split(),
        "_bh",
    )


@job
def games_with_park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join hitter rows to the park factors for their batting side."""
    games = games_with_venue_links(spark, data_dir)
    factors = read_table(spark, data_dir, "park_factor")
    return join_matching_side(
        games, factors, "team_park", "team", resolve_switch_hand(), "_pf"
    )


@job
def games_with_forecasts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Left join hitter rows to their venue's first forecast for the run date."""
    forecast_columns = ["game_time", *WEATHER]
    forecasts = with_date_column(
        read_table(spark, data_dir, "weather_today"), "today"
    ).select("team", "today", *forecast_columns)
    games = games_with_venue_links(spark, data_dir)
    return join_current_forecast(
        games, forecasts, "team_weather", "team", run_date, forecast_columns, "_wt"
    )


@job
def games_with_effective_weather(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Resolve each hitter row's weather features: the forecast on the run date, recorded weather otherwise."""
    games = games_with_forecasts(spark, data_dir, run_date)
    return override_current(
        games, "game_date", run_date, {name: f"{name}_wt" for name in WEATHER}
    )


@job
def games_with_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join hitter rows to the box score counts in the batter's same-day game logs."""
    outcomes = extract_game_outcomes(StoredTables(spark, data_dir))
    return join_labels(
        games_with_batter_links(spark, data_dir), outcomes, LABEL_KEYS, "_bd"
    )


@job
def games_by_dataset(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Tag each hitter row as ``valid`` if it falls on the run date and ``train`` otherwise."""
    train, valid = split_by_date(
        with_date_column(_read_hitter_columns(spark, data_dir, "game_date")),
        "game_date",
        run_date,
    )
    return union_tagged({"train": train, "valid": valid}, "dataset")


@job
def games_to_score(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run date's hitter rows with all targets set to null, even if an early result is available."""
    games = filter_valid_dates(
        _read_hitter_columns(spark, data_dir, "game_date", *POINT_TARGETS)
    )
    return with_null_targets(split_by_date(games, "game_date", run_date)[1], TARGETS)


@job
def filled_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the batters' season features with the mean across all batters."""
    season_stats = select_numeric_columns(
        read_table(spark, data_dir, "fg_batters"), ["fg_id", "name"], SEASON_STATS
    )
    return impute_mean(season_stats, SEASON_STATS)


@job
def distinct_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the game logs."""
    return distinct_rows(read_table(spark, data_dir, "fg_batters_daily"))


@job
def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return count_rows_by_stage(dict(StoredTables(spark, data_dir)))


@job
def unlinked_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's distinct unlinked players, before pivoting by name."""
    return union_tagged(
        unlinked_players(StoredTables(spark, data_dir)), "provider"
    ).distinct()


@job
def unlinked_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the unlinked players by name, with one ID column per provider."""
    return pivot_unlinked_players(StoredTables(spark, data_dir))


@job
def unlinked_with_best_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the pivoted unlinked players' provider IDs into the IDs that the audit would report."""
    return coalesce_ids(unlinked_by_name(spark, data_dir), ID_SOURCES)


@job
def crosswalk_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the crosswalk in the audit's order and add row numbers, for side-by-side comparison."""
    sort_columns = ["dk_name", "mlb_id", "fg_id"]
    return sort_with_row_numbers(
        read_table(spark, data_dir, "player_link").select(*sort_columns), sort_columns
    )


@job
def unsigned_batter_matrix(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the legacy version of the matrix, which strips minus signs and joins every stored forecast."""
    train, valid = build_feature_table(
        StoredTables(spark, data_dir), run_date, keep_sign=False, current_only=False
    )
    return union_tagged({"train": train, "valid": valid}, "dataset")
