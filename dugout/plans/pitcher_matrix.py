"""Build the pitcher feature matrix: one row per start, with pitcher, opponent and park features."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, substring_index

from dugout.functions.baseball import derive_venue, home_away_split, pitcher_hand_split
from dugout.operators.casting import select_numeric_columns, filter_valid_dates
from dugout.operators.columns import (
    project_columns,
    aggregate_by,
    union_all,
    with_expressions,
)
from dugout.operators.features import with_null_targets, impute_mean
from dugout.operators.joins import (
    join_derived_key,
    join_split_stats,
    join_lookup,
    allow_skew_split,
)
from dugout.operators.rows import filter_role, split_by_date
from dugout.plans import job
from dugout.plans.games import distinct_id_pairs, park_factors_by_venue
from dugout.plans.matrix import store_matrix
from dugout.settings import RUN_DATE
from dugout.sources.landing import Landing, open_landing
from dugout.sources.page_index import newest_pages
from dugout.sources.records import parse_pages
from dugout.sources.registry import TEAM_SPLITS, select_sources
from dugout.sources.tables import StoredTables, Tables
from dugout.workspace import stage

_SEASON_STATS = ("swstr_perc", "contact_perc", "gb_perc", "hard_perc", "wfb_c")
_SIDE_STATS = ("w_oba", "k_perc")
_VENUE_STATS = ("fip", "whip")
_OPPONENT_STATS = ("w_oba", "k_perc", "iso")
_PARK_STATS = ("hr_factor", "runs_factor")

_STATS_BY_SUFFIX = {
    "_p": _SEASON_STATS,
    "_lhb": _SIDE_STATS,
    "_rhb": _SIDE_STATS,
    "_ha": _VENUE_STATS,
    "_opp": _OPPONENT_STATS,
    "_pf": _PARK_STATS,
}

PITCHER_ID_COLUMNS = (
    "mlb_id",
    "name_first_last",
    "team",
    "oppt",
    "game_date",
    "dk_salary",
    "fd_salary",
)
PITCHER_FEATURES = tuple(
    name + suffix for suffix, names in _STATS_BY_SUFFIX.items() for name in names
)
PITCHER_TARGETS = ("ip", "dk_points", "fd_points")


def _mean_by_key(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Average each expression in ``exprs`` to one row per key, so joining the result never duplicates a start."""
    return allow_skew_split(
        aggregate_by(df, keys, **{name: f"avg({sql})" for name, sql in exprs.items()})
    )


def _pitcher_features(tables: Tables) -> DataFrame:
    """Return season rates per ``mlb_id``, with split rates pivoted into one column per stat and split."""
    seasons = select_numeric_columns(tables["fg_pitchers"], ["fg_id"], _SEASON_STATS)
    splits = select_numeric_columns(
        tables["fg_pitcher_splits"], ["fg_id", "split"], [*_SIDE_STATS, *_VENUE_STATS]
    )
    stats_by_split = {
        "lhb": _SIDE_STATS,
        "rhb": _SIDE_STATS,
        "home": _VENUE_STATS,
        "away": _VENUE_STATS,
    }
    feature_exprs = {f"{name}_p": name for name in _SEASON_STATS}
    for split, names in stats_by_split.items():
        feature_exprs |= {
            f"{name}_{split}": f"if(split = '{split}', {name}, NULL)" for name in names
        }
    return _mean_by_key(
        union_all([seasons, splits]).join(
            distinct_id_pairs(tables["player_link"]), "fg_id"
        ),
        ["mlb_id"],
        feature_exprs,
    )


def _opponent_features(landing: Landing) -> DataFrame:
    """Return batting stats per team code and pitcher handedness, from the latest team exports."""
    sources = select_sources(*TEAM_SPLITS)
    exports = parse_pages(
        newest_pages(landing, sources), sources, ["team", *_OPPONENT_STATS]
    )
    team_splits = exports.withColumns(
        {"oppt": lower("team"), "split": substring_index("table_name", "_", -1)}
    )
    return _mean_by_key(
        team_splits, ["oppt", "split"], {name: name for name in _OPPONENT_STATS}
    )


def _park_features(tables: Tables) -> DataFrame:
    """Return park factors per venue, averaged over both batting sides."""
    return _mean_by_key(
        park_factors_by_venue(tables),
        ["venue"],
        {f"{name}_pf": name for name in _PARK_STATS},
    )


def build_pitcher_datasets(
    tables: Tables, landing: Landing, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Build the (train, valid) datasets of pitcher starts, with missing features mean-imputed."""
    starts = filter_valid_dates(
        filter_role(tables["player_games"], value="P").filter("gs = 1")
    )
    starts = join_derived_key(starts, _park_features(tables), "venue", derive_venue())
    starts = join_split_stats(
        starts, _opponent_features(landing), "oppt", pitcher_hand_split("hand"), "_opp"
    )
    starts = join_lookup(
        starts, _pitcher_features(tables), {"mlb_id": "mlb_id"}
    ).withColumn("venue_split", home_away_split())
    home_away_template = (
        "CASE venue_split WHEN 'home' THEN {0}_home WHEN 'away' THEN {0}_away END"
    )
    starts = with_expressions(
        starts, {f"{name}_ha": home_away_template.format(name) for name in _VENUE_STATS}
    )

    merged = stage(
        project_columns(
            starts, [*PITCHER_ID_COLUMNS, *PITCHER_FEATURES, *PITCHER_TARGETS]
        )
    )
    train, valid = split_by_date(
        impute_mean(merged, PITCHER_FEATURES), "game_date", run_date
    )
    return train, with_null_targets(valid, PITCHER_TARGETS)


@job
def build_pitcher_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the training and scoring datasets for starting pitchers and write both as snapshots for the run date."""
    train, valid = build_pitcher_datasets(
        StoredTables(spark, data_dir), open_landing(spark, data_dir), run_date
    )
    return store_matrix(train, valid, output_dir, "pitchers", run_date)
