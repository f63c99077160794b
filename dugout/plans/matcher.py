"""Cross-provider player record linkage, using a model trained on the crosswalk's known links.

The *league* source identifies players by ``mlb_id`` and the *stats* source by ``fg_id``. Player profiles in each
source consist of name, club, role and games played. Blocking keys generate candidate pairs, and a logistic
regression scores the similarity of the two profiles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_replace, substring_index

from dugout.functions.text import fold_name, invert_name, trim
from dugout.operators.casting import with_date_column
from dugout.operators.columns import (
    project_columns,
    aggregate_by,
    union_all,
    union_tagged,
)
from dugout.operators.fuzzy import find_fuzzy_matches
from dugout.operators.linking import mark_mutual_best, find_candidate_pairs
from dugout.operators.regression import chance, fit_logistic
from dugout.operators.rows import filter_not_null
from dugout.operators.vectors import vector_sql
from dugout.plans import job
from dugout.plans.games import distinct_id_pairs
from dugout.sources.tables import StoredTables, Tables
from dugout.workspace import stage

_IDS = ("mlb_id", "fg_id")
_MAX_EDIT_DISTANCE = 2

# Placeholder that the stats provider uses as the team of a traded player.
_MULTI_TEAM_MARKER = "- - -"

# Each blocking key is a combination of profile columns. The keys range from coarse to fine.
_BLOCKING_KEYS = (
    ("spelling",),
    ("spelling", "club"),
    ("spelling", "club", "is_pitcher"),
    ("spelling", "club", "games"),
    ("first_name", "club"),
    ("last_name", "club"),
    ("games", "club"),
)

# Players in the same block are disambiguated by a single game or, in large blocks, by a sequence of games. A game
# missing from one source only affects the sequences that contain it.
_GAME_SEQUENCE_LENGTHS = (1, 2, 4, 8, 16)

_MATCH_FEATURES = {
    "name_similarity": """
        1 - levenshtein(league.spelling, stats.spelling) / greatest(length(league.spelling), length(stats.spelling))
    """,
    "same_club": "int(league.club = stats.club)",
    "other_club": "int(league.club != stats.club)",
    "same_role": "int(league.is_pitcher = stats.is_pitcher)",
    "shared_games": """
        array_size(array_intersect(league.games, stats.games)) / array_size(array_union(league.games, stats.games))
    """,
    "both_have_games": "int(league.games IS NOT NULL AND stats.games IS NOT NULL)",
}


def _union_player_records(tables: Tables) -> DataFrame:
    """Union the player records from all providers. Each row carries only its own source's ID."""
    feed = with_date_column(tables["player_games"])
    logs = with_date_column(tables["fg_batters_daily"])
    source_dfs = [
        feed.selectExpr(
            "mlb_id",
            "name_first_last AS name",
            "team",
            "p_h = 'P' AS is_pitcher",
            "game_date",
            "pa",
        ),
        tables["statcast_batters"].select(
            "mlb_id", invert_name("name").alias("name"), F.expr("false AS is_pitcher")
        ),
        logs.selectExpr(
            "fg_id", "name", "team", "false AS is_pitcher", "game_date", "pa"
        ),
        tables["fg_batters"].selectExpr("fg_id", "name", "team", "false AS is_pitcher"),
        tables["fg_pitchers"].selectExpr("fg_id", "name", "team", "true AS is_pitcher"),
    ]
    return union_all(source_dfs).filter("mlb_id IS NOT NULL OR fg_id IS NOT NULL")


def build_player_profiles(tables: Tables) -> DataFrame:
    """Return one row per ID in either source, with its most frequent name, club and role, and its ``games``.

    Each game is a hash of the date and plate appearances, so the array size is bounded by the number of dates.
    """
    records = _union_player_records(tables).withColumn(
        "club", F.expr(f"nullif(lower(team), '{_MULTI_TEAM_MARKER}')")
    )
    variant_counts = aggregate_by(
        records, [*_IDS, "name", "club", "is_pitcher"], mentions="count(*)"
    )
    daily_pa = aggregate_by(
        filter_not_null(records, "game_date", "pa"), [*_IDS, "game_date"], pa="max(pa)"
    )
    profiles = aggregate_by(
        union_all([variant_counts, daily_pa]),
        _IDS,
        usual="max(struct(mentions, name, club, is_pitcher))",
        games="sort_array(collect_list(xxhash64(game_date, pa)) FILTER (WHERE pa IS NOT NULL))",
    ).selectExpr(
        *_IDS,
        "usual.name",
        "usual.club",
        "usual.is_pitcher",
        "if(size(games) > 0, games, NULL) AS games",
    )
    name_parts = {
        "spelling": col("name"),
        "first_name": substring_index(trim("name"), " ", 1),
        "last_name": regexp_replace(trim("name"), r"\A\S+", ""),
    }
    return profiles.withColumns(
        {part: nullif(fold_name(expr), lit("")) for part, expr in name_parts.items()}
    )


def _explode_blocking_keys(profiles: DataFrame, id_column: str) -> DataFrame:
    def blocking_key_sql(columns: tuple[str, ...]) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"if({all_not_null}, xxhash64({_BLOCKING_KEYS.index(columns)}, {', '.join(columns)}), NULL)"

    return filter_not_null(
        profiles.selectExpr(
            id_column,
            "games",
            f"explode(array({', '.join(map(blocking_key_sql, _BLOCKING_KEYS))})) AS clue",
        ),
        "clue",
    )


def _refine_blocks_by_games(
    profiles: DataFrame, id_column: str, ambiguous_blocks: DataFrame
) -> DataFrame:
    """Split each ambiguous block by generating a finer blocking key for each sequence of a player's games."""
    members = _explode_blocking_keys(profiles, id_column).join(
        ambiguous_blocks, [id_column, "clue"], "left_semi"
    )
    with_lengths = members.selectExpr(
        "*", f"explode(array{_GAME_SEQUENCE_LENGTHS}) AS run"
    )
    return with_lengths.selectExpr(
        id_column,
        "explode(transform(games, (game, i) -> xxhash64(clue, slice(games, i + 1, run)))) clue",
    )


def generate_candidate_pairs(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate ID pairs, with both names and their match features, and the IDs in ambiguous blocks.

    A block is ambiguous when several players in each source share its key. It only yields the pairs that can be
    disambiguated by a sequence of games.
    """
    league, stats = (filter_not_null(profiles, key) for key in _IDS)
    # Alias each league player to every similar name in the stats source, even one that another player already has.
    league_names, stats_names = (
        filter_not_null(df, "spelling").select("spelling") for df in (league, stats)
    )
    fuzzy_matches = find_fuzzy_matches(
        league_names, stats_names.toDF("alias"), _MAX_EDIT_DISTANCE
    ).filter("distance > 0")
    aliases = stage(
        league.join(fuzzy_matches, "spelling").withColumn("spelling", col("alias"))
    )
    sources = dict(zip(_IDS, (union_all([league, aliases]), stats), strict=True))
    coarse_pairs, ambiguous_blocks = find_candidate_pairs(
        *[_explode_blocking_keys(df, key).drop("games") for key, df in sources.items()]
    )
    refined_pairs, _ = find_candidate_pairs(
        *[
            _refine_blocks_by_games(df, key, ambiguous_blocks)
            for key, df in sources.items()
        ]
    )
    pairs = coarse_pairs.union(refined_pairs).distinct()
    enriched = pairs.join(
        league.selectExpr("mlb_id", "struct(*) AS league"), "mlb_id"
    ).join(stats.selectExpr("fg_id", "struct(*) AS stats"), "fg_id")
    feature_exprs = [
        f"coalesce(double({sql}), 0D) AS {name}"
        for name, sql in _MATCH_FEATURES.items()
    ]
    return (
        enriched.selectExpr(
            *_IDS, "league.name AS mlb_name", "stats.name AS fg_name", *feature_exprs
        ),
        ambiguous_blocks,
    )


def _unresolved_players(
    profiles: DataFrame, candidate_ids: DataFrame, resolved_ids: DataFrame
) -> DataFrame:
    """Return one row per candidate ID that has no link or match, with the player name from its own source."""
    return union_all(
        profiles.join(candidate_ids, key, "left_semi")
        .join(resolved_ids, key, "left_anti")
        .selectExpr(key, f"name AS {name_column}")
        for key, name_column in zip(_IDS, ("mlb_name", "fg_name"), strict=True)
    )


def match_players(tables: Tables, min_probability: float = 0.5) -> DataFrame:
    """Return one-to-one matches among IDs without a complete crosswalk row, plus the IDs that remain undecided."""
    known_links = distinct_id_pairs(filter_not_null(tables["player_link"], "dk_name"))
    profiles = stage(build_player_profiles(tables))
    pairs, ambiguous_blocks = generate_candidate_pairs(profiles)
    pairs = pairs.join(known_links.withColumn("is_link", lit(True)), list(_IDS), "left")
    for key in _IDS:
        pairs = pairs.join(
            known_links.selectExpr(key, f"true AS has_{key}").distinct(), key, "left"
        )
    pairs = stage(pairs).selectExpr("*", f"{vector_sql(_MATCH_FEATURES)} AS features")

    # If either ID is already linked, the crosswalk provides the ground-truth label for the pair.
    is_labelled = F.expr("(has_mlb_id OR has_fg_id) IS TRUE")
    model = fit_logistic(
        pairs.filter(is_labelled), list(_MATCH_FEATURES), "is_link", penalty=0.001
    )
    scored = pairs.filter(~is_labelled).withColumn(
        "probability", chance(model) if model else lit(0.0)
    )
    likely_pairs = scored.filter(col("probability") >= min_probability)
    likely_pairs = stage(
        project_columns(
            likely_pairs,
            [*_IDS, "mlb_name", "fg_name", *_MATCH_FEATURES, "probability"],
        )
    )
    matches = stage(
        mark_mutual_best(likely_pairs, _IDS, "-probability")
        .filter("is_best")
        .drop("is_best")
    )
    undecided = _unresolved_players(
        profiles,
        union_all([ambiguous_blocks, likely_pairs]),
        union_all([known_links, matches]),
    )
    return union_tagged({"matched": matches, "undecided": undecided}, "status")


@job
def learn_player_matcher(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Match unlinked players across providers by name, club and games played, using a model trained on known links.

    Rows with ``status`` ``matched`` are proposed crosswalk entries, with their match features and ``probability``.
    Rows with ``status`` ``undecided`` hold a single ID and need manual review: several players in the other source
    could match, and their games do not disambiguate them.
    """
    return match_players(StoredTables(spark, data_dir), min_probability)
