"""Audit and repair the manually maintained ID crosswalks that all cross-provider joins depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from dugout import workspace
from dugout.functions.baseball import derive_venue
from dugout.functions.text import fold_name, invert_name
from dugout.operators.columns import coalesce_ids, aggregate_by, union_all
from dugout.operators.fuzzy import find_fuzzy_matches
from dugout.operators.graph import connected_components
from dugout.operators.joins import join_lookup, allow_skew_split
from dugout.operators.linking import find_unlinked, mark_mutual_best, outer_join_by_name
from dugout.operators.ranking import sort_with_row_numbers
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.games import distinct_id_pairs, park_factors_by_venue
from dugout.sources.storage import write_current
from dugout.sources.tables import StoredTables, Tables, read_table

# Maps each ID column to the providers that can supply it, in priority order.
ID_SOURCES = {"mlb_id": ("feed", "batted_balls"), "fg_id": ("batters", "pitchers")}

_LINK_COLUMNS = ("dk_name", "mlb_id", "fg_id")


def unlinked_players(tables: Tables) -> dict[str, DataFrame]:
    """Return the ``name`` and ID of players not linked in the crosswalk, keyed by provider."""
    player_link = tables["player_link"]
    players_by_provider = {
        "feed": tables["player_games"]
        .selectExpr("name_first_last AS name", "mlb_id")
        .distinct(),
        "batted_balls": tables["statcast_batters"].select(
            invert_name("name").alias("name"), "mlb_id"
        ),
        "batters": tables["fg_batters"].select("name", "fg_id"),
        "pitchers": tables["fg_pitchers"].select("name", "fg_id"),
    }
    return {
        provider: find_unlinked(
            players_by_provider[provider], player_link, id_column, "dk_name"
        )
        for id_column, providers in ID_SOURCES.items()
        for provider in providers
    }


def pivot_unlinked_players(tables: Tables) -> DataFrame:
    """Outer join unlinked players on ``dk_name``, with one ID column per provider. Duplicate names fan out."""
    provider_dfs = [
        df.toDF("dk_name", provider)
        for provider, df in unlinked_players(tables).items()
    ]
    return outer_join_by_name(provider_dfs, "dk_name")


def audit_links(tables: Tables) -> DataFrame:
    """Build a numbered report of unlinked players, with the highest-priority ID of each type found for each name."""
    candidates = coalesce_ids(pivot_unlinked_players(tables), ID_SOURCES)
    # Provider IDs only break ties, so that a large group of identical report rows can span partitions.
    tie_breakers = [
        provider for providers in ID_SOURCES.values() for provider in providers
    ]
    return sort_with_row_numbers(candidates, [*_LINK_COLUMNS, *tie_breakers]).select(
        "line_no", *_LINK_COLUMNS
    )


@job
def audit_player_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players not linked in the crosswalk and their known IDs, sorted by name."""
    return audit_links(StoredTables(spark, data_dir))


def _unambiguous_link_candidates(tables: Tables) -> DataFrame:
    """Return link candidates whose name and IDs are all non-null and unique among the candidates."""
    candidates = workspace.stage(
        coalesce_ids(pivot_unlinked_players(tables), ID_SOURCES).select(*_LINK_COLUMNS)
    )
    unambiguous = candidates
    for column in _LINK_COLUMNS:
        unique_values = aggregate_by(candidates, [column], findings="count(*)").filter(
            "findings = 1"
        )
        unambiguous = unambiguous.join(
            allow_skew_split(unique_values), column, "left_semi"
        )
    return unambiguous


@job
def repair_player_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert unambiguous link candidates into the crosswalk and return the full table with each row's ``action``.

    Nulls are filled and new players are inserted; existing values are never overwritten or deleted. The result
    replaces ``<output_dir>/player_link``. The crosswalk is edited manually, so every run starts from the copy in
    ``data_dir``.
    """
    tables = StoredTables(spark, data_dir)
    player_link = tables["player_link"]
    repairs = _unambiguous_link_candidates(tables)

    is_updated = "fg_id_new IS NOT NULL AND (fg_id IS NULL OR dk_name IS NULL)"
    existing = join_lookup(
        player_link, repairs, {"mlb_id": "mlb_id"}, "_new"
    ).selectExpr(
        "mlb_id",
        "coalesce(fg_id, fg_id_new) AS fg_id",
        "coalesce(dk_name, dk_name_new) AS dk_name",
        f"if({is_updated}, 'updated', 'kept') AS action",
    )
    inserted = repairs.join(player_link, "mlb_id", "left_anti").selectExpr(
        "*", "'inserted' AS action"
    )
    output_root = output_dir or workspace.new_scratch_dir(spark, "links")
    return write_current(union_all([existing, inserted]), output_root, "player_link")


@job
def suggest_links_by_name(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest links between unlinked IDs whose names are within an edit distance of ``max_distance``.

    Matching ignores case, accents, spaces and punctuation. ``is_best`` flags a pair that is strictly closer
    than every other pair containing either ID.
    """
    unlinked = union_all(unlinked_players(StoredTables(spark, data_dir)).values())
    names = workspace.stage(
        unlinked.withColumn("name", fold_name("name")).distinct()
    ).filter("name != ''")
    mlb_names = filter_not_null(names, "mlb_id").selectExpr(
        "name AS league_name", "mlb_id"
    )
    fg_names = filter_not_null(names, "fg_id").selectExpr("name AS stats_name", "fg_id")
    fuzzy_matches = find_fuzzy_matches(
        mlb_names.select("league_name"), fg_names.select("stats_name"), max_distance
    )
    matches_with_ids = fuzzy_matches.join(mlb_names, "league_name").join(
        fg_names, "stats_name"
    )
    pairs = workspace.stage(
        aggregate_by(matches_with_ids, ["mlb_id", "fg_id"], distance="min(distance)")
    )
    return mark_mutual_best(pairs, ["mlb_id", "fg_id"], "distance")


@job
def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crosswalk IDs into connected components. ``tangled`` flags clusters with more than one ``mlb_id``."""
    player_link = read_table(spark, data_dir, "player_link")
    # Represent each fg_id by its minimum mlb_id, so that only conflicting links create edges between nodes.
    fg_nodes = allow_skew_split(
        aggregate_by(
            filter_not_null(player_link, "fg_id"), ["fg_id"], node="min(mlb_id)"
        )
    )
    components = connected_components(
        distinct_id_pairs(player_link).join(fg_nodes, "fg_id").select("mlb_id", "node")
    )
    mlb_ids = filter_not_null(player_link, "mlb_id").select("mlb_id").distinct()
    all_ids = union_all(
        [
            mlb_ids.selectExpr(
                "'mlb' AS id_kind", "string(mlb_id) AS provider_id", "mlb_id AS node"
            ),
            fg_nodes.selectExpr("'fg' AS id_kind", "fg_id AS provider_id", "node"),
        ]
    )
    members = all_ids.join(components, "node", "left").withColumn(
        "cluster_mlb_id", coalesce("root", "node")
    )
    cluster_sizes = aggregate_by(
        filter_not_null(members, "cluster_mlb_id"),
        ["cluster_mlb_id"],
        mlb_ids="count_if(id_kind = 'mlb')",
        fg_ids="count_if(id_kind = 'fg')",
    )
    return (
        members.join(allow_skew_split(cluster_sizes), "cluster_mlb_id", "left")
        .fillna({"mlb_ids": 0, "fg_ids": 1})
        .selectExpr(
            "id_kind",
            "provider_id",
            "cluster_mlb_id",
            "mlb_ids",
            "fg_ids",
            "mlb_ids > 1 AS tangled",
        )
    )


def _find_unmatched_teams(
    df: DataFrame, team_link: DataFrame, link_column: str, issue: str
) -> DataFrame:
    teams = filter_not_null(df, "team").select("team").distinct()
    unmatched = join_lookup(
        teams,
        team_link.select(link_column).distinct(),
        {link_column: "team"},
        how="left_anti",
    )
    return unmatched.selectExpr(
        f"'{issue}' AS issue", "team AS name", "0L AS game_rows"
    )


@job
def audit_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report venues with no link, park factor or weather name, and team names missing from the crosswalk."""
    tables = StoredTables(spark, data_dir)
    team_link = tables["team_link"]
    park_factors = tables["park_factor"]
    venues = filter_not_null(
        tables["player_games"].select(derive_venue().alias("name")), "name"
    )
    coverage = aggregate_by(
        union_all(
            [
                team_link.withColumnRenamed("team_guru", "venue"),
                park_factors_by_venue(tables),
            ]
        ),
        ["venue"],
        left_factors="count_if(side = 'L')",
        right_factors="count_if(side = 'R')",
        weather_names="count(team_weather)",
    )
    issues_expr = """
        explode(array_compact(array(
            if(weather_names IS NULL, 'no_link', NULL),
            if(left_factors = 0, 'no_left_factor', NULL),
            if(right_factors = 0, 'no_right_factor', NULL),
            if(weather_names = 0, 'no_weather_name', NULL)
        ))) AS issue
    """
    venue_coverage = join_lookup(
        aggregate_by(venues, ["name"], game_rows="count(*)"),
        coverage,
        {"venue": "name"},
    )
    return union_all(
        [
            venue_coverage.selectExpr(issues_expr, "name", "game_rows"),
            _find_unmatched_teams(
                tables["weather_today"], team_link, "team_weather", "orphan_forecast"
            ),
            _find_unmatched_teams(park_factors, team_link, "team_park", "orphan_park"),
        ]
    )
