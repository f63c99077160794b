"""Historical lineup analysis: optimal daily lineups, stacks and correlations between teammates' points."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from dugout.functions.baseball import primary_position
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.distribution import median_from_ranks_sql, compute_value_ranks
from dugout.operators.ranking import first_per_key
from dugout.operators.rosters import RosterRules, build_optimal_rosters
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.games import read_hitter_rows, unpivot_by_site
from dugout.sources.tables import read_table
from dugout.workspace import stage

# Other slots require one of their listed positions; the utility slot accepts any non-pitcher.
UTILITY_SLOT = "UTIL"

_FIELDER_SLOTS = {"2B": 1, "3B": 1, "SS": 1, "OF": 3}
SITE_RULES = {
    "dk": RosterRules(
        {"P": 2, "C": 1, "1B": 1, **_FIELDER_SLOTS},
        cap=50_000,
        max_per_club=5,
        exempt=("P",),
    ),
    "fd": RosterRules(
        {"P": 1, "C/1B": 1, **_FIELDER_SLOTS, UTILITY_SLOT: 1},
        cap=35_000,
        max_per_club=4,
        exempt=("P",),
    ),
}

_BATTING_POSITIONS = range(1, 10)
_STACK_SIZE = 4


@job
def best_lineup_under_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's optimal DraftKings lineup from actual points, as a benchmark for projections."""
    games = filter_valid_dates(read_table(spark, data_dir, "player_games"))
    entries = filter_not_null(
        unpivot_by_site(games, "game_date", "guru_id", sites=("dk",)),
        "guru_id",
        "points",
        "pos",
    )
    entries = entries.select(
        "game_date",
        "guru_id",
        primary_position("pos").alias("position"),
        "salary",
        "points",
    )
    candidates = stage(
        first_per_key(
            entries, ["game_date", "guru_id"], [desc("points"), "salary", "position"]
        )
    )
    lineups = aggregate_by(
        build_optimal_rosters(candidates, ["game_date"], "guru_id", SITE_RULES["dk"]),
        ["game_date"],
        total_points="sum(points)",
        total_salary="sum(salary)",
        guru_ids="sort_array(collect_list(guru_id))",
    )
    return aggregate_by(candidates, ["game_date"], candidates="count(*)").join(
        lineups, "game_date"
    )


def _pivot_batting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per game and team, with DraftKings points by batting position in ``place_1`` to ``place_9``."""
    hitters = read_hitter_rows(
        spark, data_dir, "game_id", "team", "guru_id", "dk_points"
    ).filter("bat_order BETWEEN 1 AND 9")
    deduplicated = first_per_key(
        hitters, ["game_id", "team", "bat_order"], ["guru_id", desc("dk_points")]
    )
    pivot_exprs = {
        f"place_{position}": f"max(dk_points) FILTER (WHERE bat_order = {position})"
        for position in _BATTING_POSITIONS
    }
    return aggregate_by(deduplicated, ["game_id", "team"], **pivot_exprs)


@job
def lineup_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the combined points of each team's stacks of four consecutive hitters, wrapping from 9 to 1."""

    def build_stack_points_sql(start: int) -> str:
        return " + ".join(
            f"place_{position}"
            for position in [*_BATTING_POSITIONS, *_BATTING_POSITIONS][start - 1 :][
                :_STACK_SIZE
            ]
        )

    stack_args = ", ".join(
        f"{start}, {build_stack_points_sql(start)}" for start in _BATTING_POSITIONS
    )
    batting_orders = _pivot_batting_orders(spark, data_dir)
    keys = ["team", "first_place"]
    stacks = batting_orders.selectExpr(
        "team",
        f"stack({len(_BATTING_POSITIONS)}, {stack_args}) AS (first_place, points)",
    )
    return aggregate_by(
        compute_value_ranks(
            filter_not_null(stacks, "points"), keys, "points", band_width=5
        ),
        keys,
        stacks="sum(copies)",
        mean_points="sum(points * copies) / sum(copies)",
        median_points=median_from_ranks_sql("points"),
        best_points="max(points)",
    )


@job
def batting_order_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of teammates' DraftKings points for each of the 36 batting position pairs."""
    pairs = [
        f"{a}, {b}, place_{a}, place_{b}"
        for a, b in combinations(_BATTING_POSITIONS, 2)
    ]
    unpivot_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (place_a, place_b, a, b)"
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return aggregate_by(
        filter_not_null(
            _pivot_batting_orders(spark, data_dir).selectExpr(unpivot_sql), "a", "b"
        ),
        ["place_a", "place_b"],
        lineups="count(*)",
        mean_a="avg(a)",
        mean_b="avg(b)",
        correlation=f"if(min(a) < max(a) AND min(b) < max(b), {pearson_sql}, NULL)",
    )
