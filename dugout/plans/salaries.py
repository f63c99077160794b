"""Player salary history and points-per-salary analysis for the fantasy sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode

from dugout.functions.baseball import SITES, eligible_positions, primary_position
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.distribution import compute_value_ranks
from dugout.operators.ranking import first_per_key, top_n_per_key
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.games import read_hitter_rows, unpivot_by_site
from dugout.sources.tables import read_table
from dugout.workspace import stage


def _read_dated_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_dates(
        filter_not_null(read_table(spark, data_dir, "player_games"), "guru_id")
    )


@job
def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily salaries into periods of constant salary per player and site (SCD Type 2).

    A period is valid until the next one starts; days without a salary do not close it.
    """
    max_salary_exprs = {site: f"max({site}_salary)" for site in SITES}
    daily_salaries = aggregate_by(
        _read_dated_player_games(spark, data_dir),
        ["guru_id", "game_date"],
        **max_salary_exprs,
    )
    site_salaries = daily_salaries.unpivot(
        ["guru_id", "game_date"], list(SITES), "site", "salary"
    ).filter("salary > 0")
    desc_window = "OVER (PARTITION BY guru_id, site ORDER BY game_date DESC)"
    period_starts = site_salaries.selectExpr(
        "*",
        f"salary - lead(salary) {desc_window} AS salary_change",
        f"bigint(row_number() {desc_window}) AS days_left",
    ).filter("salary_change IS DISTINCT FROM 0")
    return period_starts.selectExpr(
        "guru_id",
        "site",
        "game_date AS valid_from",
        f"lag(game_date) {desc_window} AS valid_to",
        "salary",
        "salary_change",
        f"days_left - lag(days_left, 1, 0) {desc_window} AS days_priced",
    )


@job
def salary_value_leaders(
    spark: SparkSession, data_dir: str, leaders: int = 10
) -> DataFrame:
    """Rank the top players by points per 1,000 of salary, for each day, site and position."""
    site_games = unpivot_by_site(
        _read_dated_player_games(spark, data_dir),
        "game_date",
        "guru_id",
        sites=("dk", "fd"),
    )
    entries = (
        filter_not_null(site_games, "points")
        .selectExpr("*", "1000 * points / salary AS value")
        .withColumn("pos", explode(eligible_positions("pos")))
    )
    group_keys = ["game_date", "site", "pos"]
    order_by = [desc("value"), "salary", "guru_id"]
    ranked = top_n_per_key(
        first_per_key(entries, [*group_keys, "guru_id"], order_by),
        group_keys,
        order_by,
        leaders,
    )
    return ranked.select(*group_keys, "place", "guru_id", "salary", "points", "value")


@job
def cross_site_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hitters whose salary ranks on the two sites differ by at least a quarter of the day's hitter count."""
    priced_games = filter_valid_dates(
        read_hitter_rows(spark, data_dir, "guru_id").filter(
            "dk_salary > 0 AND fd_salary > 0"
        )
    )
    hitters = aggregate_by(
        priced_games,
        ["game_date", "guru_id"],
        dk_salary="max(dk_salary)",
        fd_salary="max(fd_salary)",
    )
    site_salaries = hitters.selectExpr(
        "game_date", "stack(2, 'dk', dk_salary, 'fd', fd_salary) AS (site, salary)"
    )
    ranks = stage(
        compute_value_ranks(
            site_salaries, ["game_date", "site"], "salary", band_width=1000
        )
    )
    for site in ("dk", "fd"):
        site_ranks = ranks.filter(f"site = '{site}'").selectExpr(
            "game_date",
            f"salary AS {site}_salary",
            f"below AS {site}_cheaper",
            "total AS players",
        )
        hitters = hitters.drop("players").join(
            site_ranks, ["game_date", f"{site}_salary"]
        )
    return hitters.filter("4 * abs(dk_cheaper - fd_cheaper) >= players").selectExpr(
        "game_date",
        "guru_id",
        "dk_salary",
        "fd_salary",
        "players",
        "dk_cheaper",
        "fd_cheaper",
        "if(dk_cheaper < fd_cheaper, 'dk', 'fd') AS bargain_on",
    )


@job
def salary_points_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of points on salary per site and position, as a baseline for player value."""
    site_games = filter_not_null(
        unpivot_by_site(read_table(spark, data_dir, "player_games")), "points", "pos"
    )
    salaries_vary = "min(salary) < max(salary)"
    points_vary = "min(points) < max(points)"
    return aggregate_by(
        site_games.withColumn("pos", primary_position("pos")),
        ["site", "pos"],
        games="count(*)",
        mean_salary="avg(salary)",
        mean_points="avg(points)",
        points_per_1000=f"if({salaries_vary}, regr_slope(points, salary / 1000), NULL)",
        intercept=f"if({salaries_vary}, regr_intercept(points, salary / 1000), NULL)",
        r_squared=f"if({salaries_vary} AND {points_vary}, regr_r2(points, salary / 1000), NULL)",
    )
