"""Streaming jobs over downloaded pages."""

from pyspark.sql import DataFrame

from dugout.functions.weather import encode_wind
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.ranking import first_per_key
from dugout.operators.rows import filter_not_null
from dugout.plans.ballparks import read_venue_forecasts
from dugout.plans.odds import MATCHUP_KEYS, deduplicate_quotes, read_odds_lines
from dugout.sources.commits import CommitLog
from dugout.sources.history import PageHistory
from dugout.sources.landing import RECORD_ORDER_COLUMNS
from dugout.sources.records import parse_pages
from dugout.sources.registry import select_sources
from dugout.streaming.sinks import StreamJob, UpsertTable, build_upsert_job

_GAME_KEY = ("guru_id", "game_id")
_GAME_VALUE_COLUMNS = (
    "mlb_id",
    "game_date",
    "bat_order",
    "dk_salary",
    "dk_points",
    "fd_points",
)

_FORECAST_SCHEMA = """
    venue string, today date, pages bigint,
    newest struct<fetched_at: timestamp_ntz, page_id: bigint, game_time: double, temp: double, w_speed: double,
                  precip_perc: double, wind: int>
"""
_MATCHUP_SCHEMA = "today date, team string, oppo string"
_RANGE_SCHEMA = f"{_MATCHUP_SCHEMA}, quotes bigint, low_runs double, high_runs double"


def ingest_pages(pages: DataFrame, output_dir: str) -> StreamJob:
    """Append records from all six page formats to their history tables, quarantining invalid records.

    The result has one row per page, with counts of stored and quarantined records.
    """
    history = PageHistory(pages.sparkSession, output_dir)

    def read_result() -> DataFrame:
        valid_counts = history.records_per_page().selectExpr(
            "page_id", "records AS good_records"
        )
        rejected_counts = aggregate_by(
            history.rejects().filter("level = 'record'"),
            ["page_id"],
            bad_records="count(*)",
        )
        return (
            history.pages()
            .join(valid_counts, "page_id", "left")
            .join(rejected_counts, "page_id", "left")
            .fillna(0)
        )

    return StreamJob(pages, "append", output_dir, history.load, read_result)


def latest_player_games(pages: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest version of each player-game. Older pages count toward ``versions`` but never replace it."""
    records = parse_pages(
        pages, select_sources("player_games"), [*_GAME_KEY, *_GAME_VALUE_COLUMNS]
    )
    games = aggregate_by(
        filter_not_null(records, *_GAME_KEY),
        _GAME_KEY,
        newest=f"max_by(struct(page_id, {', '.join(_GAME_VALUE_COLUMNS)}), struct({', '.join(RECORD_ORDER_COLUMNS)}))",
        versions="count(*)",
        first_run="min(run_date)",
    )
    latest = games.select(*_GAME_KEY, "newest.*", "versions", "first_run")
    return build_upsert_job(latest, _GAME_KEY, output_dir, "latest_player_games")


def current_forecasts(
    pages: DataFrame, team_link: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain weather features for each venue's first game of the day, using the latest forecast page."""
    keys = ["venue", "today"]
    weather_columns = ["game_time", "temp", "w_speed", "precip_perc"]
    table = UpsertTable(
        CommitLog(pages.sparkSession, f"{output_dir}/current_forecasts"),
        _FORECAST_SCHEMA,
        lambda df: aggregate_by(df, keys, pages="sum(pages)", newest="max(newest)"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A page never spans batches, so per-page deduplication needs no cross-batch state.
        per_page = first_per_key(
            batch_df, [*keys, "page_id"], ["game_time", "record_no"]
        ).selectExpr(
            *keys,
            "1L AS pages",
            f"struct(fetched_at, page_id, {', '.join(weather_columns)}, wind) AS newest",
        )
        table.upsert(table.merge(per_page), batch_id)

    def read_result() -> DataFrame:
        return table.read().select(*keys, "newest.*", "pages").drop("fetched_at")

    forecasts = read_venue_forecasts(
        pages, team_link, [*weather_columns, "w_dir"]
    ).withColumn("wind", encode_wind())
    return StreamJob(forecasts, "append", output_dir, write_batch, read_result)


def line_alerts(
    pages: DataFrame, output_dir: str, threshold: float = 0.25
) -> StreamJob:
    """Emit one alert per team and day, in the batch where its range of projected runs first exceeds ``threshold``.

    Alerts are appended to ``<output_dir>/alerts``. The result lists the alerted matchups with their
    current range.
    """
    spark = pages.sparkSession
    exceeds_threshold = f"high_runs - low_runs > {threshold!r}D"
    alerts = CommitLog(spark, f"{output_dir}/alerts")
    range_aggs = {
        "quotes": "sum(quotes)",
        "low_runs": "min(low_runs)",
        "high_runs": "max(high_runs)",
    }
    ranges = UpsertTable(
        CommitLog(spark, f"{output_dir}/line_ranges"),
        _RANGE_SCHEMA,
        lambda df: aggregate_by(df, MATCHUP_KEYS, **range_aggs),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quotes = deduplicate_quotes(batch_df).selectExpr(
            *MATCHUP_KEYS,
            "1L AS quotes",
            "projected_runs AS low_runs",
            "projected_runs AS high_runs",
        )
        ranges.upsert(ranges.merge(quotes), batch_id)
        # Ranges only widen, so a matchup crosses the threshold only once, in a batch that updates it.
        updated = ranges.commits.read([batch_id], _RANGE_SCHEMA)
        previous = ranges.merge(
            ranges.unmerged(before=batch_id).join(
                updated, list(MATCHUP_KEYS), "left_semi"
            )
        )
        over_threshold = ranges.merge(union_all([previous, updated])).filter(
            exceeds_threshold
        )
        alerts.write(
            over_threshold.join(
                previous.filter(exceeds_threshold), list(MATCHUP_KEYS), "left_anti"
            ).drop("quotes"),
            batch_id,
        )

    def read_result() -> DataFrame:
        alert_counts = aggregate_by(
            alerts.read(schema=_MATCHUP_SCHEMA), MATCHUP_KEYS, alerts="count(*)"
        )
        return ranges.read().join(alert_counts, list(MATCHUP_KEYS))

    return StreamJob(
        read_odds_lines(pages), "append", output_dir, write_batch, read_result
    )
