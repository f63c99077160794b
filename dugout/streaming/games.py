"""Streaming jobs over the game feed and game logs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.dates import week_start
from dugout.layouts import to_ddl
from dugout.operators.casting import filter_valid_dates, with_date_column
from dugout.operators.columns import (
    project_columns,
    aggregate_by,
    union_all,
    union_tagged,
)
from dugout.operators.joins import join_labels
from dugout.operators.linking import find_unlinked
from dugout.operators.rows import filter_role, filter_not_null, with_row_hash
from dugout.plans.matrix import LABEL_KEYS
from dugout.plans.matrix_columns import POINT_TARGETS, TARGETS
from dugout.sources.commits import CommitLog
from dugout.streaming.sinks import StreamJob, build_append_job, build_upsert_job

_GAME_COLUMNS = ("guru_id", "game_id", "mlb_id", *LABEL_KEYS)

# Salt count for one side of the join when only the other side's count is specified.
_DEFAULT_NUM_SALTS = 4


def team_week_totals(games: DataFrame, output_dir: str) -> StreamJob:
    """Maintain weekly batting totals per team, deduplicating identical feed rows."""
    # Keep a hash in the state store instead of the full row, whose notes can be thousands of characters long.
    hitters = filter_valid_dates(
        with_row_hash(filter_not_null(filter_role(games), "team"))
    )
    weekly = hitters.select(
        "digest", "team", week_start("game_date").alias("week_start"), "pa", "dk_points"
    )
    keys = ["team", "week_start"]
    totals = aggregate_by(
        weekly.dropDuplicates(["digest"]),
        keys,
        hitter_games="count(*)",
        scored_games="count(dk_points)",
        pa="sum(coalesce(pa, 0))",
        dk_points="sum(coalesce(dk_points, 0))",
        best_points="max(dk_points)",
    )
    return build_upsert_job(totals, keys, output_dir, "team_week_totals")


def unlinked_feed_players(
    games: DataFrame, player_link: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain a table of feed players with no crosswalk match, including their first and last game dates."""
    keys = ["name_first_last", "mlb_id"]
    players = aggregate_by(
        with_date_column(find_unlinked(games, player_link, "mlb_id", "dk_name")),
        keys,
        feed_rows="count(*)",
        first_game="min(game_date)",
        last_game="max(game_date)",
    )
    return build_upsert_job(players, keys, output_dir, "unlinked_players")


def _add_salts(
    df: DataFrame, salt_column: str, other_salt_column: str, salt_counts: dict[str, int]
) -> DataFrame:
    """Add a deterministic, replay-safe salt to each row and replicate the row for every salt of the other side."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(*), {salt_counts[salt_column]})) AS {salt_column}",
        f"explode(sequence(0, {salt_counts[other_salt_column] - 1})) AS {other_salt_column}",
    )


def _prepare_hitters(
    games: DataFrame, player_link: DataFrame, *salt_columns: str
) -> DataFrame:
    linked = filter_valid_dates(filter_role(games)).join(
        filter_not_null(player_link, "fg_id"), "mlb_id"
    )
    return project_columns(linked, [*_GAME_COLUMNS, *salt_columns, *POINT_TARGETS])


def _prepare_outcomes(logs: DataFrame, *salt_columns: str) -> DataFrame:
    return project_columns(
        filter_valid_dates(filter_not_null(logs, "fg_id")),
        [*LABEL_KEYS, *salt_columns, *BOX_SCORE_COLUMNS],
    )


def _join_outcomes(
    hitters: DataFrame, outcomes: DataFrame, *salt_columns: str
) -> DataFrame:
    return project_columns(
        join_labels(hitters, outcomes, [*LABEL_KEYS, *salt_columns], "_bd"),
        [*_GAME_COLUMNS, *TARGETS],
    )


def _build_incremental_label_job(
    hitters: DataFrame, outcomes: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that commits each batch to ``arrivals``, then commits the join matches involving its rows."""
    spark = hitters.sparkSession
    join_sides = {"game": hitters, "log": outcomes}
    tagged_df = union_tagged(join_sides, "side")
    arrivals, results = (
        CommitLog(spark, f"{output_dir}/{name}")
        for name in ("arrivals", "labelled_games")
    )
    arrival_schema, result_schema = (
        to_ddl(dict(df.dtypes)) for df in (tagged_df, _join_outcomes(hitters, outcomes))
    )

    def read_arrivals(side: str, batch_ids: list[int]) -> DataFrame:
        return (
            arrivals.read(batch_ids, arrival_schema)
            .filter(col("side") == side)
            .select(*join_sides[side].columns)
        )

    def filter_to_batch_dates(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return history_df.filter(
            col("game_date").isin(
                [day for (day,) in batch_df.select("game_date").distinct().collect()]
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark can only split a skewed key by the map tasks that read it, so spread each date across multiple files.
        arrivals.write(
            batch_df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))),
            batch_id,
        )
        previous_ids = [
            commit_id for commit_id in arrivals.numbers() if commit_id < batch_id
        ]
        games = read_arrivals("game", [batch_id])
        logs = read_arrivals("log", [batch_id])
        joined_dfs = [
            _join_outcomes(
                games,
                filter_to_batch_dates(
                    games, read_arrivals("log", [*previous_ids, batch_id])
                ),
            ),
            _join_outcomes(
                filter_to_batch_dates(logs, read_arrivals("game", previous_ids)), logs
            ),
        ]
        results.write(union_all(joined_dfs), batch_id)

    return StreamJob(
        tagged_df,
        "append",
        output_dir,
        write_batch,
        lambda: results.read(schema=result_schema).drop("commit"),
    )


def labelled_games(
    games: DataFrame,
    logs: DataFrame,
    player_link: DataFrame,
    output_dir: str,
    game_salts: int | None = None,
    log_salts: int | None = None,
) -> StreamJob:
    """Label each hitter game with its box score as soon as both have arrived, in either order.

    Late data is never dropped, so every row is retained, once, in the Parquet table ``<output_dir>/arrivals``. Each
    micro-batch is joined to the stored rows for its dates in a batch join, where Spark handles skew automatically.

    Passing salt counts uses a stream-stream join backed by Spark's state store instead. This costs far more per row,
    but is required to resume a stream started with salts. Both sides are salted so that each game and log for a
    player-day match exactly once. A task receives ``1 / game_salts`` of a skewed key's games, and each log is
    replicated ``game_salts`` times in the state store; ``log_salts`` works symmetrically. Both counts are saved with
    the checkpoint and cannot change afterwards.
    """
    salt_counts = {"game_salts": game_salts, "log_salts": log_salts}
    if game_salts is None and log_salts is None:
        return replace(
            _build_incremental_label_job(
                _prepare_hitters(games, player_link),
                _prepare_outcomes(logs),
                output_dir,
            ),
            settings=salt_counts,
        )
    salt_counts = {
        side: _DEFAULT_NUM_SALTS if count is None else count
        for side, count in salt_counts.items()
    }
    if min(salt_counts.values()) < 1:
        raise ValueError("Each side needs at least one salt")
    hitters = _prepare_hitters(
        _add_salts(games, *salt_counts, salt_counts), player_link, *salt_counts
    )
    outcomes = _prepare_outcomes(
        _add_salts(logs, *reversed(salt_counts), salt_counts), *salt_counts
    )
    return replace(
        build_append_job(
            _join_outcomes(hitters, outcomes, *salt_counts),
            output_dir,
            "labelled_games",
        ),
        settings=salt_counts,
    )
