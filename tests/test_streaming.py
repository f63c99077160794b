"""Tests for streaming jobs. Each input file is processed by a new query resuming from the checkpoint. All data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from dugout.operators.columns import aggregate_by
from dugout.sources.commits import CommitLog
from dugout.streaming import games, pages
from dugout.streaming.inbox import Inbox
from dugout.streaming.sinks import StreamJob, UpsertTable
from tests.pages import feed_text, forecast_block, odds_text
from tests.support import assert_rows_equal, make_df, page, write_rows

TODAY = date(2018, 6, 16)


class StreamHarness:
    """Test harness that provides input and output directories for one streaming job."""

    def __init__(self, spark, folder):
        for table_name in ("landed_pages", "player_games", "fg_batters_daily"):
            (folder / "inbox" / table_name).mkdir(parents=True)
        self.inbox = Inbox(spark, str(folder / "inbox"))
        self.output = str(folder / "output")
        self._folder, self._deliveries = folder, 0

    def deliver(self, job: StreamJob, table_name: str, *rows: dict) -> None:
        self._deliveries += 1
        write_rows(
            self._folder / "inbox" / table_name / f"{self._deliveries}.parquet",
            table_name,
            rows,
        )
        job.catch_up()

    def deliver_with_crash(self, job: StreamJob, table_name: str, *rows: dict) -> None:
        """Write the micro-batch, fail before Spark commits it to the checkpoint, then restart to force a replay."""

        def store_then_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.deliver(replace(job, store=store_then_fail), table_name, *rows)
        job.catch_up()


@pytest.fixture
def desk(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_pages_are_ingested_exactly_once(desk):
    job = pages.ingest_pages(desk.inbox.pages(), desk.output)
    assert_rows_equal(job.read(), [])
    desk.deliver_with_crash(
        job,
        "landed_pages",
        page(1, "vegas_lines", '[{"team":"A"},{}]'),
        page(2, "fg_batters", None),
    )
    desk.deliver(
        job,
        "landed_pages",
        page(3, "vegas_lines", odds_text(1, 2)),
        page(4, "other_table", "x"),
    )
    result = job.read().select("page_id", "status", "good_records", "bad_records")
    assert_rows_equal(
        result, [(1, "sound", 1, 1), (2, "broken", 0, 0), (3, "sound", 2, 0)]
    )


def test_stream_rejects_existing_commits_without_checkpoint(spark, desk):
    CommitLog(spark, f"{desk.output}/ledger").write(spark.range(1), 0)
    with pytest.raises(FileExistsError, match="no saved progress"):
        pages.ingest_pages(desk.inbox.pages(), desk.output).start()


def test_late_page_is_counted_but_does_not_overwrite_newer_data(desk):
    job = pages.latest_player_games(desk.inbox.pages(), desk.output)
    game = {"guru_id": 1, "game_id": "g"}
    desk.deliver_with_crash(
        job,
        "landed_pages",
        page(1, "player_games", feed_text({**game, "dk_points": 8}, game), day=18),
    )
    desk.deliver(
        job,
        "landed_pages",
        page(2, "player_games", feed_text({**game, "dk_points": 5}, {"guru_id": 2})),
    )
    assert_rows_equal(
        job.read().select("page_id", "dk_points", "versions", "first_run"),
        [(1, None, 3, TODAY)],
    )


def test_latest_forecast_for_first_game_is_retained(spark, desk):
    team_link = make_df(
        spark,
        "team_guru string, team_weather string",
        ("aaa", "Alpha"),
        ("aaa", "Alpha"),
        (None, "Beta"),
    )
    job = pages.current_forecasts(desk.inbox.pages(), team_link, desk.output)
    blocks = [
        forecast_block("Alpha", "8:05 EDT"),
        forecast_block("Alpha", "4:05 EDT", "s"),
        forecast_block("Beta", "4:05 EDT"),
    ]
    desk.deliver_with_crash(
        job, "landed_pages", page(1, "weather_today", "".join(blocks), minute=30)
    )
    desk.deliver(
        job,
        "landed_pages",
        page(2, "weather_today", forecast_block("Alpha", "1:05 EDT", coldest=40)),
    )
    assert_rows_equal(job.read(), [("aaa", TODAY, 1, 16.05, 70, 12, 10, 1, 2)])


def test_line_movement_alerts_once_in_the_batch_that_reaches_the_threshold(spark, desk):
    job = pages.line_alerts(desk.inbox.pages(), desk.output)
    desk.deliver(
        job,
        "landed_pages",
        page(1, "vegas_lines", odds_text(4.0, 9.0)),
        page(2, "vegas_lines", odds_text(4.25)),
    )
    assert_rows_equal(job.read(), [])
    desk.deliver_with_crash(job, "landed_pages", page(3, "vegas_lines", odds_text(3.9)))
    desk.deliver(job, "landed_pages", page(4, "vegas_lines", odds_text(5.0)))
    assert_rows_equal(job.read(), [(TODAY, "AAA", "BBB", 4, 3.9, 5.0, 1)])
    assert_rows_equal(
        CommitLog(spark, f"{desk.output}/alerts").read().select("high_runs", "commit"),
        [(4.25, 1)],
    )


def test_identical_rows_are_deduplicated_across_batches(desk):
    job = games.team_week_totals(desk.inbox.games(), desk.output)
    game = {
        "p_h": "H",
        "team": "aaa",
        "game_date": 20180617,
        "pa": 4,
        "dk_points": 3.0,
        "gs": 1,
    }
    desk.deliver_with_crash(job, "player_games", game, game)
    late_game = {"p_h": "H", "team": "aaa", "game_date": 20180501}
    desk.deliver(
        job,
        "player_games",
        game,
        {**game, "gs": None, "gp": 1},
        late_game,
        {**game, "p_h": "P"},
    )
    assert_rows_equal(
        job.read(),
        [
            ("aaa", date(2018, 6, 11), 2, 2, 8, 6.0, 3.0),
            ("aaa", date(2018, 4, 30), 1, 0, 0, 0.0, None),
        ],
    )


def test_unlinked_players_accumulate(spark, desk):
    player_link = make_df(
        spark, "mlb_id bigint, dk_name string", (1, "Al"), (2, None), (2, None)
    )
    job = games.unlinked_feed_players(desk.inbox.games(), player_link, desk.output)
    desk.deliver(
        job, "player_games", {"mlb_id": 1}, {"mlb_id": 2, "game_date": 20180616}, {}
    )
    desk.deliver(
        job,
        "player_games",
        {"mlb_id": 2, "game_date": 20180501},
        {"game_date": 20180631},
    )
    assert_rows_equal(
        job.read(), [(None, 2, 2, date(2018, 5, 1), TODAY), (None, None, 2, None, None)]
    )


def test_games_are_labelled_regardless_of_arrival_order(spark, desk):
    player_link = make_df(spark, "mlb_id bigint, fg_id string", (1, "a"))
    job = games.labelled_games(
        desk.inbox.games(), desk.inbox.logs(), player_link, desk.output
    )
    game = {"p_h": "H", "mlb_id": 1, "game_date": 20180616}
    game_log = {"fg_id": "a", "game_date": "2018-6-16"}
    desk.deliver(job, "fg_batters_daily", {**game_log, "hr": 1})
    desk.deliver_with_crash(
        job,
        "player_games",
        {**game, "game_id": "x"},
        {**game, "game_id": "y"},
        {**game, "mlb_id": 2},
    )
    desk.deliver(job, "fg_batters_daily", {**game_log, "hr": 2})
    assert_rows_equal(
        job.read().select("game_id", "hr_bd"), [("x", 1), ("y", 1), ("x", 2), ("y", 2)]
    )


def test_skewed_join_key_is_spread_across_state_partitions_and_survives_restart(
    spark, desk
):
    player_link = make_df(spark, "mlb_id bigint, fg_id string", (1, "a"))
    job = games.labelled_games(
        desk.inbox.games(), desk.inbox.logs(), player_link, desk.output
    )
    game_rows = [
        {"p_h": "H", "mlb_id": 1, "game_date": 20180616, "guru_id": guru_id}
        for guru_id in range(200)
    ]
    desk.deliver(job, "player_games", *game_rows)
    state = CommitLog(spark, f"{desk.output}/arrivals").read()
    row_counts = [
        count for _, count in state.groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        len(row_counts) == 8
        and sum(row_counts) == len(game_rows)
        and max(row_counts) == 25
    )
    desk.deliver(
        job,
        "fg_batters_daily",
        *[{"fg_id": "a", "game_date": "2018-6-16", "hr": hr} for hr in range(5)],
    )
    assert_rows_equal(
        job.read().select("guru_id", "hr_bd"),
        [(guru_id, hr) for guru_id in range(200) for hr in range(5)],
    )


def test_salting_both_sides_spreads_skewed_key_across_state_store(spark, desk):
    player_link = make_df(spark, "mlb_id bigint, fg_id string", (1, "a"))
    job = games.labelled_games(
        desk.inbox.games(),
        desk.inbox.logs(),
        player_link,
        desk.output,
        game_salts=4,
        log_salts=4,
    )
    game_rows = [
        {"p_h": "H", "mlb_id": 1, "game_date": 20180616, "guru_id": guru_id}
        for guru_id in range(200)
    ]
    desk.deliver(job, "player_games", *game_rows)
    state = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{desk.output}/progress")
    )
    partitions, _, row_counts = zip(
        *state.groupBy("partition_id", "key").count().collect(), strict=True
    )
    assert (
        len(set(partitions)) >= 4
        and len(row_counts) == 16
        and max(row_counts) < 0.1 * sum(row_counts)
    )
    desk.deliver(
        job,
        "fg_batters_daily",
        *[{"fg_id": "a", "game_date": "2018-6-16", "hr": hr} for hr in range(5)],
    )
    assert_rows_equal(
        job.read().select("guru_id", "hr_bd"),
        [(guru_id, hr) for guru_id in range(200) for hr in range(5)],
    )


def test_skewed_side_can_be_salted_alone_and_restart_requires_same_salt_counts(
    spark, desk
):
    player_link = make_df(spark, "mlb_id bigint, fg_id string", (1, "a"))
    job_args = desk.inbox.games(), desk.inbox.logs(), player_link, desk.output
    job = games.labelled_games(*job_args, game_salts=32, log_salts=1)
    game_rows = [
        {"p_h": "H", "mlb_id": 1, "game_date": 20180616, "guru_id": guru_id}
        for guru_id in range(400)
    ]
    desk.deliver(job, "player_games", *game_rows)
    state = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{desk.output}/progress")
    )
    row_counts = [count for _, count in state.groupBy("key").count().collect()]
    assert (len(row_counts), sum(row_counts)) == (32, len(game_rows))
    with pytest.raises(ValueError, match="needs {'game_salts': 32, 'log_salts': 1}"):
        games.labelled_games(*job_args).start()
    desk.deliver(job, "fg_batters_daily", {"fg_id": "a", "game_date": "2018-6-16"})
    assert job.read().count() == len(game_rows)


def test_upsert_table_reads_start_from_latest_full_snapshot(spark, tmp_path):
    schema = "key int, total bigint"
    table = UpsertTable(
        CommitLog(spark, str(tmp_path)),
        schema,
        lambda df: aggregate_by(df, ["key"], total="sum(total)"),
        2,
    )
    for batch_id in range(4):
        table.upsert(make_df(spark, schema, (-1, 1), (batch_id, 10)), batch_id)
    assert_rows_equal(
        table.read(), [(-1, 4), *[(batch_id, 10) for batch_id in range(4)]]
    )
    assert_rows_equal(table.read(before=1), [(-1, 1), (0, 10)])
    assert not any(
        "commit=0" in path or "commit=1" in path for path in table.read().inputFiles()
    )
