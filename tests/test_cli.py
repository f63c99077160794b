from datetime import date

import pytest

from dugout.cli import STREAMS, discover_batch_jobs, build_parser, main
from tests.support import assert_rows_equal, write_data_dir, write_rows


def test_every_command_has_help(capsys):
    parser = build_parser()
    for arguments in [[], *[[name] for name in [*discover_batch_jobs(), *STREAMS]]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--no-keep-sign" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    command = "build_batter_matrix --data-dir in --run-date 2018-06-01 --file-format csv --no-keep-sign --conf a=b=c"
    options = build_parser().parse_args(command.split())
    assert (options.run_date, options.file_format, options.keep_sign) == (
        date(2018, 6, 1),
        "csv",
        False,
    )
    assert options.conf == ["a=b=c"]


def test_daily_job_requires_run_date(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["run_daily_batch", "--data-dir", "in"])
    assert "required: --run-date" in capsys.readouterr().err


def test_batch_job_saves_result(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", fg_batters=[{"name": "Al Able", "fg_id": "7"}]
    )
    main(
        [
            "audit_player_links",
            "--data-dir",
            data_dir,
            "--save-to",
            str(tmp_path / "report"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")), [(1, "Al Able", None, "7")]
    )


def test_streaming_job_processes_backlog_and_prints_result(spark, tmp_path, capsys):
    for index in range(2):
        write_rows(
            tmp_path / "inbox" / "player_games" / f"{index}.parquet",
            "player_games",
            [{"name_first_last": "Al"}],
        )
    dir_options = {
        "--inbox": tmp_path / "inbox",
        "--output-dir": tmp_path / "out",
        "--data-dir": write_data_dir(tmp_path / "data"),
    }
    main(
        [
            "stream_unlinked_players",
            "--files-per-batch=1",
            *[f"{flag}={path}" for flag, path in dir_options.items()],
        ]
    )
    assert "|Al|NULL|2|" in capsys.readouterr().out.replace(" ", "")
