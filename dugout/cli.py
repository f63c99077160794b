"""Command-line interface: ``python -m dugout <job> --data-dir ...``.

Options are generated from each job's keyword arguments, so the two stay in sync.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from dugout import plans
from dugout.session import build_session
from dugout.sources.tables import read_table
from dugout.streaming import games, pages
from dugout.streaming.inbox import Inbox

STREAMS = {
    "stream_ingest_pages": pages.ingest_pages,
    "stream_upsert_game_feed": pages.latest_player_games,
    "stream_current_forecast": pages.current_forecasts,
    "stream_line_alerts": pages.line_alerts,
    "stream_team_week_totals": games.team_week_totals,
    "stream_unlinked_players": games.unlinked_feed_players,
    "stream_label_games": games.labelled_games,
}

_STREAMED_INPUTS = {"pages": Inbox.pages, "games": Inbox.games, "logs": Inbox.logs}
_STATIC_INPUTS = ("team_link", "player_link")


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions marked as jobs in the ``dugout.plans`` modules, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if plans.is_job(value)
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    # Always require run_date, so a scheduled run that omits it fails instead of silently reprocessing the default date.
    if parameter.default is parameter.empty or parameter.name == "run_date":
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    elif get_origin(annotation) is Sequence:
        kwargs["nargs"] = "*"
    else:
        kwargs["type"] = {
            date: date.fromisoformat,
            int: int,
            int | None: int,
            float: float,
        }.get(annotation, str)
    parser.add_argument(flag, **kwargs)


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    _, *param_names = inspect.signature(options.function).parameters
    return options.function(
        spark, **{name: getattr(options, name) for name in param_names}
    )


def _get_stream_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.default is not param.empty
    ]


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inbox = Inbox(spark, options.inbox, options.files_per_batch)
    params = inspect.signature(options.function).parameters
    kwargs = {
        name: read_stream(inbox)
        for name, read_stream in _STREAMED_INPUTS.items()
        if name in params
    }
    kwargs |= {
        name: read_table(spark, options.data_dir, name)
        for name in _STATIC_INPUTS
        if name in params
    }
    kwargs |= {
        param.name: getattr(options, param.name)
        for param in _get_stream_parameters(options.function)
    }
    job = options.function(**kwargs, output_dir=options.output_dir)
    job.start(options.every).awaitTermination()
    return job.read()


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = (),
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``jobs``, defaulting to all batch and streaming jobs."""
    parser = argparse.ArgumentParser(
        description="Run one Spark job, and print or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, function: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(function=function, runner=runner)
        command.add_argument(
            "--master",
            help="where to run, such as local[8]; by default spark-submit decides",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.add_argument(
            "--save-to", help="a new folder that receives the whole result as Parquet"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="without --save-to, how many rows to print",
        )
        return command

    for name, function in sorted(
        ({job.__name__: job for job in jobs} or discover_batch_jobs()).items()
    ):
        command = add_command(name, function, _run_batch)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(command, parameter)
    for name, function in () if jobs else STREAMS.items():
        command = add_command(name, function, _run_stream)
        command.add_argument(
            "--inbox",
            required=True,
            help="the folder in which each table's new files arrive",
        )
        command.add_argument(
            "--output-dir",
            required=True,
            help="where the tables and the saved progress are kept",
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        command.add_argument("--files-per-batch", type=int)
        for parameter in _get_stream_parameters(function):
            _add_option(command, parameter)
        if inspect.signature(function).parameters.keys() & set(_STATIC_INPUTS):
            command.add_argument(
                "--data-dir", required=True, help="the folder of the crosswalk tables"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = ()
) -> None:
    """Run one job, and print or save its result."""
    options = build_parser(jobs).parse_args(argv)
    spark = build_session(
        options.master, dict(entry.split("=", 1) for entry in options.conf)
    )
    result_df = options.runner(spark, options)
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show(options.show, truncate=False)
