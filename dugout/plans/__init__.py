"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each ``<topic>_sql`` module holds DuckDB SQL reference implementations of the jobs in ``<topic>``. The
tests compare their results.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])


def job(function: Job) -> Job:
    """Mark a function as a job, exposing it as a ``python -m dugout`` command."""
    function.is_job = True
    return function


def is_job(value: object) -> bool:
    """Return whether a value is decorated with ``job``."""
    return getattr(value, "is_job", None) is True
