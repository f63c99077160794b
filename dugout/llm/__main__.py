"""Command-line interface: ``python -m dugout.llm <query> --data-dir ...``."""

from inspect import getmembers, isfunction

from dugout.cli import main
from dugout.llm import queries

main(
    jobs=[
        query
        for _, query in getmembers(queries, isfunction)
        if query.__module__ == queries.__name__
    ]
)
