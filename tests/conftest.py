import math
import random
from inspect import isclass, isfunction

import pytest
from pyspark import cloudpickle

from dugout.layouts import ARCHIVED_SCHEMAS, STORED_SCHEMAS
from tests.support import local_session, sample_rows, write_data_dir

_NON_NULL_COLUMNS = ("split", "today", "run_date")


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session", autouse=True)
def executors_lack_the_package():
    """Fail if a task would import the library. Local workers can, but cluster executors may not have it installed."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_by_value_only(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and (isclass(value) or isfunction(value)):
            assert not str(value.__module__).startswith(
                "dugout"
            ), f"A task would import {value}"
        return reduced

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", reduce_by_value_only)
        yield


def _corrupt_row(row: dict, schema: dict, rng: random.Random) -> dict:
    """Return a copy of a row with up to two values set to null. Doubles may become NaN or infinity instead."""
    corrupted = dict(row)
    for column in rng.sample(
        [name for name in schema if name not in _NON_NULL_COLUMNS], rng.randrange(3)
    ):
        corrupted[column] = (
            rng.choice([None, math.nan, math.inf])
            if schema[column] == "double"
            else None
        )
    return corrupted


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Return a directory of sample data with synthetic duplicate rows, duplicate keys, nulls and non-finite values."""
    rng, tables = random.Random(1), {}
    for name, schema in {**STORED_SCHEMAS, **ARCHIVED_SCHEMAS}.items():
        rows = sample_rows("sf0.01", name)
        tables[name] = rows + [
            _corrupt_row(row, schema, rng)
            for row in rng.choices(rows, k=3 + len(rows) // 15)
        ]
    return write_data_dir(
        tmp_path_factory.mktemp("rough"),
        landed_pages=sample_rows("sf0.01", "landed_pages"),
        **tables,
    )
