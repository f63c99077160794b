"""Check that each job with a reference query in a ``_sql`` module matches DuckDB and avoids slow plan operators."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from dugout.cli import discover_batch_jobs
from tests.support import assert_matches_sql, plan_of


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_batch_jobs().items() if _get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Run the selected comparisons concurrently, because a single job on small data leaves most cores idle."""

    def compare(name: str) -> int:
        actual_df = JOBS_WITH_SQL[name](spark, rough_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(actual_df)
        )
        return assert_matches_sql(
            actual_df, rough_dir, _get_reference_sql(JOBS_WITH_SQL[name])
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0
