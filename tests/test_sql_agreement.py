"""Test that each job with a reference SQL query matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from linkloom.jobs import discover_jobs
from linkloom.plans import (
    dump_ranks_sql,
    explain_sql,
    first_step_sql,
    ingest_sql,
    profile_sql,
    search_sql,
    spam_sql,
    store_ranks_sql,
    structure_sql,
    top_pages_sql,
    updates_sql,
)
from linkloom.runtime.session import scoped_settings
from linkloom.runtime.workspace import materialize
from linkloom.streaming import replay_sql
from tests.comparison import assert_matches_sql
from tests.tables import LARGE_SCALE_SETTINGS

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        dump_ranks_sql,
        explain_sql,
        first_step_sql,
        ingest_sql,
        profile_sql,
        replay_sql,
        search_sql,
        spam_sql,
        store_ranks_sql,
        structure_sql,
        top_pages_sql,
        updates_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Small jobs mostly wait, so run them concurrently."""

    def run_job(job_name, dataset_name, folder):
        session = spark.newSession()
        with scoped_settings(
            session, LARGE_SCALE_SETTINGS if dataset_name == "odd" else {}
        ):
            return materialize(JOBS[job_name](session, folder))

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [*product(SQL_STATEMENTS, ["odd", "empty"])],
)
def test_job_matches_reference_sql(request, results, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(results[name, tables].result(), SQL_STATEMENTS[name], folder)
