"""Check that every job with a DuckDB reference query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from gridframe.catalog import JOBS
from tests.support.running import started_jobs
from tests.support.tables import assert_same_rows, collect_sorted_rows, run_sql


def get_reference_sql(job: str) -> str | None:
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module), job.upper(), None) if find_spec(module) else None
    )


@pytest.fixture(
    scope="module",
    params=[
        pytest.param(("small_sample_tables", None), id="sample"),
        pytest.param(("odd_tables", None), id="odd"),
        pytest.param(("odd_tables", 16), id="odd-split"),
        pytest.param(("empty_tables", None), id="empty"),
    ],
)
def scenario(request, spark, limited):
    fixture_name, max_group_rows = request.param
    tables_dir = request.getfixturevalue(fixture_name)
    session = limited(max_group_rows) if max_group_rows else spark
    with started_jobs(
        request, lambda job: JOBS[job](session, tables_dir).toArrow()
    ) as futures:
        yield tables_dir, futures


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(scenario, job):
    tables_dir, futures = scenario
    expected = run_sql(get_reference_sql(job), tables_dir)
    actual = futures[job].result()

    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
