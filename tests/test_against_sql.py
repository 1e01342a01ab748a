"""Check that every job with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapdrift import sql
from snapdrift.jobs import discover_jobs
from tests.awkward import populate_edge_cases
from tests.fleets import FleetBuilder
from tests.support import assert_agrees_with_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if sql.load_fixed_columns_sql(job)
}
FLEET_JOBS = [name for name, job in JOBS.items() if ".lake." not in job.__module__]
CASES = [
    *(("sample", name) for name in JOBS),
    *(("awkward", name) for name in FLEET_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Yield a future per selected case, run concurrently since jobs this small mostly wait."""
    edge_case_fleet = populate_edge_cases(
        FleetBuilder(tmp_path_factory.mktemp("awkward")), seed=1
    )
    data_dirs = {"sample": sample_dir, "awkward": edge_case_fleet.write()}
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (tables, name): pool.submit(
            assert_agrees_with_sql, spark, JOBS[name], data_dirs[tables]
        )
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
