"""Test each job against its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.restated_jobs import SQL_BY_JOB
from tests.support import LARGE_DATA_CONF, assert_same_table, run_sql, settings


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on tables this small."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with settings(
        spark, LARGE_DATA_CONF if data_dir == odd_dir else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(results, data_dir, job):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert_same_table(results[job].result(), expected)
