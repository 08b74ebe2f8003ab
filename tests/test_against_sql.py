"""Check that each job with a reference SQL query returns the same rows on data with nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapwise.jobs import JOBS
from lapwise.plans import sql
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def running(request, spark, rough_dir):
    """Yield a future per selected job. Jobs run concurrently because each uses only one core on tables this small."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    original_conf = spark.conf.getAll
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda job: job(spark, rough_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)
    assert (
        spark.conf.getAll == original_conf
    ), "jobs must leave the session's settings alone"


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql.names()])
def test_job_matches_reference_sql(running, rough_dir, name):
    expected = run_sql(name, rough_dir)
    actual = running[name].result()
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
