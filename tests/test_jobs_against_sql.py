"""Test that every job with a DuckDB reference query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_table, run_sql
from txgate.jobs import JOBS, TableJob
from txgate.specification import get_job_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[TableJob, Future]]:
    """Run the selected jobs concurrently, since one small job leaves most cores idle."""

    def run_job(job: TableJob) -> pa.Table:
        return job(spark, data_dir).toArrow()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in module_tests)
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS.values() if get_job_sql(job)])
def test_job_matches_reference_sql(results, data_dir, empty_dir, job):
    expected = run_sql(data_dir, get_job_sql(job))
    assert expected.num_rows or data_dir == empty_dir
    assert_same_table(results[job].result(), expected)
