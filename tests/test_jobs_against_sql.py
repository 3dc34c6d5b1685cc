"""Compare each job that has an equivalent SQL query against that query's DuckDB result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from stowage.jobs import get_expected_sql
from stowage.jobs.registry import JOBS
from tests.support import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if get_expected_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected job comparisons concurrently, since small jobs leave most cores idle."""

    def compare(job: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), data_dir, get_expected_sql(job))

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(comparisons, job):
    comparisons[job].result()


def test_every_sql_file_belongs_to_a_job():
    sql_files = (resources.files("stowage.jobs") / "sql").iterdir()
    names = {path.name.removesuffix(".sql") for path in sql_files}
    assert names == {*JOBS_WITH_EXPECTED_SQL, "rolling_retention_rows"}


def test_rolling_retention_matches_expected_sql_except_freed_bytes(spark, data_dir):
    runs_df = JOBS["rolling_retention_cleanup"](spark, data_dir)
    assert_matches_sql(
        runs_df.drop("freed_bytes"),
        data_dir,
        get_expected_sql("rolling_retention_rows"),
    )
    assert runs_df.filter("freed_bytes < 0").isEmpty()
