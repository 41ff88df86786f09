"""Check the result of every deterministic job against its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rollbook.jobs import get_all_jobs
from rollbook.sql_definitions import sql_definition
from tests.support import assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]
JOBS_WITHOUT_SQL = sorted(set(JOBS) - set(JOBS_WITH_SQL))


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since jobs on tiny tables are mostly idle."""

    def compare_with_sql(name: str, folder: str) -> None:
        assert_matches_sql(JOBS[name], JOBS[name](spark, folder), folder)

    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            compare_with_sql, name, request.getfixturevalue(tables)
        )
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_result_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
