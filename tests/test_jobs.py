"""Tests comparing each job with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_TABLE_SETTINGS,
    OTHER_JOBS,
    SAMPLE_JOBS,
    assert_matches_sql,
    query,
    write_source,
)
from wardflow.sql_files import SQL_FILES, load_sql

JOBS_WITH_SQL = [name for name in SAMPLE_JOBS if name in SQL_FILES]
JOBS_WITHOUT_SQL = sorted(SAMPLE_JOBS.keys() - SQL_FILES.keys() - OTHER_JOBS)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(
    request, spark, data_dir, odd_source, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs' SQL comparisons concurrently, since each mostly waits on small Spark stages."""
    empty_source_dir = write_source(tmp_path_factory.mktemp("empty"), {})
    source_dir = {
        "sample": str(data_dir / "sf0.001"),
        "odd": odd_source,
        "empty": empty_source_dir,
    }[request.param]
    session = spark.newSession()
    if request.param == "odd":
        for key, value in LARGE_TABLE_SETTINGS.items():
            session.conf.set(key, value)

    def check_job(job_name: str) -> None:
        assert_matches_sql(
            SAMPLE_JOBS[job_name](session, source_dir), source_dir, job_name
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case["name"]: pool.submit(check_job, case["name"])
            for case in cases
            if case["checks"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()


def test_every_reference_query_returns_rows_for_edge_case_data(odd_source):
    assert [
        name for name in JOBS_WITH_SQL if not query(odd_source, load_sql(name)).num_rows
    ] == []


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimate_and_model_jobs_return_no_rows_for_empty_input(spark, source, name):
    assert SAMPLE_JOBS[name](spark, source()).collect() == []
