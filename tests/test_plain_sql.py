"""Test that every job runs on empty tables and matches its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playweave.cli import discover_jobs
from playweave.plain_sql import plain_sql
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if plain_sql(job)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in EXACT_JOBS])
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_scores_no_users_on_empty_input(results, data, name):
    result_rows = results[name, data].result().to_pylist()
    assert not any(row.get("score") or row.get("n_users") for row in result_rows)


@pytest.mark.parametrize("data", ["empty_dir", "awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(results, request, data, name):
    expected = run_sql(request.getfixturevalue(data), plain_sql(JOBS[name]))
    actual = results[name, data].result()
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0 or data == "empty_dir"
    assert_same_rows(actual, expected)
