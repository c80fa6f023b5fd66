"""Compare each job with its reference SQL definition on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rezone.catalog import JOBS
from rezone.definitions import has_sql_definition
from tests.support import assert_same_table, run_reference_query

JOBS_WITH_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if not has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. They run concurrently because small jobs mostly wait on their stages."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(request, results, name, tables):
    assert_same_table(
        results[name, tables].result(),
        run_reference_query(request.getfixturevalue(tables), name),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_definition_returns_rows_unless_input_is_empty(
    results, name, tables
):
    assert bool(results[name, tables].result().num_rows) == (tables != "empty_dir")
