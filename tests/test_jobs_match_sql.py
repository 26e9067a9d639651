"""Tests that every job with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillwright.jobs import JOBS
from tillwright.plans import get_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected cases in a thread pool, because a single job on small tables leaves most cores idle."""

    def compare(name, tables):
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]), JOBS[name], data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
