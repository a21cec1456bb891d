"""Test every exact job against its reference SQL on sample, edge-case and empty tables.

The edge-case tables use cluster-style storage and query planning to cover alternate code paths.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from playtally.jobs import Job, discover_jobs
from playtally.plain_sql import get_reference_sql
from tests.support import assert_matches_sql, cluster_planning

EXACT_JOBS = [job for job in discover_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark) -> dict[Job, Future]:
    """Return a comparison future per selected job. Small jobs mostly wait, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)
    job_input = (
        request.getfixturevalue("odd_by_date") if request.param == "odd" else data_dir
    )
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare_with_sql(job: Job) -> None:
        assert_matches_sql(job(spark, job_input), job, data_dir)

    planning_context = (
        cluster_planning(spark) if request.param == "odd" else nullcontext()
    )
    with planning_context, ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(compare_with_sql, job)
            for job in EXACT_JOBS
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
