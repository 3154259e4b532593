"""Verify that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from padron.cli import find_jobs
from padron.plans.statements import get_job_sql
from tests.support import assert_matches_sql, get_executed_plan, written_plans

JOBS = {name: job for name, job in find_jobs().items() if get_job_sql(job)}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "percentile(",
)


def check(spark, name, folder, written):
    spark.sparkContext.setJobDescription(name)
    result_df = JOBS[name](spark, folder)
    assert_matches_sql(JOBS[name], result_df, folder)
    plans = "\n".join([*written[name], get_executed_plan(result_df)])
    assert folder in plans, "the step that scans the tables was not recorded"
    assert not [operator for operator in SLOW_OPERATORS if operator in plans]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def outcomes(request, spark):
    """Check the selected jobs concurrently, since query planning dominates small jobs' runtime."""
    folder = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with written_plans(spark) as captured_plans:
        pool = ThreadPoolExecutor(8)
        yield {
            name: pool.submit(check, spark, name, folder, captured_plans)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name):
    outcomes[name].result()
