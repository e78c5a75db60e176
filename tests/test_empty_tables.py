"""Test that every job handles empty input tables."""

import inspect
import re

import pytest

from tallywatch.cli import discover_jobs
from tests.support.comparing import get_physical_plan
from tests.support.running import in_background


def get_required_parameters(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


TABLE_JOBS = [
    job
    for job in discover_jobs().values()
    if get_required_parameters(job) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def outcomes(spark, empty_dir):
    def run_job(job):
        result_df = job(spark, empty_dir)
        return result_df, result_df.select("*").toArrow()

    with in_background(run_job, [(job,) for job in TABLE_JOBS]) as futures:
        yield futures


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_result_is_empty_and_plan_avoids_cross_joins_and_row_udfs(outcomes, job):
    result_df, arrow_table = outcomes[job,].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert arrow_table.num_columns and not arrow_table.num_rows
