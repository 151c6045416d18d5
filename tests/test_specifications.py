"""Every job that has a SQL statement returns just what that gives, on ordinary, awkward and empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tenura.plans import JOBS, building, reporting
from tenura.plans.specifications import has_specification, render_specification
from tests.support import assert_same_table, get_physical_plan, sql

JOBS_WITH_SPECIFICATION = [name for name in JOBS if has_specification(name)]


@pytest.fixture(scope="module", params=["small", "awkward", "empty", "odd"])
def run(request, spark, tmp_path_factory):
    """All jobs on one source, a few at a time: their results to come, and the plan of every frame that they compute."""
    source = request.getfixturevalue(request.param)
    reports = str(tmp_path_factory.mktemp("reports"))
    plans = []
    start_writing = DataFrameWriter.__init__

    def record_plan(writer, frame):
        plans.append(get_physical_plan(frame))
        start_writing(writer, frame)

    def result_of(job):
        frame = (
            job(spark, source, reports)
            if job.__module__ == reporting.__name__
            else job(spark, source)
        )
        plans.append(get_physical_plan(frame))
        return frame.toArrow()

    with mock.patch.object(
        DataFrameWriter, "__init__", record_plan
    ), ThreadPoolExecutor(4) as pool:
        building.get_or_build_monthly_table(spark, source, reports)
        results = {
            name: pool.submit(result_of, JOBS[name]) for name in JOBS_WITH_SPECIFICATION
        }
        yield SimpleNamespace(source=source, results=results, plans=plans)
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATION)
def test_job_matches_its_statement(run, name):
    assert_same_table(
        run.results[name].result(), sql(run.source, render_specification(name))
    )


@pytest.mark.parametrize(
    "step", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_no_plan_pairs_all_rows_or_calls_python_per_row(run, step):
    wait(run.results.values())
    assert len(run.plans) > len(JOBS_WITH_SPECIFICATION)
    assert not [plan for plan in run.plans if step in plan]


@pytest.mark.parametrize(
    "other", [[1.0, 1.0], [1.0, 2.000001], [1.0, None], [1.0], [1, 2]]
)
def test_the_comparison_notices_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"value": [1.0, 2.0]}), pa.table({"value": other}))
