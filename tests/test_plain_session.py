"""Test that write tasks do not buffer all their rows, even in a SparkSession without the library's config."""

import json
import re
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import date, datetime
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tenura.plans import JOBS
from tests.support import write_source

WRITING_JOBS = [
    "monthly_activity_refresh",
    "periods_merge",
    "build_warehouse",
    "warehouse_catch_up",
    "customer_erasure",
    "warehouse_catalog",
    "warehouse_reclaim",
    "churn_drivers",
    "churn_mix_effects",
    "churn_spikes",
    "cohort_curves_selected",
    "cohort_matrix",
    "cohort_quality_index",
    "cohort_retention",
    "cohort_sizes",
    "filter_options",
    "latest_kpis",
    "month_bounds",
    "monthly_activity",
    "monthly_counts",
]


def run_with_event_log(source, log_folder):
    settings = {
        "spark.master": "local[2]",
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = SparkSession.builder.config(map=settings).getOrCreate()
    for name in WRITING_JOBS:
        spark.sparkContext.setJobDescription(name)
        JOBS[name](spark, source)
    spark.stop()


def iter_plan_nodes(plan):
    yield plan["simpleString"]
    for child in plan["children"]:
        yield from iter_plan_nodes(child)


@pytest.fixture(scope="module")
def steps(tmp_path_factory):
    """Map each job name to the nodes of all physical plans it executed."""
    timestamp = datetime(2024, 9, 1)
    log_folder = str(tmp_path_factory.mktemp("events"))
    source = write_source(
        tmp_path_factory.mktemp("source"),
        activity=[(i, i, date(2023, 12, 1), date(2024, 1, 31)) for i in (1, 2)],
        activity_feed=[
            (1, timestamp, timestamp, 1, 1, date(2022, 3, 1), date(2022, 3, 31))
        ],
        customer_feed=[(1, timestamp, timestamp, "delete", 2, None)],
    )
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as pool:
        pool.submit(run_with_event_log, source, log_folder).result()
    (event_log,), nodes_by_job = Path(log_folder).glob("local-*"), defaultdict(list)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            nodes_by_job[event["description"]] += iter_plan_nodes(
                event["sparkPlanInfo"]
            )
    return nodes_by_job


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_write_partitions_by_year_without_sorting(steps, name):
    assert any(
        re.search(r"InsertIntoHadoopFsRelationCommand .*\[part#", node)
        for node in steps[name]
    )
    assert not [node for node in steps[name] if node.startswith("Sort [part#")]


@pytest.mark.parametrize(
    "name", ["warehouse_catalog", "warehouse_reclaim", "build_warehouse"]
)
def test_build_does_not_aggregate_periods_before_row_number(steps, name):
    assert any("row_number()" in node for node in steps[name])
    assert not [
        node
        for node in steps[name]
        if re.match(r"HashAggregate\(keys=\[[^]]*from_date#", node)
    ]
