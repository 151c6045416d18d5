"""Test scalability: filters are pushed down to file scans, and hot keys are split across tasks."""

import json
import re
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import date, datetime, timedelta
from multiprocessing import get_context
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tenura.operators.selection import Selection
from tenura.plans import JOBS, analysis, loading, reporting
from tenura.session import build_session
from tenura.sources.schemas import INPUT_TABLES
from tenura.sources.scratch import prepare_lookup_table
from tests.support import get_physical_plan, session_settings, write_table

ROWS = 90_000
SKEW_PRONE_JOBS = [
    "subscription_periods",
    "monthly_activity",
    "coverage_spells",
    "overlap_share",
    "peak_concurrency",
    "subscription_succession",
    "foreign_key_audit",
    "winback_audience_export",
    "customer_country_history",
    "stream_activity_ingest",
    "stream_signup_conversion",
    "linked_monthly_rates",
    "customer_master",
    "recurring_revenue_movements",
    "revenue_close",
]
STREAMS_WITH_HISTORY = [
    "stream_signup_conversion",
    "stream_country_windows",
    "stream_customer_status",
]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, example):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(reporting.monthly_rates_filtered(spark, example))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(customer_country",
            "In(taxonomy",
            "Equal(month_start",
            "Equal(cohort",
        )
    )
    assert "customer_id" not in read_schema
    assert "active_days" not in read_schema


def test_month_level_reports_shuffle_customers_once(spark, example):
    assert (
        get_physical_plan(analysis.lifecycle_transitions(spark, example)).count(
            "hashpartitioning(customer_id"
        )
        == 1
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tenura.functions.rows.MAX_BROADCAST_ROWS", 10)
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id < 1000, id, 0) AS key", "xxhash64(id) AS value"
    )
    low_threshold_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with session_settings(spark, low_threshold_settings):
        joined_df = skewed_df.join(
            prepare_lookup_table(skewed_df.groupBy("key").count()), "key", "left"
        )
        assert joined_df.toArrow().num_rows == 200_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def write_skewed_source(folder):
    """Write skewed tables: one third of the rows share a hot key, one third are duplicates, and the rest are regular."""

    def make_period(i):
        start = date(2023, 1, 1) + timedelta(i % 500)
        if i % 3 == 1:
            return (-2, 0, date(2024, 7, 1), date(2024, 7, 31))
        return (i if i % 3 else -1, i, start, start + timedelta(i % 40))

    # All change events occur within the same second.
    timestamps = [datetime(2024, 9, 1, microsecond=i) for i in range(ROWS)]
    tables = {
        "activity": [make_period(i) for i in range(ROWS)],
        "customers": [(make_period(i)[0], "Aldermoor") for i in range(ROWS)],
        "activity_feed": [
            (i, ts, ts, *make_period(i)) for i, ts in enumerate(timestamps)
        ],
        "customer_feed": [
            (i, ts, ts, "insert", make_period(i)[0], f"country {i % 7}")
            for i, ts in enumerate(timestamps)
        ],
        "period_prices": [(*make_period(i)[:3], 1, 1, 999) for i in range(ROWS)],
    }
    tables["activity"] += [
        (-3 - i, 3 * i, date(2024, 1, 1), date(2024, 1, 9)) for i in range(200)
    ]
    for table in INPUT_TABLES:
        for part in range(4):
            write_table(
                f"{folder}/{table}.parquet/{part}.parquet",
                table,
                tables.get(table, [])[part::4],
            )


def append_uniform_feed_files(folder, file_name, customer_ids):
    """Append one file to each feed, with a signup and a renewal at a distinct timestamp for each customer."""
    timestamps = {
        customer_id: datetime(2024, 8, 17) + timedelta(minutes=5 * customer_id)
        for customer_id in customer_ids
    }
    renewals = [
        (i, ts, ts, i, i, ts.date(), ts.date() + timedelta(30))
        for i, ts in timestamps.items()
    ]
    signups = [(i, ts, ts, "insert", i, "Brevia") for i, ts in timestamps.items()]
    for table, rows in (("activity_feed", renewals), ("customer_feed", signups)):
        write_table(f"{folder}/{table}.parquet/{file_name}.parquet", table, rows)


def run_on_stored_tables(run_job, folder):
    """Build a warehouse and run reports on it, then run merges and streams on a small batch after a large history."""
    source = f"{folder}/source"
    target = f"{folder}/warehouse"
    start_dates = [date(2019, 1, 1) + timedelta(i % 2000) for i in range(ROWS)]
    activity = [
        (i, i, start, start + timedelta(30)) for i, start in enumerate(start_dates)
    ]
    write_table(f"{source}/activity.parquet", "activity", activity)
    write_table(
        f"{source}/customers.parquet",
        "customers",
        [(i, "Aldermoor") for i in range(ROWS)],
    )
    write_table(f"{source}/acq_orders.parquet", "acq_orders", [])
    append_uniform_feed_files(source, "first", range(300))
    run_job("build", "build_warehouse", source, target)
    run_job("whole report", "monthly_rates", source, target)
    run_job(
        "one month",
        "monthly_rates",
        source,
        target,
        selection=Selection(months=(date(2024, 3, 1),) * 2),
    )
    for name in ("latest_kpis", "periods_merge", "monthly_activity_refresh"):
        run_job(name, name, source, target)
    run_job("report after refresh", "monthly_rates", source, target)
    for label, customer_ids in (
        ("history", range(300, ROWS - 3)),
        ("first batch", [ROWS - 3]),
        ("small batch", [ROWS - 1]),
    ):
        append_uniform_feed_files(source, label, customer_ids)
        for name in STREAMS_WITH_HISTORY:
            run_job(f"{name}, {label}", name, source, target, read_result=False)


@mock.patch("tenura.functions.rows.MAX_BROADCAST_ROWS", 100)
@mock.patch("tenura.sources.warehouse.BUCKET_BYTES", 30_000)
def run_with_event_log(source, log_folder):
    """Run the jobs with cluster-like settings: many shuffle partitions and almost no broadcast joins."""
    spark = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": log_folder,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )

    def run_job(label, name, *paths, read_result=True, **options):
        spark.sparkContext.setLocalProperty("job.name", label)
        result = JOBS[name](spark, *paths, **options)
        if read_result:
            result.write.format("noop").mode("append").save()

    for name in SKEW_PRONE_JOBS:
        run_job(name, name, source)
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    run_on_stored_tables(run_job, log_folder)
    spark.stop()


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    """Return each run's per-task row counts for shuffle reads (``shuffle``) and file scans (``files``)."""
    source, log_folder = (
        str(tmp_path_factory.mktemp(name)) for name in ("skewed", "events")
    )
    write_skewed_source(source)
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as pool:
        pool.submit(run_with_event_log, source, log_folder).result()
    (event_log,) = Path(log_folder).glob("local-*")
    job_by_stage = {}
    row_counts = SimpleNamespace(shuffle=defaultdict(list), files=defaultdict(list))
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                "job.name"
            ]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            name, metrics = job_by_stage[event["Stage ID"]], event["Task Metrics"]
            row_counts.shuffle[name].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            row_counts.files[name].append(metrics["Input Metrics"]["Records Read"])
    return row_counts


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_hot_key_does_not_skew_shuffle_reads(rows_read, name):
    assert 0 < max(rows_read.shuffle[name]) < ROWS / 3 / 2


@pytest.mark.parametrize("report", ["one month", "latest_kpis"])
def test_report_on_short_month_range_prunes_table_scan(rows_read, report):
    assert 0 < sum(rows_read.files[report]) < sum(rows_read.files["whole report"]) / 4


def test_merge_shuffles_only_affected_rows_and_avoids_merge_on_read(rows_read):
    assert 0 < sum(rows_read.shuffle["periods_merge"]) < ROWS / 10
    assert 0 < sum(rows_read.shuffle["report after refresh"]) < 1000


@pytest.mark.parametrize("name", STREAMS_WITH_HISTORY)
def test_small_batch_does_not_rescan_full_history(rows_read, name):
    assert 0 < sum(rows_read.files[f"{name}, small batch"]) < ROWS / 4


def test_export_archive_is_scanned_once(spark, awkward):
    assert (
        get_physical_plan(loading.csv_bad_lines(spark, awkward)).count("FileScan") == 1
    )
