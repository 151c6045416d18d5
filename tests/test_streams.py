"""Streaming results match batch results for any file split and after failures before or after any commit."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from tenura.plans import streams
from tenura.sources.warehouse import Warehouse
from tenura.streaming import country_windows, ingest, lapse_alerts, quality_monitor
from tenura.streaming.runner import Pace
from tests.samples import make_edge_case_tables, day
from tests.support import (
    assert_matches_specification,
    collect_multiset,
    sql,
    stopping,
    collect_tuples,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# (job, streaming source tables, number of tables written per micro-batch)
STREAM_CASES = [
    (streams.stream_activity_ingest, ["activity_feed"], 2),
    (streams.stream_customer_status, ["activity_feed"], 1),
    (streams.stream_monthly_counts, ["activity"], 2),
    (streams.stream_quality_monitor, ["activity_feed"], 1),
    (streams.stream_country_windows, ["activity_feed"], 3),
    (streams.stream_signup_conversion, ["activity_feed", "customer_feed"], 2),
    (streams.stream_lapse_alerts, ["activity_feed"], 2),
]
# Maps a job to its table of rejected rows and the SQL predicate that selects those rows.
REJECTED_ROWS_BY_STREAM = {
    streams.stream_activity_ingest: (
        ingest.QUARANTINE,
        "customer_id IS NULL OR subscription_id IS NULL OR (from_date <= to_date) IS NOT TRUE",
    ),
    streams.stream_country_windows: (
        country_windows.LATE_DELIVERIES,
        "(received_at - changed_at <= '72 hours') IS NOT TRUE",
    ),
}


def append_feed_file(source, table, rows):
    """Add a Parquet file to a feed, with a later modification time than the existing files."""
    feed_dir = Path(source, f"{table}.parquet")
    file_index = len(list(feed_dir.glob("*")))
    write_table(feed_dir / f"{file_index}.parquet", table, rows)
    os.utime(feed_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


@pytest.mark.parametrize(
    ("job", "feeds", "writes"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_stream_matches_batch_result_across_restarts(
    spark, awkward, tmp_path, target, job, feeds, writes
):
    tables = make_edge_case_tables(seed=1)
    source = str(tmp_path / "source")
    for table, rows in tables.items():
        if table not in feeds:
            append_feed_file(source, table, rows)
        elif job is streams.stream_lapse_alerts:
            rows.sort(key=lambda row: row[1])
        else:
            random.Random(7).shuffle(rows)
    failure_points = [
        None,
        (1, False),
        *((write_number, True) for write_number in range(1, writes + 1)),
        None,
    ]
    for chunk_index, failure_point in enumerate(failure_points):
        for feed in feeds:
            chunk_size = len(tables[feed]) // len(failure_points) + 1
            append_feed_file(
                source,
                feed,
                tables[feed][chunk_index * chunk_size : (chunk_index + 1) * chunk_size],
            )
        if failure_point:
            with stopping(*failure_point):
                job(spark, source, target, pace=ONE_FILE_PER_BATCH)
        result_df = job(spark, source, target, pace=ONE_FILE_PER_BATCH)
    assert_matches_specification(result_df, job.__name__, awkward)
    if job in REJECTED_ROWS_BY_STREAM:
        table, condition = REJECTED_ROWS_BY_STREAM[job]
        expected = sql(awkward, f"FROM activity_feed WHERE {condition}")
        assert collect_multiset(
            Warehouse(spark, target).read(table).drop("reason")
        ) == collect_multiset(expected)


def test_backfilled_period_retracts_churn_and_reactivation(spark, tmp_path, target):
    def run_monthly_counts():
        result_df = streams.stream_monthly_counts(
            spark, str(tmp_path), target, as_of=date(2024, 3, 1)
        )
        return [row[1:] for row in sorted(collect_tuples(result_df))]

    append_feed_file(
        tmp_path,
        "activity",
        [(1, 1, day(start), day(start)) for start in ("2024-01-05", "2024-03-05")],
    )
    assert run_monthly_counts() == [(1, 1, 0, 0), (0, 0, 0, 1), (1, 0, 1, 0)]
    append_feed_file(
        tmp_path, "activity", [(1, 1, day("2024-02-05"), day("2024-02-05"))]
    )
    assert run_monthly_counts() == [(1, 1, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0)]


def test_pending_deadline_survives_restart_and_alert_is_never_retracted(
    spark, tmp_path, target
):
    def append_and_get_alerts(received_at, *period):
        append_feed_file(tmp_path, "activity_feed", [(0, received_at, None, *period)])
        return collect_tuples(streams.stream_lapse_alerts(spark, str(tmp_path), target))

    expected_alert = (1, 10, date(2024, 9, 10), date(2024, 9, 14))
    heartbeat = (None, None, None, None)
    assert (
        append_and_get_alerts(datetime(2024, 9, 1), 1, 10, None, date(2024, 9, 10))
        == []
    )
    assert append_and_get_alerts(datetime(2024, 9, 13, 23, 59, 59), *heartbeat) == []
    assert append_and_get_alerts(datetime(2024, 9, 14), *heartbeat) == [expected_alert]
    assert append_and_get_alerts(
        datetime(2024, 9, 14), 1, 10, None, date(2024, 10, 10)
    ) == [expected_alert]
    assert append_and_get_alerts(datetime(2024, 9, 2), *heartbeat) == [expected_alert]


def test_alerts_wait_for_all_available_files_regardless_of_order(
    spark, awkward, tmp_path, target
):
    feed_rows = sorted(
        make_edge_case_tables(seed=1)["activity_feed"], key=lambda row: row[1]
    )
    for offset in (3, 0, 2, 1):
        append_feed_file(tmp_path, "activity_feed", feed_rows[offset::4])
    alerts_df = streams.stream_lapse_alerts(
        spark, str(tmp_path), target, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_specification(alerts_df, "stream_lapse_alerts", awkward)


def test_running_stream_emits_alerts_after_processing_backlog(spark, tmp_path, target):
    paid_periods = [
        (0, datetime(2024, 9, 1), None, 1, subscription_id, None, date(2024, 9, 10))
        for subscription_id in (1, 2)
    ]
    append_feed_file(tmp_path, "activity_feed", paid_periods)
    append_feed_file(
        tmp_path,
        "activity_feed",
        [(1, datetime(2024, 9, 20), None, None, None, None, None)],
    )
    append_feed_file(
        tmp_path,
        "activity_feed",
        [(2, datetime(2024, 9, 11), None, 1, 1, None, date(2024, 10, 10))],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_lapse_alerts,
            spark,
            str(tmp_path),
            target,
            pace=Pace(1, "2 seconds"),
        )
        try:
            deadline = time.monotonic() + 120
            while not Warehouse(spark, target).has(lapse_alerts.ALERTS):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(future.result()) == [
        (1, 2, date(2024, 9, 10), date(2024, 9, 14))
    ]


def test_processing_time_trigger_reads_new_files_until_stopped(spark, tmp_path, target):
    def add_file_and_wait(hour):
        write_table(
            tmp_path / "draft",
            "activity_feed",
            [(hour, datetime(2024, 9, 1, hour), None, 1, 1, None, None)],
        )
        (tmp_path / "draft").rename(tmp_path / f"activity_feed.parquet/{hour}.parquet")
        deadline = time.monotonic() + 120
        while quality_monitor.result(Warehouse(spark, target)).count() < hour:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    (tmp_path / "activity_feed.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_quality_monitor,
            spark,
            str(tmp_path),
            target,
            pace=Pace(every="1 second"),
        )
        try:
            add_file_and_wait(hour=1)
            add_file_and_wait(hour=2)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_empty_feed_returns_no_rows_and_leaves_session_unchanged(
    spark, tmp_path, target
):
    (tmp_path / "activity_feed.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert streams.stream_quality_monitor(spark, str(tmp_path), target).isEmpty()
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
