"""Structured Streaming jobs that read the feeds as file sources.

By default, a job processes the files that have arrived since its last run with the same ``target`` and returns its
output table. Use ``pace`` to limit the micro-batch size or keep the job running.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenura.plans.building import stg_activity, stg_customers
from tenura.plans.defaults import AS_OF, FEED_AS_OF
from tenura.plans.registry import job
from tenura.sources.tables import read_stream
from tenura.sources.warehouse import Warehouse
from tenura.streaming import (
    country_windows,
    customer_status,
    ingest,
    lapse_alerts,
    monthly_counts,
    quality_monitor,
    signup_conversion,
)
from tenura.streaming.runner import AVAILABLE_NOW, Pace, run_flows


@job
def stream_activity_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest the activity feed into a validated, deduplicated table and quarantine invalid records."""
    warehouse = Warehouse(spark, target)
    feed = read_stream(spark, source, "activity_feed", pace.files_per_batch)
    run_flows(warehouse, ingest.flows(warehouse, feed), pace)
    return ingest.result(warehouse)


@job
def stream_customer_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = FEED_AS_OF,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update each subscriber's join date, latest end date and status, seeded from the bulk activity."""
    warehouse = Warehouse(spark, target)
    customer_status.seed_status_table(warehouse, stg_activity(spark, source))
    feed = read_stream(spark, source, "activity_feed", pace.files_per_batch)
    run_flows(warehouse, customer_status.flows(warehouse, feed), pace)
    return customer_status.result(warehouse, as_of)


@job
def stream_monthly_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = AS_OF,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain monthly active, new, reactivated and churned counts, handling out-of-order activity."""
    warehouse = Warehouse(spark, target)
    activity = read_stream(spark, source, "activity", pace.files_per_batch)
    run_flows(warehouse, monthly_counts.flows(warehouse, activity), pace)
    return monthly_counts.result(warehouse, as_of)


@job
def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Count the activity feed's records, failed checks and late arrivals per hour."""
    warehouse = Warehouse(spark, target)
    feed = read_stream(spark, source, "activity_feed", pace.files_per_batch)
    run_flows(warehouse, quality_monitor.flows(warehouse, feed), pace)
    return quality_monitor.result(warehouse)


@job
def stream_country_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Count subscription changes per country in sliding seven-day windows, separating out late-arriving records."""
    warehouse = Warehouse(spark, target)
    feed = read_stream(spark, source, "activity_feed", pace.files_per_batch)
    run_flows(
        warehouse,
        country_windows.build_flows(warehouse, feed, stg_customers(spark, source)),
        pace,
    )
    return country_windows.result(warehouse)


@job
def stream_signup_conversion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Join the sign-up and subscription streams to identify customers who convert within seven days."""
    warehouse = Warehouse(spark, target)
    signups = read_stream(spark, source, "customer_feed", pace.files_per_batch)
    subscriptions = read_stream(spark, source, "activity_feed", pace.files_per_batch)
    run_flows(
        warehouse, signup_conversion.flows(warehouse, signups, subscriptions), pace
    )
    return signup_conversion.result(warehouse)


@job
def stream_lapse_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Emit an alert when a subscription expires and no renewal arrives within three days."""
    warehouse = Warehouse(spark, target)
    feed = read_stream(spark, source, "activity_feed", pace.files_per_batch)
    run_flows(warehouse, lapse_alerts.flows(warehouse, feed), pace)
    return lapse_alerts.result(warehouse)
