"""Raise alerts for subscriptions whose paid period has expired without a renewal.

The latest arrival time serves as the current time. Each end date sets a renewal deadline, and pending deadlines are
persisted in a table so they survive restarts. Deadlines fall at midnight, so only the arrival date matters.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.sources.schemas import SUBSCRIPTION_KEY
from tenura.sources.warehouse import Warehouse
from tenura.streaming.runner import Flow

DEADLINES = "renewal_deadlines"
ALERTS = "lapse_alerts"
GRACE_DAYS = 3

_ALERT_KEY = [*SUBSCRIPTION_KEY, "paid_through", "alert_date"]
_SCHEMA = (
    "customer_id bigint, subscription_id bigint, paid_through date, alert_date date"
)


def flows(store: Warehouse, feed: DataFrame) -> list[Flow]:
    """Build a flow that stores each batch's deadlines and appends an alert for those that pass without a renewal.

    Files can arrive out of order and an unread one may contain the renewal, so alerts wait until the stream catches up.
    Each table's as-of date is the latest arrival date it has processed. A late file still raises its own alerts, but
    cannot retract any that were raised before it arrived.
    """

    def store_deadlines(batch_df: DataFrame, batch: str) -> None:
        if latest_arrival := batch_df.selectExpr("max(to_date(received_at))").first()[
            0
        ]:
            deadlines = compute_deadlines(batch_df).withColumn(
                "batch", F.lit(_parse_batch_id(batch))
            )
            as_of = max(latest_arrival, store.as_of(DEADLINES) or latest_arrival)
            store.append(
                DEADLINES, deadlines, batch, as_of=as_of, order_by=["alert_date"]
            )

    def raise_alerts() -> None:
        last_stored = store.batches(DEADLINES)[-1:]
        last_processed = store.batches(ALERTS)[-1:]
        if last_stored == last_processed:
            return
        deadlines = store.read(DEADLINES)
        as_of = store.as_of(DEADLINES)
        unprocessed = deadlines.where(
            F.col("batch") > max(map(_parse_batch_id, last_processed), default=-1)
        )
        since = min(
            unprocessed.selectExpr("min(received_on)").first()[0] or as_of,
            store.as_of(ALERTS) or as_of,
        )
        existing_alerts = store.read(ALERTS, _SCHEMA).where(F.col("alert_date") > since)
        missed_deadlines = find_missed_deadlines(deadlines, since, as_of)
        store.append(
            ALERTS,
            missed_deadlines.join(existing_alerts, _ALERT_KEY, "anti"),
            *last_stored,
            as_of=as_of,
        )

    return [Flow(ALERTS, feed, store_deadlines, when_caught_up=raise_alerts)]


def result(store: Warehouse) -> DataFrame:
    """Return all alerts raised so far."""
    return store.read(ALERTS, _SCHEMA)


def compute_deadlines(deliveries: DataFrame) -> DataFrame:
    """Return each subscription's distinct end dates with their renewal deadline and first arrival date.

    An end date received after its own deadline is excluded: it neither raises an alert nor suppresses an earlier one.
    """
    return (
        deliveries.dropna(subset=SUBSCRIPTION_KEY)
        .selectExpr(
            *SUBSCRIPTION_KEY,
            "to_date AS paid_through",
            f"date_add(to_date, {GRACE_DAYS + 1}) AS alert_date",
            "to_date(received_at) AS received_on",
        )
        .where("received_on < alert_date")
        .groupBy(*_ALERT_KEY)
        .agg(F.min("received_on").alias("received_on"))
    )


def find_missed_deadlines(deadlines: DataFrame, since: date, as_of: date) -> DataFrame:
    """Return the deadlines in ``(since, as_of]`` by which no later end date had arrived for the subscription."""
    renewal_window = (
        Window.partitionBy(*SUBSCRIPTION_KEY)
        .orderBy(F.desc("paid_through"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deadlines.where((F.col("alert_date") > since) & F.lit(since < as_of))
        .groupBy(*_ALERT_KEY)
        .agg(F.min("received_on").alias("received_on"))
        .withColumn("renewed_on", F.min("received_on").over(renewal_window))
        .where(
            (F.col("alert_date") <= as_of)
            & F.expr("renewed_on IS NULL OR renewed_on >= alert_date")
        )
        .select(*_ALERT_KEY)
    )


def _parse_batch_id(batch: str) -> int:
    return int(batch.rpartition("-")[2])
