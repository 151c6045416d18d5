"""Incrementally maintain each subscriber's join date, latest end date and status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.key_sets import filter_by_batch_keys
from tenura.operators.coverage import drop_null_customer_ids
from tenura.operators.dimensions import get_customer_date_bounds, customer_status
from tenura.sources.scratch import materialize
from tenura.sources.warehouse import Warehouse
from tenura.streaming.runner import Flow

STATUS = "subscriber_status"


def seed_status_table(store: Warehouse, activity: DataFrame) -> None:
    """Initialize the status table from the bulk activity data if it doesn't exist yet."""
    if not store.has(STATUS):
        store.replace(
            STATUS,
            get_customer_date_bounds(drop_null_customer_ids(activity)).selectExpr(
                "*", "0L AS deliveries"
            ),
        )
    store.bucket(STATUS, ["customer_id"])


def flows(store: Warehouse, feed: DataFrame) -> list[Flow]:
    """Build a flow that merges each batch into the customer totals, reading and rewriting only the affected buckets."""
    deliveries = drop_null_customer_ids(feed).selectExpr(
        "customer_id",
        "from_date AS customer_join_date",
        "to_date AS latest_end_date",
        "1L AS deliveries",
    )

    def upsert_customers(batch_df: DataFrame, batch_name: str) -> None:
        incoming = materialize(_aggregate_totals(batch_df), store.spark)
        existing = filter_by_batch_keys(
            store.read(STATUS, near=incoming), incoming, ["customer_id"]
        )
        store.upsert(
            STATUS,
            _aggregate_totals(existing.unionByName(incoming)),
            ["customer_id"],
            batch_name,
        )

    return [Flow(STATUS, deliveries, upsert_customers)]


def result(store: Warehouse, as_of: date) -> DataFrame:
    """Return the status table. Status is computed at read time because a customer can expire without a new event."""
    return store.read(STATUS).select(
        "customer_id",
        "customer_join_date",
        "latest_end_date",
        customer_status(as_of),
        "deliveries",
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.min("customer_join_date").alias("customer_join_date"),
        F.max("latest_end_date").alias("latest_end_date"),
        F.sum("deliveries").alias("deliveries"),
    )
