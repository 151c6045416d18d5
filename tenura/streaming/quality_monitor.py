"""Compute hourly data quality metrics for the activity feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.sources.warehouse import Warehouse
from tenura.streaming.runner import Flow, build_table_flow

HOURLY_QUALITY = "feed_quality_hourly"
IS_LATE = "received_at > changed_at + INTERVAL 72 HOURS"

# Maps each metric name to the SQL predicate for the records it counts.
_COUNT_CONDITIONS = {
    "deliveries": "true",
    "null_ids": "customer_id IS NULL OR subscription_id IS NULL",
    "null_dates": "from_date IS NULL OR to_date IS NULL",
    "reversed_dates": "to_date < from_date",
    "late_deliveries": IS_LATE,
}
_SCHEMA = ", ".join(
    ["hour_start timestamp_ntz", *(f"{name} bigint" for name in _COUNT_CONDITIONS)]
)


def flows(store: Warehouse, feed: DataFrame) -> list[Flow]:
    """Build a flow that counts records and quality violations per arrival hour and upserts the updated hours.

    The state is only one row per hour (8,760 a year), so no watermark is needed and late records are always counted.
    """
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    )
    windowed_counts = feed.groupBy(F.window("received_at", "1 hour")).agg(*count_exprs)
    hourly_counts = windowed_counts.selectExpr(
        "window.start AS hour_start", *_COUNT_CONDITIONS
    )
    return [
        build_table_flow(
            store, HOURLY_QUALITY, hourly_counts, "update", key=["hour_start"]
        )
    ]


def result(store: Warehouse) -> DataFrame:
    """Return the metrics for every hour that received records, including the current partial hour."""
    return store.read(HOURLY_QUALITY, _SCHEMA)
