"""Incrementally maintain monthly counts from subscription periods that may arrive out of order.

A state table holds each customer's set of active months. Each batch adds months to some sets, and the counts are
adjusted by the difference between the new and old sets' contributions. A period that fills a gap thus retracts a churn.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import (
    CALENDAR_END,
    month_index,
    month_start,
    reporting_month,
)
from tenura.functions.intervals import fill_gaps
from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.rows import sum_columns
from tenura.operators.coverage import active_months, explode_months
from tenura.operators.trends import COUNT_CONDITIONS, COUNTS_SCHEMA
from tenura.sources.scratch import materialize
from tenura.sources.warehouse import Warehouse
from tenura.streaming.runner import Flow

MONTH_SETS = "customer_active_months"
MONTHLY_COUNTS = "live_monthly_counts"

_SETS_SCHEMA = "customer_id bigint, months array<bigint>"


def flows(store: Warehouse, activity: DataFrame) -> list[Flow]:
    """Build a flow that updates the counts before upserting the month sets. This order keeps replays idempotent."""

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        incoming = materialize(active_months(batch_df, CALENDAR_END), store.spark)
        changed_sets = materialize(
            _find_changed_month_sets(
                store.read(MONTH_SETS, _SETS_SCHEMA, near=incoming), incoming
            )
        )
        if batch_name not in store.batches(MONTHLY_COUNTS):
            counts = store.read(MONTHLY_COUNTS, COUNTS_SCHEMA).unionByName(
                _compute_count_deltas(changed_sets)
            )
            store.replace(
                MONTHLY_COUNTS,
                counts.groupBy("month_start_date").agg(*sum_columns(COUNT_CONDITIONS)),
                batch_name,
            )
        store.upsert(
            MONTH_SETS,
            changed_sets.drop("previous_months"),
            ["customer_id"],
            batch_name,
        )

    return [Flow(MONTHLY_COUNTS, activity, apply_batch)]


def result(store: Warehouse, as_of: date) -> DataFrame:
    """Return the counts for every month from the first active month through the as-of month."""
    counts = store.read(MONTHLY_COUNTS, COUNTS_SCHEMA).select(
        month_index("month_start_date").alias("month"), *COUNT_CONDITIONS
    )
    dense_counts = fill_gaps(counts, [], "month", reporting_month(as_of))
    return dense_counts.select(
        month_start("month").alias("month_start_date"), *COUNT_CONDITIONS
    )


def _find_changed_month_sets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    previous_sets = filter_by_batch_keys(
        existing, incoming, ["customer_id"]
    ).selectExpr("customer_id", "months AS previous_months")
    merge_expr = (
        "coalesce(zip_with(months, previous_months, (a, b) -> a | b), months) AS months"
    )
    return (
        incoming.join(previous_sets, "customer_id", "left")
        .selectExpr("customer_id", merge_expr, "previous_months")
        .where("NOT months <=> previous_months")
    )


def _compute_count_deltas(changed_sets: DataFrame) -> DataFrame:
    signed_sets = (
        changed_sets.selectExpr(
            "stack(2, months, 1, previous_months, -1) AS (months, sign)"
        )
        .where("months IS NOT NULL")
        .withColumns(
            {
                "first_month": bitsets.next_set_bit("months"),
                "last_month": bitsets.last_set_bit("months"),
            }
        )
    )
    conditions = (
        "is_active",
        "month = first_month",
        "is_active AND NOT was_active AND month > first_month",
        "was_active AND NOT is_active",
    )
    return (
        explode_months(signed_sets, "first_month", "last_month + 1")
        .groupBy("month")
        .agg(
            *(
                F.expr(f"sum(if({condition}, sign, 0)) AS {name}")
                for name, condition in zip(COUNT_CONDITIONS, conditions)
            )
        )
        .select(month_start("month").alias("month_start_date"), *COUNT_CONDITIONS)
    )
