"""Customer activity coverage: the definition of "active" shared by the daily, weekly, monthly and quarterly reports.

A customer is active on every calendar day within the date range of any of its activity rows, both ends inclusive.
Rows with null or reversed dates cover no days, and overlapping subscriptions count once.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    day_index_to_date,
    day_index,
    month_end,
    month_index,
    reporting_month,
)
from tenura.functions.intervals import explode_range, merge_intervals


def drop_null_customer_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id``."""
    return df.where("customer_id IS NOT NULL")


def filter_valid_activity(activity: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and dates whose period ends on or after its start."""
    return drop_null_customer_ids(activity).where(
        "subscription_id IS NOT NULL AND from_date <= to_date"
    )


def clip_to_date_range(
    activity: DataFrame,
    to_index: Callable[[Column], Column] = day_index,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Keep rows that overlap the date range and add their clipped bounds as the period indexes ``lo`` and ``hi``."""
    start = F.greatest("from_date", F.lit(max(first_day, CALENDAR_START)))
    end = F.least("to_date", F.lit(min(last_day, CALENDAR_END)))
    # The first two predicates can be pushed down to the scan, and they also drop null dates.
    in_range = (
        (F.col("from_date") <= last_day)
        & (F.col("to_date") >= first_day)
        & (start <= end)
    )
    return activity.where(in_range).withColumns(
        {"lo": to_index(start), "hi": to_index(end)}
    )


def compute_active_spells(
    activity: DataFrame, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> DataFrame:
    """Return each customer's spells of consecutive active days in a range as day-indexed ``merge_intervals`` output."""
    return merge_intervals(
        clip_to_date_range(
            drop_null_customer_ids(activity), day_index, first_day, last_day
        ),
        ["customer_id"],
    )


def active_months(activity: DataFrame, as_of: date) -> DataFrame:
    """Return the ``months`` bitset and ``first_month`` of each customer active by the end of the as-of month."""
    spans = clip_to_date_range(
        drop_null_customer_ids(activity),
        month_index,
        last_day=month_end(reporting_month(as_of)),
    )
    return spans.groupBy("customer_id").agg(
        F.min("lo").alias("first_month"),
        bitsets.union_of_spans("lo", "hi").alias("months"),
    )


def explode_months(
    active_months: DataFrame, first_month: str | int, last_month: str | int
) -> DataFrame:
    """Explode ``active_months`` output to a row per ``month`` in range, with ``is_active``/``was_active``."""
    return active_months.withColumn(
        "month", explode_range(first_month, last_month)
    ).withColumns(
        {
            "is_active": bitsets.contains("months", "month"),
            "was_active": bitsets.contains("months", "month - 1"),
        }
    )


def coverage_spells(activity: DataFrame) -> DataFrame:
    """Return each customer's spells, numbered in date order, with their length and preceding gap in days."""
    return compute_active_spells(activity).select(
        "customer_id",
        F.expr("bigint(number) AS spell_number"),
        day_index_to_date("lo").alias("spell_start"),
        day_index_to_date("hi").alias("spell_end"),
        F.expr("hi - lo + 1L AS spell_days"),
        F.expr("lo - previous_hi - 1L AS gap_days_before"),
    )


def explode_active_days(activity: DataFrame) -> DataFrame:
    """Return one row per customer and active day. Null ids are treated as a single customer.

    Intervals are merged before they are exploded, so the daily rows have no duplicates and are never shuffled.
    """
    days = merge_intervals(clip_to_date_range(activity), ["customer_id"]).withColumn(
        "day", explode_range("lo", "hi")
    )
    return days.select(
        "customer_id", day_index_to_date("day").alias("date_day")
    ).withColumn("month_start_date", F.trunc("date_day", "month"))


def summarize_date_range(
    activity: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Summarize activity within a date range per active customer: active days and months, longest spell and gap."""
    first_month, last_month, previous_month = (
        month_index(day_index_to_date(bound)) for bound in ("lo", "hi", "previous_hi")
    )
    additional_months = last_month - F.greatest(first_month - 1, previous_month)
    return (
        compute_active_spells(activity, first_day, last_day)
        .groupBy("customer_id")
        .agg(
            F.expr("sum(hi - lo + 1) AS active_days"),
            F.sum(additional_months).alias("active_months"),
            day_index_to_date(F.min("lo")).alias("first_active_day"),
            day_index_to_date(F.max("hi")).alias("last_active_day"),
            F.expr("max(hi - lo + 1L) AS longest_run_days"),
            F.expr("coalesce(max(lo - previous_hi - 1L), 0) AS longest_gap_days"),
        )
    )
