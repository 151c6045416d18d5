"""Active customer metrics at daily granularity.

Periods are never exploded into days. Each spell emits a delta at its start and at its end; the deltas are summed
per day, and a running total over at most 5,479 days gives the active counts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.dates import (
    day_index_to_date,
    date_to_day_index,
    validate_calendar_date,
)
from tenura.functions.intervals import fill_gaps, running_total
from tenura.operators.coverage import compute_active_spells


def count_daily_active_customers(activity: DataFrame, as_of: date) -> DataFrame:
    """Count active, new, returning and lapsed customers per day, from the first active day through ``as_of``."""
    metrics = ("new_customers", "returning_customers", "lapsed_customers")
    deltas = (
        compute_active_spells(activity, last_day=validate_calendar_date(as_of))
        .selectExpr(
            "stack(2, lo, if(number = 1, 'new_customers', 'returning_customers'), hi + 1, 'lapsed_customers')"
        )
        .toDF("day", "move")
        .groupBy("day")
        .agg(
            *(F.expr(f"count_if(move = '{metric}') AS {metric}") for metric in metrics)
        )
    )
    net_change = F.expr("new_customers + returning_customers - lapsed_customers")
    return fill_gaps(deltas, [], "day", date_to_day_index(as_of)).select(
        day_index_to_date("day").alias("date_day"),
        running_total(net_change, [], "day").alias("active_customers"),
        *metrics,
    )


def count_rolling_active_customers(
    activity: DataFrame, as_of: date, window_sizes: Sequence[int] = (7, 28, 90)
) -> DataFrame:
    """Compute exact daily counts of distinct active customers in each trailing window, as ``active_7d`` etc.

    A spell is counted until it falls out of the window or the customer's next spell starts, whichever comes first.
    """
    window_sizes = list(dict.fromkeys(window_sizes))
    if not window_sizes or min(window_sizes) < 1:
        raise ValueError("trailing windows are at least one day wide")
    deltas = (
        compute_active_spells(activity, last_day=validate_calendar_date(as_of))
        .withColumn("width", F.explode(F.lit(window_sizes)))
        .selectExpr(
            "width", "stack(2, lo, 1, least(hi + width, next_lo), -1) AS (day, change)"
        )
        .groupBy("day")
        .agg(
            *(
                F.expr(f"sum(if(width = {size}, change, 0)) AS change_{size}")
                for size in window_sizes
            )
        )
    )
    return fill_gaps(deltas, [], "day", date_to_day_index(as_of)).select(
        day_index_to_date("day").alias("date_day"),
        *(
            running_total(f"change_{size}", [], "day").alias(f"active_{size}d")
            for size in window_sizes
        ),
    )


def compute_grace_period_churn(
    activity: DataFrame, as_of: date, grace_days: Sequence[int] = (0, 7, 30, 60)
) -> DataFrame:
    """Count lapses per month and grace period. A lapse is dated on the first inactive day after the grace period."""
    if not grace_days or min(grace_days) < 0:
        raise ValueError("a grace period is zero or more days")
    return (
        compute_active_spells(activity, last_day=validate_calendar_date(as_of))
        .withColumn("grace", F.explode(F.lit(sorted(set(grace_days)))))
        .withColumn("lapse_day", F.expr("hi + grace + 1"))
        .where(f"lapse_day < coalesce(next_lo, {date_to_day_index(as_of) + 1})")
        .withColumn(
            "month_start_date", F.trunc(day_index_to_date("lapse_day"), "month")
        )
        .groupBy(F.expr("bigint(grace) AS grace_days"), "month_start_date")
        .agg(
            F.count("*").alias("lapses"),
            F.count_distinct("customer_id").alias("lapsed_customers"),
            F.count("next_lo").alias("recovered_lapses"),
        )
    )
