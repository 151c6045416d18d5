"""Analyze each customer's concurrent and consecutive subscriptions.

Resellers can have a very large number of subscriptions, so these operators avoid pairwise self-joins. Each one
pre-aggregates to at most one row per customer and date before any customer-level window or aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import day_index_to_date, validate_calendar_date
from tenura.functions.intervals import merge_intervals, running_total
from tenura.operators.coverage import clip_to_date_range, filter_valid_activity
from tenura.sources.schemas import SUBSCRIPTION_KEY

# Pointer doubling over an array of links, each holding its parent's 1-based position, or 0 if it has none. Each pass
# points every link at its grandparent, so a chain of n links is resolved in log2(n) passes.
_RESOLVE_ROOTS = """
    aggregate(
        sequence(0, int(log2(size(links)))),
        transform(links, link -> struct(
            int(array_position(starts, link.predecessor_start)) AS parent,
            link.predecessor_id AS root_id,
            link.predecessor_start AS root_start,
            1L AS switches
        )),
        (paths, pass) -> transform(paths, path -> if(path.parent = 0, path, struct(
            paths[path.parent - 1].parent AS parent,
            paths[path.parent - 1].root_id AS root_id,
            paths[path.parent - 1].root_start AS root_start,
            paths[path.parent - 1].switches + path.switches AS switches
        )))
    )
"""


def overlap_share(activity: DataFrame) -> DataFrame:
    """Compute the share of customers who ever had overlapping subscriptions, by join year and overall (null year).

    Sorted by start date, overlapping periods form contiguous groups. A group has multiple subscriptions if and only
    if two adjacent rows differ in subscription, so each row is compared only with the previous one.
    """
    period_starts = (
        filter_valid_activity(activity)
        .groupBy("customer_id", "from_date")
        .agg(
            F.max("to_date").alias("to_date"),
            F.min("subscription_id").alias("subscription"),
            F.expr("min(subscription_id) < max(subscription_id) AS several"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("from_date")
    overlaps_prior = F.col("from_date") <= F.max("to_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    subscription_changed = F.col("subscription") != F.lag("subscription").over(
        customer_window
    )
    return (
        period_starts.withColumn(
            "shares_a_day", F.col("several") | (overlaps_prior & subscription_changed)
        )
        .groupBy("customer_id")
        .agg(
            F.expr("bigint(year(min(from_date))) AS join_year"),
            F.bool_or("shares_a_day").alias("shares_a_day"),
        )
        .rollup("join_year")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("shares_a_day").alias("overlapping_customers"),
        )
        .withColumn("overlap_share", F.expr("overlapping_customers / customers"))
    )


def peak_concurrency(activity: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's peak concurrent subscriptions, first peak date, overlap days and subscription days."""
    daily_deltas = (
        merge_intervals(
            clip_to_date_range(
                filter_valid_activity(activity), last_day=validate_calendar_date(as_of)
            ),
            SUBSCRIPTION_KEY,
        )
        .selectExpr("customer_id", "stack(2, lo, 1, hi + 1, -1) AS (day, change)")
        .groupBy("customer_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    concurrency = daily_deltas.withColumns(
        {
            "held": running_total("change", ["customer_id"], "day"),
            "days": F.lead("day").over(customer_window) - F.col("day"),
        }
    )
    return concurrency.groupBy("customer_id").agg(
        F.max("held").alias("peak_subscriptions"),
        day_index_to_date(F.expr("min_by(day, struct(-held, day))")).alias(
            "first_peak_date"
        ),
        F.expr("sum(if(held > 1, days, 0)) AS overlap_days"),
        F.expr("sum(held * days) AS subscription_days"),
    )


def subscription_succession(activity: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Trace each subscription back through plan switches to its root subscription.

    The predecessor is the customer's most recently ended subscription, 1 to ``max_gap_days`` days before the start,
    with ties broken by lowest ID. It depends only on the start date, so chains are resolved per customer and date.
    This bounds each customer's link array to one element per day, regardless of the number of subscriptions.
    """
    subscriptions = (
        filter_valid_activity(activity)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(F.min("from_date").alias("first_day"), F.max("to_date").alias("last_day"))
    )
    links = F.sort_array(
        F.collect_list(F.struct("first_day", "predecessor_id", "predecessor_start"))
    )
    chains = (
        _find_predecessors(subscriptions, max_gap_days)
        .groupBy("customer_id")
        .agg(links.alias("links"))
        .withColumn("starts", F.col("links.first_day"))
        .selectExpr(
            "customer_id",
            f"inline(arrays_zip(links, {_RESOLVE_ROOTS})) AS (link, path)",
        )
        .select("customer_id", "link.first_day", "link.predecessor_id", "path.*")
    )
    return subscriptions.join(chains, ["customer_id", "first_day"], "left").selectExpr(
        *SUBSCRIPTION_KEY,
        "predecessor_id",
        "coalesce(root_id, subscription_id) AS root_subscription_id",
        "coalesce(root_start, first_day) AS root_start_date",
        "coalesce(switches, 0) AS switches",
    )


def _find_predecessors(subscriptions: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the predecessor subscription, if any, for each customer and subscription start date."""
    end_event_sql = "struct(last_day, subscription_id AS predecessor_id, first_day AS predecessor_start)"
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        subscriptions.selectExpr(
            "customer_id",
            f"stack(2, first_day, NULL, last_day, {end_event_sql}) AS (day, ending)",
        )
        .groupBy("customer_id", "day")
        .agg(
            F.expr("bool_or(ending IS NULL) AS has_start"),
            F.min("ending").alias("ending"),
        )
        .withColumn(
            "previous", F.last("ending", ignorenulls=True).over(preceding_window)
        )
        .where(
            F.col("has_start")
            & (F.datediff("day", "previous.last_day") <= max_gap_days)
        )
        .selectExpr(
            "customer_id",
            "day AS first_day",
            "previous.predecessor_id",
            "previous.predecessor_start",
        )
    )
