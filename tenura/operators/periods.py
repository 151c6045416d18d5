"""The period fact table (one row per renewal period) and related billing cycle and renewal analyses."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.rows import may_have_hot_key, union_all
from tenura.operators.coverage import filter_valid_activity
from tenura.sources.schemas import PERIOD_KEY, SUBSCRIPTION_KEY

_DERIVED_COLUMNS = (
    "subscription_period_end_date",
    "subscription_start_date",
    "subscription_period",
)
# Metadata column set by incremental merges to record how a row has changed since the last full build.
_CHANGE_KIND_COLUMN = "_change_kind"


def renewal_order_window() -> WindowSpec:
    """Return a per-subscription window ordered by start date, nulls first. Expects at most one row per start date."""
    return Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("from_date")


def deduplicate_periods(activity: DataFrame) -> DataFrame:
    """Keep the latest end date per subscription and start date, since the source restates periods under that key."""
    return activity.groupBy(*SUBSCRIPTION_KEY, "from_date").agg(
        F.max("to_date").alias("to_date")
    )


def subscription_periods(activity: DataFrame) -> DataFrame:
    """Build the period fact: deduplicated periods with their subscription start date and period number.

    Deduplication and numbering share one shuffle and one sort. Only subscriptions with too many rows for one task are
    deduplicated beforehand. A customer's subscriptions are co-located so that downstream steps can pre-aggregate to one
    row per customer before shuffling. Customers with too many rows for one task are partitioned by subscription.
    """
    is_hot_key = may_have_hot_key(activity, SUBSCRIPTION_KEY)
    hot_key_periods = deduplicate_periods(activity.where(is_hot_key))
    periods = (
        activity.where(~is_hot_key)
        .select(*hot_key_periods.columns)
        .union(hot_key_periods)
    )
    partition_key = F.when(
        may_have_hot_key(activity, ["customer_id"]), F.xxhash64(*SUBSCRIPTION_KEY)
    )
    partition_key = partition_key.otherwise(F.xxhash64("customer_id"))
    # The subscription key determines "lot", so adding it lets the windows reuse the shuffle without changing results.
    window = Window.partitionBy(*SUBSCRIPTION_KEY, "lot").orderBy("from_date")
    return _numbered(
        _keep_latest_end_dates(
            periods.repartition(partition_key).withColumn("lot", partition_key), window
        ),
        window,
    )


def _keep_latest_end_dates(activity: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate like ``deduplicate_periods``, but with a window so that the output is in renewal order."""
    dedup_window = window.orderBy("from_date", F.desc("to_date"))
    is_latest = (F.row_number().over(dedup_window) == 1) | ~F.lag("from_date").over(
        dedup_window
    ).eqNullSafe(F.col("from_date"))
    return (
        activity.withColumn("is_latest", is_latest).where("is_latest").drop("is_latest")
    )


def _numbered(
    periods: DataFrame, window: WindowSpec, *passthrough_columns: str
) -> DataFrame:
    return periods.select(
        *SUBSCRIPTION_KEY,
        F.expr("from_date AS subscription_period_start_date"),
        F.expr("to_date AS subscription_period_end_date"),
        F.min("from_date")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("subscription_start_date"),
        F.row_number().over(window).cast("long").alias("subscription_period"),
        *passthrough_columns,
    )


def as_activity(periods: DataFrame) -> DataFrame:
    """Convert the period fact to the activity schema that most operators expect."""
    return periods.selectExpr(
        *SUBSCRIPTION_KEY,
        "subscription_period_start_date AS from_date",
        "subscription_period_end_date AS to_date",
    )


def merge_deliveries(periods: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the period fact rows to upsert for an incoming batch, each marked as 'inserted' or 'updated'.

    Affected subscriptions are rebuilt in full, because a late-arriving period renumbers the ones after it. Other
    subscriptions are not shuffled. Keeping the latest end date makes the merge idempotent and independent of delivery
    order, and means no change is ever reverted.
    """
    affected = with_change_kind(filter_by_batch_keys(periods, batch, SUBSCRIPTION_KEY))
    existing = affected.selectExpr(
        *SUBSCRIPTION_KEY,
        "subscription_period_start_date AS from_date",
        "subscription_period_end_date AS to_date",
        "change_kind <> 'inserted' AS was_built",
        *(f"{name} AS old_{name}" for name in _DERIVED_COLUMNS),
    )
    passthrough_columns = ["was_built", *(f"old_{name}" for name in _DERIVED_COLUMNS)]
    # Periods are unique on each side, so an existing row is directly followed by its incoming match, if there is one.
    merge_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy(
        "from_date", F.asc_nulls_last("was_built")
    )
    start_key = F.struct("from_date")
    incoming_end = F.when(
        F.lead(start_key).over(merge_window) == start_key,
        F.lead("to_date").over(merge_window),
    )
    is_duplicate = F.lag(start_key).over(merge_window).eqNullSafe(start_key)
    deduplicated = (
        union_all([existing, deduplicate_periods(batch)])
        .withColumns(
            {"to_date": F.greatest("to_date", incoming_end), "is_second": is_duplicate}
        )
        .where("NOT is_second")
    )
    has_changed = " OR ".join(f"NOT {name} <=> old_{name}" for name in _DERIVED_COLUMNS)
    upserts = _numbered(
        deduplicated, renewal_order_window(), *passthrough_columns
    ).where(has_changed)
    return upserts.selectExpr(
        *PERIOD_KEY,
        *_DERIVED_COLUMNS,
        f"if(was_built, 'updated', 'inserted') AS {_CHANGE_KIND_COLUMN}",
    )


def with_change_kind(periods: DataFrame) -> DataFrame:
    """Expose the change-tracking metadata column as ``change_kind``, defaulting to 'unchanged' if null or absent."""
    change_kind = (
        F.col(_CHANGE_KIND_COLUMN)
        if _CHANGE_KIND_COLUMN in periods.columns
        else F.lit(None)
    )
    return periods.withColumn(
        "change_kind", F.coalesce(change_kind, F.lit("unchanged"))
    ).drop(_CHANGE_KIND_COLUMN)


def compute_length_distribution(activity: DataFrame) -> DataFrame:
    """Count periods by length in days. Periods with null or reversed dates have a null length.

    The shares use window functions over the aggregated result, which has only one row per length.
    """
    length_days = F.expr(
        "if(from_date <= to_date, datediff(to_date, from_date) + 1L, NULL) AS length_days"
    )
    length_counts = (
        deduplicate_periods(activity)
        .groupBy(length_days)
        .agg(F.count("*").alias("periods"))
    )
    valid_count_sql = "sum(if(length_days IS NULL, NULL, periods))"
    return length_counts.selectExpr(
        "*",
        "periods / sum(periods) OVER () AS share",
        f"{valid_count_sql} OVER (ORDER BY length_days) / {valid_count_sql} OVER () AS cumulative_share",
    )


def compute_renewal_funnel(activity: DataFrame, as_of: date) -> DataFrame:
    """Count the periods that have expired, were renewed, and were renewed without a gap, by period number."""
    periods = deduplicate_periods(activity.dropna(subset=SUBSCRIPTION_KEY)).withColumns(
        {
            "subscription_period": F.row_number()
            .over(renewal_order_window())
            .cast("long"),
            "next_start": F.lead("from_date").over(renewal_order_window()),
        }
    )
    is_renewed = F.col("next_start") <= as_of
    return (
        periods.where(F.expr("from_date <= to_date") & (F.col("to_date") < as_of))
        .groupBy("subscription_period")
        .agg(
            F.count("*").alias("due_periods"),
            F.count_if(is_renewed).alias("renewed_periods"),
            F.count_if(is_renewed & (F.datediff("next_start", "to_date") <= 1)).alias(
                "on_time_periods"
            ),
        )
        .withColumn("renewal_rate", F.expr("renewed_periods / due_periods"))
    )


def build_billing_calendar(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add daily counts of new subscriptions, renewals and period ends to the calendar dimension."""
    first_start = F.min("from_date").over(Window.partitionBy(*SUBSCRIPTION_KEY))
    start_event_sql = "if(from_date = first_start, 'new_subscriptions', 'renewals')"
    events = ("new_subscriptions", "renewals", "period_ends")
    daily_counts = (
        deduplicate_periods(filter_valid_activity(activity))
        .withColumn("first_start", first_start)
        .selectExpr(
            f"stack(2, from_date, {start_event_sql}, to_date, 'period_ends') AS (date_day, event)"
        )
        .groupBy("date_day")
        .agg(*(F.expr(f"count_if(event = '{event}') AS {event}") for event in events))
    )
    return calendar.join(daily_counts, "date_day", "left").fillna(0, events)
