"""Build point-in-time customer features and the outcomes observed after each cutoff date.

Cutoffs are month ends. Activity is truncated at the cutoff before features are computed, to prevent data leakage.
All features use min, max and union aggregates, which are robust to duplicate or restated rows and let partial
aggregation reduce a large account to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import (
    day_index_to_date,
    date_to_day_index,
    month_end,
    month_index,
    month_start,
)
from tenura.operators.coverage import clip_to_date_range, drop_null_customer_ids
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.sources.schemas import CATEGORY, COUNTRY
from tenura.sources.scratch import prepare_lookup_table

_RECENT_DAYS = (30, 90, 180, 365)

# SQL expressions over a customer's history. The threshold indicators let a linear model fit nonlinear effects.
FEATURES = (
    *(f"days_in_last_{days} / {days}" for days in _RECENT_DAYS),
    "ln(1 + tenure_days)",
    "ln(1 + idle_days)",
    "ln(1 + days_since_start)",
    "ln(active_months)",
    "ln(active_runs)",
    "ln(1 + streak_months)",
    "active_months / (1 + tenure_days / 30.4)",
    "several_running",
    "several_subscriptions",
    "last_length < 28",
    "only_took_over",
    "days_since_shared_start IS NOT NULL",
    "days_since_shared_start = days_since_start",
    "ln(1 + coalesce(days_since_own_start, 2000))",
    *(f"idle_days > {days}" for days in (0, 7, 20, 60, 90, 180, 365, 730)),
    *(f"tenure_days > {days}" for days in (31, 62, 92, 183)),
    *(f"running_days > {days}" for days in (31, 92)),
    *(f"idle_days = 0 AND paid_days_ahead > {days}" for days in (31, 61, 122)),
    *(f"longest_period > {days}" for days in (31, 92)),
)


def build_histories(activity: DataFrame, cutoff_months: Sequence[int]) -> DataFrame:
    """Return one row per ``cutoff`` month and customer active by its end. Times count back from the cutoff date."""
    observed_spans = (
        _spans_per_cutoff(activity, cutoff_months)
        .where("lo <= cutoff_day")
        .join(
            prepare_lookup_table(_shared_subscriptions(activity)),
            "subscription_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "subscription_id",
            "cutoff",
            "shared_since <= cutoff_day AS is_shared",
            "coalesce(customer_id <> first_holder, false) AS is_taken_over",
            "cutoff_day - lo AS start_age",
            "greatest(cutoff_day - hi, 0) AS end_age",
            "cutoff - first_month AS start_month_age",
            "greatest(cutoff - last_month, 0) AS end_month_age",
        )
        .selectExpr(
            "*",
            "if(end_age > 0, start_age - end_age + 1, NULL) AS closed_length",
            "if(end_age = 0, subscription_id, NULL) AS running_id",
        )
    )
    summaries = observed_spans.groupBy("customer_id", "cutoff").agg(
        bitsets.union_of_spans("end_age", "start_age", max(_RECENT_DAYS)).alias("days"),
        bitsets.union_of_spans("end_month_age", "start_month_age").alias("months"),
        F.expr("max(start_age) AS tenure_days"),
        F.expr("min(start_age) AS days_since_start"),
        F.expr("bool_and(is_taken_over) AS only_took_over"),
        F.expr("min(if(is_shared, start_age, NULL)) AS days_since_shared_start"),
        F.expr("min(if(is_shared, NULL, start_age)) AS days_since_own_start"),
        F.expr("min(end_age) AS idle_days"),
        F.expr("min(end_month_age) AS idle_months"),
        F.expr("max(if(end_age = 0, start_age, 0)) AS running_days"),
        F.expr("max(closed_length) AS longest_period"),
        # Days past the cutoff that a closed period would cover if renewed once for the same duration.
        F.expr("max(closed_length - end_age) AS paid_days_ahead"),
        F.expr("min(running_id) < max(running_id) AS several_running"),
        F.expr("min(subscription_id) < max(subscription_id) AS several_subscriptions"),
    )
    return summaries.withColumns(
        {
            **{
                f"days_in_last_{days}": bitsets.count_set_bits("days", days)
                for days in _RECENT_DAYS
            },
            "last_length": F.expr(
                "if(idle_days > 0, days_since_start - idle_days + 1, NULL)"
            ),
            "active_months": bitsets.count_set_bits("months"),
            "active_runs": bitsets.count_runs("months"),
            "streak_months": bitsets.next_clear_bit("months", "0"),
        }
    ).drop("days", "months")


def build_outcomes(
    activity: DataFrame, cutoff_months: Sequence[int], horizon: int
) -> DataFrame:
    """Count active days and months in the ``horizon`` months after each ``cutoff``, per customer active in them."""
    day_bits = bitsets.union_of_spans(
        "lo - cutoff_day - 1", "least(hi, horizon_day) - cutoff_day - 1", 31 * horizon
    )
    month_bits = bitsets.union_of_spans(
        "first_month - cutoff - 1", "last_month - cutoff - 1", horizon
    )
    future_activity = (
        _spans_per_cutoff(activity, cutoff_months, horizon)
        .where("hi > cutoff_day AND lo <= horizon_day")
        .groupBy("customer_id", "cutoff")
        .agg(day_bits.alias("days"), month_bits.alias("months"))
    )
    return future_activity.select(
        "customer_id",
        "cutoff",
        bitsets.count_set_bits("days", 31 * horizon).alias("days_ahead"),
        bitsets.count_set_bits("months", horizon).alias("months_ahead"),
    )


def build_examples(
    activity: DataFrame,
    customers: DataFrame,
    acq_orders: DataFrame,
    cutoff_months: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Join histories to outcomes, country and category, and add the outcome window length as ``horizon_days``."""
    horizon_days = F.datediff(
        month_start(F.col("cutoff") + horizon + 1), month_start(F.col("cutoff") + 1)
    )
    return (
        build_histories(activity, cutoff_months)
        .join(
            build_outcomes(activity, cutoff_months, horizon),
            ["customer_id", "cutoff"],
            "left",
        )
        .fillna(0, ["days_ahead", "months_ahead"])
        .withColumn("horizon_days", horizon_days)
        .join(deduplicate_customer_labels(customers, COUNTRY), "customer_id", "left")
        .join(deduplicate_customer_labels(acq_orders, CATEGORY), "customer_id", "left")
    )


def _shared_subscriptions(activity: DataFrame) -> DataFrame:
    """Return multi-account subscriptions with their ``first_holder`` and the first day another account held them."""
    spans = clip_to_date_range(drop_null_customer_ids(activity)).dropna(
        subset=["subscription_id"]
    )
    shared_flags = spans.groupBy("subscription_id").agg(
        F.expr("min(customer_id) < max(customer_id) AS passed")
    )
    shared = spans.join(
        prepare_lookup_table(shared_flags.where("passed")), "subscription_id"
    )
    first_holders = shared.groupBy("subscription_id").agg(
        F.expr("min(struct(lo, customer_id)).customer_id AS first_holder")
    )
    transfers = shared.join(
        prepare_lookup_table(first_holders), "subscription_id"
    ).where("customer_id <> first_holder")
    return transfers.groupBy("subscription_id", "first_holder").agg(
        F.min("lo").alias("shared_since")
    )


def _spans_per_cutoff(
    activity: DataFrame, cutoff_months: Sequence[int], horizon: int = 0
) -> DataFrame:
    """Return one row per span and cutoff, with the span's bounds as day and month indices."""
    stack_args = ", ".join(
        f"{month}, {date_to_day_index(month_end(month))}, {date_to_day_index(month_end(month + horizon))}"
        for month in cutoff_months
    )
    return (
        clip_to_date_range(
            drop_null_customer_ids(activity),
            last_day=month_end(max(cutoff_months) + horizon),
        )
        .withColumns(
            {
                "first_month": month_index(day_index_to_date("lo")),
                "last_month": month_index(day_index_to_date("hi")),
            }
        )
        .selectExpr(
            "*",
            f"stack({len(cutoff_months)}, {stack_args}) AS (cutoff, cutoff_day, horizon_day)",
        )
    )
