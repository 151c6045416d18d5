"""Apply the customer change feed (CDC) to derive current accounts, their history and the customers to erase.

Changes can arrive out of order. They are ordered by ``changed_at``, and the highest ``change_id`` breaks ties.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.dates import month_end, month_index, month_start, reporting_month
from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.ordering import OrderedGroups
from tenura.functions.rows import union_all
from tenura.operators.coverage import (
    active_months,
    drop_null_customer_ids,
    explode_months,
)
from tenura.sources.schemas import COUNTRY

_STATE_COLUMNS = ("changed_at", "change_id", "is_deleted", COUNTRY)


def change_rejection_reason() -> Column:
    """Return the reason for the first validation rule a change fails, or null if it is valid."""
    return (
        F.when(F.isnull("customer_id"), "null_customer")
        .when(F.isnull("changed_at"), "null_time")
        .when(
            F.expr(
                "change_type IS NULL OR change_type NOT IN ('insert', 'update', 'delete')"
            ),
            "unknown_type",
        )
    )


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the invalid change records as received, with their rejection ``reason``."""
    return feed.withColumn("reason", change_rejection_reason()).where(
        "reason IS NOT NULL"
    )


def valid_changes(feed: DataFrame) -> DataFrame:
    """Convert each valid change to the resulting account state."""
    return feed.where(change_rejection_reason().isNull()).selectExpr(
        "customer_id",
        "changed_at",
        "change_id",
        "change_type = 'delete' AS is_deleted",
        f"if(change_type = 'delete', NULL, {COUNTRY}) AS {COUNTRY}",
    )


def build_initial_states(customers: DataFrame) -> DataFrame:
    """Build each account's initial state from its minimum non-null country. Null ``changed_at`` means no start time."""
    accounts = (
        drop_null_customer_ids(customers)
        .groupBy("customer_id")
        .agg(F.min(COUNTRY).alias(COUNTRY))
    )
    return accounts.selectExpr(
        "customer_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "false AS is_deleted",
        COUNTRY,
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each account's latest state. ``max`` aggregates map-side, so each task shuffles one row per account."""
    latest = states.groupBy("customer_id").agg(
        F.max(F.struct(*_STATE_COLUMNS)).alias("latest")
    )
    return latest.select("customer_id", "latest.*")


def merge_changes(states: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the updated states of the accounts affected by the feed.

    Deleted accounts keep a tombstone row so that an older, late-arriving update cannot restore them.
    """
    changes = valid_changes(feed)
    return get_latest_states(
        filter_by_batch_keys(states, changes, ["customer_id"]).unionByName(changes)
    )


def get_current_customers(states: DataFrame) -> DataFrame:
    """Return non-deleted accounts with their country and last change timestamp."""
    return states.where("NOT is_deleted").select("customer_id", COUNTRY, "changed_at")


def build_country_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 country history. A version is valid until the next change that alters the state.

    To handle skew, accounts with many changes are sorted in slices rather than in a single task. Accounts without
    changes have a single version and skip the sort.
    """
    latest_change = F.max(F.struct("change_id", "is_deleted", COUNTRY)).alias("winner")
    changes = (
        valid_changes(feed).groupBy("customer_id", "changed_at").agg(latest_change)
    )
    changed_ids = (
        valid_changes(feed)
        .select("customer_id")
        .distinct()
        .withColumn("has_changes", F.lit(True))
    )
    initial_states = build_initial_states(customers).join(
        changed_ids, "customer_id", "left"
    )
    events = union_all(
        [
            initial_states.where("has_changes"),
            changes.select("customer_id", "changed_at", "winner.*"),
        ]
    )
    states = events.selectExpr(
        "customer_id",
        "changed_at AS valid_from",
        f"struct(is_deleted, {COUNTRY}) AS state",
    )
    versions = (
        OrderedGroups.of(states, ["customer_id"], ["valid_from"])
        .with_previous("previous", "state")
        .where("NOT state <=> previous")
        .with_next("valid_to", "valid_from")
        .where("NOT state.is_deleted")
        .with_row_number("version_number")
        .rows.select(
            "customer_id",
            "version_number",
            f"state.{COUNTRY}",
            "valid_from",
            "valid_to",
        )
    )
    unchanged = initial_states.where("has_changes IS NULL").selectExpr(
        "customer_id", "1L AS version_number", COUNTRY
    )
    return union_all([versions, unchanged])


def count_monthly_by_historical_country(
    activity: DataFrame, history: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Count active and churned customers per month, by the country in effect at month end.

    Only versions that span a month end are joined, so each customer matches at most one version per month.
    """
    first_month = reporting_month(since)
    last_month = reporting_month(as_of)
    month_end_versions = history.select(
        F.col("customer_id").alias("versioned_id"),
        COUNTRY,
        F.greatest(month_index("valid_from"), F.lit(first_month)).alias("from_month"),
        F.least(month_index("valid_to") - 1, F.lit(last_month)).alias("to_month"),
    ).where("from_month <= to_month")
    recent_activity = activity.where(F.col("to_date") > month_end(first_month - 2))
    return (
        explode_months(active_months(recent_activity, as_of), first_month, last_month)
        .where("is_active OR was_active")
        .join(
            month_end_versions,
            F.expr(
                "customer_id = versioned_id AND month BETWEEN from_month AND to_month"
            ),
            "left",
        )
        .groupBy(month_start("month").alias("month_start_date"), COUNTRY)
        .agg(
            F.expr("count_if(is_active) AS active_customers"),
            F.expr("count_if(NOT is_active) AS churned_customers"),
        )
    )
