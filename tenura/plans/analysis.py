"""Analysis jobs that read activity directly, as they need daily or subscription grain or different business rules."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import (
    accounts,
    audiences,
    cohorts,
    coverage,
    daily,
    dimensions,
    lifecycle,
    monthly,
    periods,
    subscriptions,
    trends,
)
from tenura.plans.building import (
    read_source_profiles,
    stg_acq_orders,
    stg_activity,
    stg_customers,
)
from tenura.plans.defaults import AS_OF, TRADING_START, TRAILING_YEAR_START
from tenura.plans.registry import job
from tenura.sources.csv_files import read_csv, write_csv
from tenura.sources.files import Location
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse


@job
def daily_active_customers(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count active, new, returning and lapsed customers per day."""
    return daily.count_daily_active_customers(stg_activity(spark, source), as_of)


@job
def rolling_active_customers(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    widths: Sequence[int] = (7, 28, 90),
) -> DataFrame:
    """Count distinct active customers for each day over trailing windows (7, 28 and 90 days by default)."""
    return daily.count_rolling_active_customers(
        stg_activity(spark, source), as_of, widths
    )


@job
def grace_period_churn(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    grace_days: Sequence[int] = (0, 7, 30, 60),
) -> DataFrame:
    """Compute monthly churn using grace periods in days, capturing gaps that the monthly grain misses."""
    return daily.compute_grace_period_churn(
        stg_activity(spark, source), as_of, grace_days
    )


@job
def coverage_spells(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's continuous active intervals across all subscriptions, and the gaps between them."""
    return coverage.coverage_spells(stg_activity(spark, source))


@job
def customer_period_summary(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = TRAILING_YEAR_START,
    last_day: date = AS_OF,
) -> DataFrame:
    """Summarize each customer's active days and months, longest streak and longest gap within a date range."""
    return coverage.summarize_date_range(
        stg_activity(spark, source), first_day, last_day
    )


@job
def weekly_cohort_retention(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute week-by-week retention curves for weekly cohorts."""
    return cohorts.compute_weekly_cohort_retention(stg_activity(spark, source), as_of)


@job
def lifecycle_transitions(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly transitions between the new, retained, reactivated, churned and dormant states."""
    return lifecycle.compute_lifecycle_transitions(stg_activity(spark, source), as_of)


@job
def min_active_days_rates(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    min_days: Sequence[int] = (1, 7, 15, 28),
) -> DataFrame:
    """Compare monthly counts and churn across thresholds for the minimum number of active days per month."""
    return lifecycle.compute_rates_by_min_active_days(
        stg_activity(spark, source), as_of, min_days
    )


@job
def market_quarter_retention(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute quarter-over-quarter retention per market, mapping customers to markets by country."""
    markets = read_table(spark, source, "country_markets")
    return lifecycle.compute_quarterly_market_retention(
        stg_activity(spark, source), stg_customers(spark, source), markets, as_of
    )


@job
def first_churn_survival(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute survival curves to first churn by acquisition category, right-censoring customers yet to churn."""
    return lifecycle.compute_first_churn_survival(
        stg_activity(spark, source), stg_acq_orders(spark, source), as_of
    )


@job
def winback_curve(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative reactivation rate of each monthly churn cohort by months since churn."""
    return lifecycle.compute_winback_curve(stg_activity(spark, source), as_of)


@job
def winback_audience_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = AS_OF,
    size: int = 100,
) -> DataFrame:
    """Export each country's most loyal lapsed customers to CSV, then read back and return the exported data.

    Each run writes to the next numbered directory under ``<target>/winback_audience``, so an export in use by a
    campaign is never overwritten.
    """
    audience = audiences.select_winback_audience(
        stg_activity(spark, source), stg_customers(spark, source), as_of, size
    )
    export_root = f"{Warehouse(spark, target).root}/winback_audience"
    latest_version = max(
        (int(path[-6:]) for path in Location(spark, export_root).find("[0-9]" * 6)),
        default=0,
    )
    output_path = f"{export_root}/{latest_version + 1:06d}"
    write_csv(audience, output_path)
    return read_csv(spark, output_path, audience.schema)


@job
def status_backfill(
    spark: SparkSession,
    source: str,
    *,
    since: date = TRADING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill active, expired and inactive customers at each past month end, using periods started by that date."""
    return dimensions.compute_status_history(
        read_source_profiles(spark, source), stg_activity(spark, source), since, as_of
    )


@job
def period_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of period lengths to show the billing cycles underlying the monthly grain."""
    return periods.compute_length_distribution(stg_activity(spark, source))


@job
def renewal_funnel(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count the subscriptions that renew after their first, second and subsequent periods."""
    return periods.compute_renewal_funnel(stg_activity(spark, source), as_of)


@job
def billing_calendar(
    spark: SparkSession,
    source: str,
    *,
    since: date = TRADING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count new subscriptions, renewals and period ends per calendar day to show weekday and month-end peaks."""
    dim_date = dimensions.dim_date(
        dimensions.build_date_spine(spark, since, as_of + timedelta(days=1))
    )
    return periods.build_billing_calendar(stg_activity(spark, source), dim_date)


@job
def overlap_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of customers who ever had overlapping subscriptions, by join year and overall."""
    return subscriptions.overlap_share(stg_activity(spark, source))


@job
def peak_concurrency(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each customer's peak number of concurrent subscriptions and total overlap days."""
    return subscriptions.peak_concurrency(stg_activity(spark, source), as_of)


@job
def subscription_succession(
    spark: SparkSession, source: str, *, max_gap_days: int = 7
) -> DataFrame:
    """Find each subscription's predecessor and the root subscription in its chain of plan switches."""
    return subscriptions.subscription_succession(
        stg_activity(spark, source), max_gap_days
    )


@job
def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by subscription transfers, with each group's size and earliest join date."""
    return accounts.group_linked_accounts(stg_activity(spark, source))


@job
def linked_monthly_rates(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the monthly report treating linked accounts as one customer, so account switches do not count as churn."""
    group_coverage = monthly.compute_customer_coverage(
        accounts.merge_linked_accounts(stg_activity(spark, source))
    )
    return trends.monthly_rates(
        monthly.lifecycle_flags(
            monthly.build_customer_month_grid(group_coverage, as_of)
        )
    )
