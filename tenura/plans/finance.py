"""Jobs that compute recurring revenue, lifetime value and the monthly close from subscription periods and prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import revenue
from tenura.plans.building import stg_acq_orders, stg_activity, stg_customers
from tenura.plans.defaults import AS_OF
from tenura.plans.maintenance import delivered_activity
from tenura.plans.registry import job
from tenura.sources.scratch import materialize, scratch_scope
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse

LEDGER = "revenue_ledger"
UNBOOKED_PERIODS = "unbooked_periods"
UNMATCHED_PRICES = "unmatched_prices"


@job
def recurring_revenue_movements(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down monthly recurring revenue (MRR) changes into new, reactivation, expansion, contraction and churn."""
    return revenue.compute_revenue_movements(_read_priced_periods(spark, source), as_of)


@job
def cohort_lifetime_value(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute cumulative revenue per customer by acquisition category, cohort year and month of tenure."""
    return revenue.compute_cohort_lifetime_value(
        _read_priced_periods(spark, source), stg_acq_orders(spark, source), as_of
    )


@job
def revenue_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    closing: date = AS_OF
) -> DataFrame:
    """Close the books through the month of ``closing`` and return billed, recognized and deferred revenue by market.

    The customer-month ledger, unbooked periods and unmatched prices are overwritten atomically. The activity feed is
    included because it contains the actual end dates of open periods.
    """
    store = Warehouse(spark, target)
    prices, markets = (
        read_table(spark, source, table)
        for table in ("period_prices", "country_markets")
    )
    with store.together(), scratch_scope():
        validated = materialize(
            revenue.validate_periods(delivered_activity(spark, source), prices)
        )
        booked_periods = validated.where("reason IS NULL")
        ledger = revenue.build_customer_ledger(
            booked_periods, stg_customers(spark, source), markets, closing
        )
        ledger = store.replace(LEDGER, ledger, as_of=closing)
        store.replace(
            UNBOOKED_PERIODS, validated.where("reason IS NOT NULL"), as_of=closing
        )
        store.replace(
            UNMATCHED_PRICES,
            revenue.find_unmatched_prices(prices, validated),
            as_of=closing,
        )
    return revenue.aggregate_ledger_by_market(ledger, closing)


def _read_priced_periods(spark: SparkSession, source: str) -> DataFrame:
    return revenue.join_period_prices(
        stg_activity(spark, source), read_table(spark, source, "period_prices")
    )
