"""Jobs that compute fast approximate metrics with small, known error bounds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import estimates
from tenura.plans.building import stg_activity, stg_customers
from tenura.plans.defaults import AS_OF
from tenura.plans.registry import job
from tenura.sources.warehouse import Warehouse

ACTIVE_SKETCHES = "active_customer_sketches"


@job
def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Store a sketch per month and country, and use them to estimate active customers by month, quarter and year."""
    sketches = estimates.build_monthly_sketches(
        stg_activity(spark, source), stg_customers(spark, source), as_of
    )
    return estimates.estimate_active_customers(
        Warehouse(spark, target).replace(ACTIVE_SKETCHES, sketches, as_of=as_of)
    )


@job
def approx_month_overlap(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the active customer overlap for each pair of months, to measure retention from any base month."""
    return estimates.compute_month_overlap(stg_activity(spark, source), as_of)


@job
def approx_lifetime_quantiles(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of customers' total subscribed days by cohort year."""
    return estimates.compute_lifetime_quantiles(
        stg_activity(spark, source), as_of, percentiles
    )


@job
def approx_heavy_accounts(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate share of the activity rows, such as resellers."""
    return estimates.find_heavy_hitters(stg_activity(spark, source), min_share)


@job
def sampled_cohort_retention(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    fraction: float = 0.1,
    max_tenure: int = 24,
    seed: int = 0
) -> DataFrame:
    """Estimate retention curves for yearly cohorts from a deterministic sample of customers."""
    return estimates.estimate_cohort_retention(
        stg_activity(spark, source), as_of, fraction, max_tenure, seed
    )
