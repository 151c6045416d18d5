"""Jobs for data quality checks, profiling and quarantining invalid rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.rows import union_all
from tenura.operators import dimensions, profiling, quality, snapshots, trends
from tenura.plans.building import (
    get_or_build_relations,
    read_source_profiles,
    stg_acq_orders,
    stg_activity,
    stg_customers,
    get_or_build_monthly_table,
)
from tenura.plans.defaults import EXTRACT_DATE
from tenura.plans.registry import job
from tenura.sources.schemas import (
    ACTIVITY_COLUMNS,
    CATEGORY,
    COUNTRY,
    CUSTOMER_DIMENSION,
    MONTHLY_FACT,
)
from tenura.sources.scratch import materialize, scratch_scope
from tenura.sources.tables import read_raw_tables
from tenura.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"
ACCEPTED_ACTIVITY = "accepted_activity"
QUARANTINED_ACTIVITY = "quarantined_activity"


@job
def run_checks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the eleven data quality checks on the warehouse relations, then store and return their failure counts.

    A failed check does not stop the others. ``quality.all_passed`` gives the overall result, and the CLI exits with
    status 1 unless it is true.
    """
    store = Warehouse(spark, target)
    results = store.replace(
        CHECK_RESULTS, quality.run_checks(get_or_build_relations(source, store))
    )
    for failed_check in results.where("NOT passed").collect():
        log.warning(
            "%s fails %s %d times",
            failed_check.model,
            failed_check.check_name,
            failed_check.failures,
        )
    return results


@job
def monthly_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile each month's opening and closing active customer counts to validate the stored monthly fact."""
    store = Warehouse(spark, target)
    monthly_df = get_or_build_monthly_table(spark, source, store.root)
    month_spine = dimensions.build_month_spine(
        dimensions.dim_date(dimensions.build_date_spine(spark)),
        store.as_of(MONTHLY_FACT),
    )
    return trends.reconcile_monthly_counts(monthly_df, month_spine)


@job
def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate customer IDs in the staged customers, the acquisition orders or the customer dimension."""
    duplicates = {
        "stg_customers": quality.check_unique(
            stg_customers(spark, source), "customer_id"
        ),
        "stg_acq_orders": quality.check_unique(
            stg_acq_orders(spark, source), "customer_id"
        ),
        CUSTOMER_DIMENSION: quality.check_unique(
            read_source_profiles(spark, source), "customer_id", copies="copies"
        ),
    }
    return union_all(
        ids.select(F.lit(model).alias("model"), "*")
        for model, ids in duplicates.items()
    )


@job
def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find customers and orders with a null customer ID, and activity rows with a null subscription ID."""
    required_columns = (
        ("stg_customers", "customer_id", stg_customers(spark, source)),
        ("stg_acq_orders", "customer_id", stg_acq_orders(spark, source)),
        ("stg_activity", "subscription_id", stg_activity(spark, source)),
    )
    violations = union_all(
        quality.check_not_null(df, column).withColumns(
            {"model": F.lit(model), "column_name": F.lit(column)}
        )
        for model, column, df in required_columns
    )
    return violations.select(
        "model", "column_name", *ACTIVITY_COLUMNS, COUNTRY, CATEGORY
    )


@job
def check_unique_combination(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate activity rows."""
    return quality.check_unique_combination(
        stg_activity(spark, source), ACTIVITY_COLUMNS
    )


@job
def check_expression(
    spark: SparkSession, source: str, *, rule: str = quality.PERIOD_RULE
) -> DataFrame:
    """Find activity rows that violate a SQL rule. The default rule flags periods that end before they start."""
    return quality.check_expression(stg_activity(spark, source), rule)


@job
def activity_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate activity, overwrite the accepted and quarantine tables, and return the rejected rows with reasons."""
    store = Warehouse(spark, target)
    with scratch_scope():
        validated = materialize(quality.validate_activity(stg_activity(spark, source)))
        store.replace(ACCEPTED_ACTIVITY, quality.get_accepted_rows(validated))
        return store.replace(QUARANTINED_ACTIVITY, quality.get_rejected_rows(validated))


@job
def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find customer IDs missing from any of the three raw tables, such as those of orphaned activity rows."""
    return profiling.foreign_key_audit(**read_raw_tables(spark, source))


@job
def source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and range of every raw column."""
    return profiling.profile_tables(read_raw_tables(spark, source))


@job
def restated_end_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each end date was restated, to show where the source switches to snapshots of open periods."""
    return snapshots.profile_restated_end_dates(stg_activity(spark, source))


@job
def snapshot_tail_repair(
    spark: SparkSession,
    source: str,
    *,
    extract_date: date = EXTRACT_DATE,
    tail_days: int = 21
) -> DataFrame:
    """Reconstruct billing periods from the snapshots in an extract's last weeks, restoring truncated end dates."""
    return snapshots.repair_recent_end_dates(
        stg_activity(spark, source), extract_date, tail_days
    )
