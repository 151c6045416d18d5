"""Jobs that build the warehouse: three staging views, the period fact, two dimensions and the monthly fact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.dates import validate_calendar_date
from tenura.functions.rows import count_copies, union_all
from tenura.operators import coverage, dimensions, master_data, monthly, periods
from tenura.operators.staging import stage_table
from tenura.plans.defaults import AS_OF
from tenura.plans.registry import job
from tenura.session import run_concurrently, tasks_sized_for
from tenura.sources.schemas import (
    CATEGORY,
    COUNTRY,
    CUSTOMER_DIMENSION,
    DATE_DIMENSION,
    MONTHLY_FACT,
    MONTHLY_PARTITION_EXPR,
    PERIOD_FACT,
    RAW_TABLES,
)
from tenura.sources.scratch import scratch_scope
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse

STAGING_VIEWS = {f"stg_{table}": table for table in RAW_TABLES}
BUILT_TABLES = (PERIOD_FACT, CUSTOMER_DIMENSION, DATE_DIMENSION, MONTHLY_FACT)
DAILY_FACT = "fct_customer_daily_activity"
CUSTOMER_MASTER = "customer_master"
SPELLINGS = "standard_spellings"
ROWS_WITHOUT_ID = "rows_without_customer"


@job
def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return all customer rows, cast to the staging schema."""
    return stage_table(read_table(spark, source, "customers"), "customers")


@job
def stg_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return all activity rows, cast to the staging schema."""
    return stage_table(read_table(spark, source, "activity"), "activity")


@job
def stg_acq_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return all acquisition orders, cast to the staging schema."""
    return stage_table(read_table(spark, source, "acq_orders"), "acq_orders")


@job
def collapse_periods(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate repeated and restated activity rows, keeping the latest end date for each period."""
    return periods.deduplicate_periods(stg_activity(spark, source))


@job
def subscription_periods(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the period fact with one row per renewal period, numbered within its subscription."""
    activity = stg_activity(spark, source)
    with tasks_sized_for(activity):
        return Warehouse(spark, target).replace(
            PERIOD_FACT, periods.subscription_periods(activity)
        )


@job
def customer_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscriber's first start date, latest end date and cohort month."""
    bounds = dimensions.get_customer_date_bounds(stg_activity(spark, source))
    return bounds.withColumn("cohort_month", F.trunc("customer_join_date", "month"))


@job
def dim_customer(
    spark: SparkSession, source: str, target: str | None = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Overwrite the customer dimension: country, acquisition category, join date and status at the as-of date."""
    sources = (
        stg_customers(spark, source),
        stg_acq_orders(spark, source),
        stg_activity(spark, source),
    )
    dimension = dimensions.dim_customer(*sources, as_of)
    with tasks_sized_for(*sources):
        return Warehouse(spark, target).replace(
            CUSTOMER_DIMENSION, dimension, as_of=as_of
        )


@job
def customer_master(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the master table with one record per customer, standardizing spellings and resolving conflicts.

    The raw-to-standard spelling mapping and the table of source rows without an ID are overwritten atomically with it.
    """
    store = Warehouse(spark, target)
    sources = (stg_customers(spark, source), stg_acq_orders(spark, source))
    with store.together(), scratch_scope():
        store.replace(ROWS_WITHOUT_ID, master_data.find_rows_without_id(*sources))
        spellings = store.replace(
            SPELLINGS, master_data.build_standard_spellings(*sources)
        )
        master = master_data.customer_master(
            *sources, stg_activity(spark, source), spellings
        )
        return store.replace(CUSTOMER_MASTER, master)


@job
def customer_months(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly fact's base grid: one row per subscriber and month, from cohort month through as-of month."""
    grid = monthly.build_customer_month_grid(
        monthly.compute_customer_coverage(stg_activity(spark, source)), as_of
    )
    return grid.select(
        *monthly.MONTHLY_KEY, "first_active_date", "cohort_month", "days_in_month"
    )


@job
def active_days_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct active days per customer and month, omitting months with no activity."""
    return monthly.count_active_days_by_month(stg_activity(spark, source))


@job
def lifecycle_flags(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly fact without country and category, which gives exactly one row per customer and month."""
    grid = monthly.build_customer_month_grid(
        monthly.compute_customer_coverage(stg_activity(spark, source)), as_of
    )
    columns = (
        name for name in monthly.MONTHLY_COLUMNS if name not in (COUNTRY, CATEGORY)
    )
    return monthly.lifecycle_flags(grid).select(*columns)


@job
def monthly_activity(
    spark: SparkSession, source: str, target: str | None = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Overwrite the monthly fact with active days, cohort and lifecycle flags per customer and month.

    Reads the period fact and the customer dimension under ``target``, falling back to the staging tables for
    whichever is missing.
    """
    store = Warehouse(spark, target)
    activity = (
        periods.as_activity(store.read(PERIOD_FACT))
        if store.has(PERIOD_FACT)
        else stg_activity(spark, source)
    )
    if store.has(CUSTOMER_DIMENSION):
        monthly_df = monthly.build_monthly_rows_from_dimension(
            activity, store.read(CUSTOMER_DIMENSION), as_of
        )
    else:
        monthly_df = monthly.build_monthly_rows(
            monthly.compute_customer_coverage(activity),
            read_source_profiles(spark, source),
            as_of,
        )
    with tasks_sized_for(activity):
        return _replace_monthly_table(store, monthly_df, as_of)


@job
def active_customer_days(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the daily fact with one row per customer and active day, even when subscriptions overlap."""
    return Warehouse(spark, target).replace(
        DAILY_FACT, coverage.explode_active_days(stg_activity(spark, source))
    )


@job
def build_warehouse(
    spark: SparkSession, source: str, target: str | None = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Run a full refresh and return row and customer counts for each of the seven relations.

    The four tables are overwritten atomically and do not depend on an earlier build, so an interrupted run can be
    retried. Afterwards, all seven relations can be queried by name in this session.
    """
    store = Warehouse(spark, target)
    build_tables(source, store, as_of)
    relations = get_or_build_relations(source, store)
    return union_all(
        relation.select(
            F.lit(name).alias("relation_name"),
            F.lit("table" if name in BUILT_TABLES else "view").alias("materialized"),
            F.count("*").alias("row_count"),
            *(
                [F.count_distinct("customer_id").alias("customer_count")]
                if name != DATE_DIMENSION
                else []
            ),
        )
        for name, relation in relations.items()
    )


def build_tables(source: str, store: Warehouse, as_of: date) -> None:
    """Atomically overwrite the four warehouse tables, building each from its upstream layer."""
    validate_calendar_date(as_of)
    spark = store.spark
    activity = stg_activity(spark, source)
    customer_sources = (stg_customers(spark, source), stg_acq_orders(spark, source))
    with store.together(), tasks_sized_for(activity, *customer_sources):
        run_concurrently(
            spark,
            lambda: store.replace(PERIOD_FACT, periods.subscription_periods(activity)),
            lambda: store.replace(
                DATE_DIMENSION, dimensions.dim_date(dimensions.build_date_spine(spark))
            ),
        )
        build_from_periods(store, *customer_sources, as_of)


def build_from_periods(
    store: Warehouse, customers: DataFrame, acq_orders: DataFrame, as_of: date
) -> None:
    """Overwrite the customer dimension and the monthly fact. Both inherit the period fact's applied batches."""
    activity = periods.as_activity(store.read(PERIOD_FACT))
    dimension = dimensions.dim_customer(customers, acq_orders, activity, as_of)
    dimension = store.replace(
        CUSTOMER_DIMENSION, dimension, *store.batches(PERIOD_FACT), as_of=as_of
    )
    _replace_monthly_table(
        store,
        monthly.build_monthly_rows_from_dimension(activity, dimension, as_of),
        as_of,
    )


def register_staging_views(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Register the typed raw tables as temporary views, such as ``stg_customers``."""
    return _register_views(
        {
            view: stage_table(read_table(spark, source, table), table)
            for view, table in STAGING_VIEWS.items()
        }
    )


def publish_tables(
    store: Warehouse, tables: Sequence[str] = BUILT_TABLES
) -> dict[str, DataFrame]:
    """Register the current version of each table as a temporary view and return the DataFrames by name."""
    return _register_views(store.read_together(tables))


def get_or_build_relations(source: str, store: Warehouse) -> dict[str, DataFrame]:
    """Register and return the seven relations, building the warehouse first only if one of its tables is missing."""
    if not all(map(store.has, BUILT_TABLES)):
        build_tables(source, store, store.as_of(MONTHLY_FACT) or AS_OF)
    return register_staging_views(store.spark, source) | publish_tables(store)


def get_or_build_monthly_table(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Return the monthly fact under ``target``, building only that table if it is missing."""
    store = Warehouse(spark, target)
    return (
        store.read(MONTHLY_FACT)
        if store.has(MONTHLY_FACT)
        else monthly_activity(spark, source, store.root)
    )


def read_source_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the source's customer profiles: each customer's country and category combinations, with row counts."""
    return dimensions.build_customer_profiles(
        stg_customers(spark, source), stg_acq_orders(spark, source)
    )


def resolve_profiles(source: str, store: Warehouse) -> DataFrame:
    """Return customer profiles with row counts from the stored dimension, falling back to the source."""
    if store.has(CUSTOMER_DIMENSION):
        return count_copies(store.read(CUSTOMER_DIMENSION), dimensions.PROFILE_COLUMNS)
    return read_source_profiles(store.spark, source)


def _replace_monthly_table(store: Warehouse, df: DataFrame, as_of: date) -> DataFrame:
    return store.replace(
        MONTHLY_FACT,
        df,
        *store.batches(PERIOD_FACT),
        as_of=as_of,
        layout=MONTHLY_PARTITION_EXPR,
    )


def _register_views(relations: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return relations
