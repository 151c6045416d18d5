"""Customer and date dimensions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    last_complete_month,
    month_index,
    month_start,
    reporting_month,
)
from tenura.functions.intervals import explode_range
from tenura.functions.rows import (
    broadcast_if_small,
    count_copies,
    expand_copies,
    create_local_df,
    union_all,
)
from tenura.sources.schemas import CATEGORY, COUNTRY

PROFILE_COLUMNS = ("customer_id", COUNTRY, CATEGORY)


def build_date_spine(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END + timedelta(days=1),
) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    days = spark.range(0, (end - start).days, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Build the date dimension. Weeks start on Monday, which is day 1."""
    return spine.selectExpr(
        "date_day",
        "weekday(date_day) + 1L AS day_of_week",
        "date_format(date_day, 'EEEE') AS day_name",
        "weekday(date_day) >= 5 AS is_weekend",
        "trunc(date_day, 'month') AS month_start_date",
        "last_day(date_day) AS month_end_date",
        "date_format(date_day, 'MMMM') AS month_name",
        "trunc(date_day, 'quarter') AS quarter_start_date",
        "bigint(year(date_day)) AS year_number",
    )


def build_month_spine(date_dim: DataFrame, as_of: date) -> DataFrame:
    """Return the first and last day of each month in the date dimension, through the as-of month."""
    month_starts = date_dim.where(
        F.expr("date_day = month_start_date") & (F.col("date_day") <= as_of)
    )
    return month_starts.select("month_start_date", "month_end_date")


def build_customer_profiles(customers: DataFrame, acq_orders: DataFrame) -> DataFrame:
    """Return each customer's country and acquisition category, with the row count of a plain join as ``copies``.

    Duplicate ids cause join fan-out, which the data quality checks report. Counting duplicates first means the join
    processes one row per distinct combination of values, however often it is repeated.
    """
    accounts = count_copies(customers, ["customer_id", COUNTRY])
    orders = count_copies(acq_orders, ["customer_id", CATEGORY]).withColumnRenamed(
        "copies", "orders"
    )
    return accounts.join(orders, "customer_id", "left").selectExpr(
        *PROFILE_COLUMNS, "copies * coalesce(orders, 1) AS copies"
    )


def deduplicate_customer_labels(df: DataFrame, column: str) -> DataFrame:
    """Keep the minimum non-null value of ``column`` per customer, for reports that count each id once."""
    return (
        df.dropna(subset=["customer_id", column])
        .groupBy("customer_id")
        .agg(F.min(column).alias(column))
    )


def with_market(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``market`` by an exact match on country, or null if there is no match."""
    return df.join(broadcast_if_small(markets, markets.count()), COUNTRY, "left")


def get_customer_date_bounds(activity: DataFrame) -> DataFrame:
    """Return each customer's earliest start and latest end date. Rows with null or reversed dates are included."""
    return activity.groupBy("customer_id").agg(
        F.min("from_date").alias("customer_join_date"),
        F.max("to_date").alias("latest_end_date"),
    )


def customer_status(as_of: date) -> Column:
    """Classify by date bounds: 'Inactive' if never subscribed, 'Active' if paid through ``as_of``, else 'Expired'."""
    return (
        F.when(F.isnull("customer_join_date"), "Inactive")
        .when(F.col("latest_end_date") >= as_of, "Active")
        .otherwise("Expired")
        .alias("customer_status")
    )


def dim_customer(
    customers: DataFrame, acq_orders: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Build the customer dimension, with one row per combination of account row and acquisition order."""
    profile_counts = (
        build_customer_profiles(customers, acq_orders)
        .join(get_customer_date_bounds(activity), "customer_id", "left")
        .select(
            *PROFILE_COLUMNS, "customer_join_date", customer_status(as_of), "copies"
        )
    )
    return expand_copies(profile_counts, PROFILE_COLUMNS)


def compute_status_history(
    profiles: DataFrame, activity: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Count dimension rows per status at each month end from ``since`` to ``as_of``, using periods started by then.

    A customer is active at a month end if and only if one of its periods spans that day. A single pass reduces each
    customer to its join month and a bitset of covered month ends, and identical histories are aggregated together.
    """
    spans = activity.dropna(subset=["from_date"]).select(
        "customer_id",
        month_index("from_date").alias("lo"),
        (month_index(F.date_add("to_date", 1)) - 1).alias("hi"),
    )
    histories = spans.groupBy("customer_id").agg(
        F.min("lo").alias("joined"),
        bitsets.union_of_spans("lo", "hi").alias("month_ends"),
    )
    grouped_profiles = profiles.join(histories, "customer_id", "left").groupBy(
        "joined", "month_ends"
    )
    zero_count_row = create_local_df(activity.sparkSession, [(0,)], "copies bigint")
    status = (
        F.when(bitsets.contains("month_ends", "month"), "Active")
        .when(F.expr("joined <= month"), "Expired")
        .otherwise("Inactive")
    )
    statuses = ["Active", "Expired", "Inactive"]
    return (
        union_all(
            [grouped_profiles.agg(F.sum("copies").alias("copies")), zero_count_row]
        )
        .withColumn(
            "month", explode_range(reporting_month(since), last_complete_month(as_of))
        )
        .withColumn("status", status)
        .groupBy("month")
        .agg(
            *(
                F.expr(f"sum(if(status = '{name}', copies, 0)) AS {name}")
                for name in statuses
            )
        )
        .withColumn("as_of_date", F.last_day(month_start("month")))
        .unpivot("as_of_date", statuses, "customer_status", "customers")
    )
