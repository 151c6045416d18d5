"""Revenue operators: period pricing, recurring revenue movements, and billed, earned and deferred revenue.

All amounts are integer cents. Periods and prices are deduplicated to one row per period before they are joined, and
aggregated by customer and month before any window function, so resellers do not cause data skew.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import (
    CALENDAR_START,
    month_end,
    month_index,
    month_start,
    reporting_month,
)
from tenura.functions.intervals import explode_range, fill_gaps, running_total
from tenura.functions.rows import count_copies, sum_columns
from tenura.operators.coverage import filter_valid_activity
from tenura.operators.dimensions import deduplicate_customer_labels, with_market
from tenura.operators.periods import deduplicate_periods
from tenura.operators.quality import activity_rejection_reason, outside_calendar
from tenura.sources.schemas import CATEGORY, COUNTRY, SUBSCRIPTION_KEY

LEDGER_AMOUNTS = ("billed_cents", "earned_cents", "deferred_cents")

_PRICE_JOIN_KEY = [*SUBSCRIPTION_KEY, "from_date"]
_IS_VALID_PRICE = "revision IS NOT NULL AND price_cents >= 0 AND term_months >= 1"
# A paying customer's contribution to each movement, based on current and prior-month revenue and a first-month flag.
_MOVEMENTS = {
    "new_cents": "if(is_first, cents, 0)",
    "reactivation_cents": "if(before = 0 AND NOT is_first, cents, 0)",
    "expansion_cents": "if(before > 0, greatest(cents - before, 0), 0)",
    "contraction_cents": "greatest(before - cents, 0)",
}


def period_prices(prices: DataFrame) -> DataFrame:
    """Return ``price_cents`` and ``term_months`` from each period's latest valid revision (highest price on ties)."""
    latest_price = F.max(F.struct("revision", "price_cents", "term_months")).alias(
        "winner"
    )
    resolved = (
        prices.dropna(subset=_PRICE_JOIN_KEY)
        .where(_IS_VALID_PRICE)
        .groupBy(*_PRICE_JOIN_KEY)
        .agg(latest_price)
    )
    return resolved.select(*_PRICE_JOIN_KEY, "winner.price_cents", "winner.term_months")


def join_period_prices(activity: DataFrame, prices: DataFrame) -> DataFrame:
    """Join valid, deduplicated periods to their prices, dropping periods without a price."""
    return deduplicate_periods(filter_valid_activity(activity)).join(
        period_prices(prices), _PRICE_JOIN_KEY
    )


def compute_revenue_movements(priced_periods: DataFrame, as_of: date) -> DataFrame:
    """Compute the opening-to-closing monthly recurring revenue (MRR) bridge, with gross and net retention.

    A subscription's MRR is the monthly price of its latest period that overlaps the month.
    """
    last_month = reporting_month(as_of)
    customer_mrr = (
        priced_periods.where(F.col("from_date") <= month_end(last_month))
        .withColumns({"lo": month_index("from_date"), "hi": month_index("to_date")})
        .withColumn(
            "month", explode_range("greatest(lo, 0)", f"least(hi, {last_month})")
        )
        .groupBy(*SUBSCRIPTION_KEY, "month")
        .agg(F.expr("max_by(price_cents div term_months, from_date) AS cents"))
        .groupBy("customer_id", "month")
        .agg(*sum_columns(["cents"]))
        .where("cents > 0")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    previous_month = F.lag("month").over(customer_window)
    previous_mrr = F.when(
        previous_month == F.col("month") - 1, F.lag("cents").over(customer_window)
    ).otherwise(0)
    amount_exprs = _MOVEMENTS | {"carried_cents": "before", "closing_cents": "cents"}
    monthly_totals = (
        customer_mrr.withColumns(
            {"before": previous_mrr, "is_first": previous_month.isNull()}
        )
        .groupBy("month")
        .agg(
            *(
                F.expr(f"sum({amount}) AS {name}")
                for name, amount in amount_exprs.items()
            )
        )
    )
    return (
        fill_gaps(monthly_totals, [], "month", last_month)
        .withColumn(
            "opening_cents", F.lag("closing_cents", 1, 0).over(Window.orderBy("month"))
        )
        .withColumn("month_start_date", month_start("month"))
        .selectExpr(
            "month_start_date",
            "opening_cents",
            *_MOVEMENTS,
            "opening_cents - carried_cents AS churned_cents",
            "closing_cents",
            "try_divide(carried_cents - contraction_cents, opening_cents) AS gross_retention",
            "try_divide(carried_cents - contraction_cents + expansion_cents, opening_cents) AS net_retention",
        )
    )


def compute_cohort_lifetime_value(
    priced_periods: DataFrame, acq_orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly and cumulative billings by category and cohort year for customers who reached each tenure."""
    last_month = reporting_month(as_of)
    cohort_months = (
        priced_periods.where(
            F.col("from_date").between(CALENDAR_START, month_end(last_month))
        )
        .groupBy("customer_id", month_index("from_date").alias("month"))
        .agg(F.sum("price_cents").alias("billed_cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .join(deduplicate_customer_labels(acq_orders, CATEGORY), "customer_id", "left")
        .groupBy(F.col(CATEGORY).alias("category"), "cohort", "month")
        .agg(
            F.expr("count_if(month = cohort) AS joiners"),
            *sum_columns(["billed_cents"]),
        )
    )
    cohort_keys = ["category", "cohort"]
    return (
        fill_gaps(cohort_months, cohort_keys, "month", last_month)
        .withColumn(
            "eligible_customers", running_total("joiners", cohort_keys, "month")
        )
        .withColumn(
            "cumulative_cents", running_total("billed_cents", cohort_keys, "month")
        )
        .withColumn("cohort_year", F.year(month_start("cohort")).cast("long"))
        .withColumn("tenure", F.expr("bigint(month - cohort)"))
        .groupBy("category", "cohort_year", "tenure")
        .agg(*sum_columns(["eligible_customers", "billed_cents", "cumulative_cents"]))
        .withColumn(
            "lifetime_value_cents", F.expr("cumulative_cents / eligible_customers")
        )
    )


def validate_periods(activity: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every period with its price and a rejection ``reason``, which is null if the period can be booked."""
    reason = (
        activity_rejection_reason()
        .when(outside_calendar(), "outside_calendar")
        .when(F.isnull("price_cents"), "no_price")
    )
    return (
        deduplicate_periods(activity)
        .join(period_prices(prices), _PRICE_JOIN_KEY, "left")
        .withColumn("reason", reason)
    )


def find_unmatched_prices(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Return distinct price rows with no matching period, with their row count (``copies``) and a ``reason``."""
    has_join_key = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _PRICE_JOIN_KEY)
    )
    price_counts = count_copies(prices, prices.columns)
    unmatched = (
        price_counts.where(has_join_key)
        .join(periods, _PRICE_JOIN_KEY, "anti")
        .withColumn("reason", F.lit("no_period"))
    )
    return unmatched.unionByName(
        price_counts.where(~has_join_key).withColumn("reason", F.lit("null_key"))
    )


def build_customer_ledger(
    booked_periods: DataFrame,
    customers: DataFrame,
    markets: DataFrame,
    close_date: date,
) -> DataFrame:
    """Build each customer's monthly billed, earned and deferred revenue, with market, through ``close_date``'s month.

    A period is billed on its first day, and its revenue is recognized daily on a straight-line basis, rounded down.
    """
    last_month = reporting_month(close_date)

    def earned_to_date_sql(date_sql: str) -> str:
        # Divide the price before multiplying to avoid 64-bit overflow.
        elapsed_days = f"least(greatest(datediff({date_sql}, from_date) + 1, 0), days)"
        return f"(price_cents div days * {elapsed_days} + price_cents % days * {elapsed_days} div days)"

    closing_earned = earned_to_date_sql("last_day(month_start_date)")
    opening_earned = earned_to_date_sql("month_start_date - 1")
    amount_exprs = (
        "if(month = lo, price_cents, 0)",
        f"{closing_earned} - {opening_earned}",
        f"price_cents - {closing_earned}",
    )
    customer_markets = with_market(
        deduplicate_customer_labels(customers, COUNTRY), markets
    ).select("customer_id", "market")
    return (
        booked_periods.withColumns(
            {"lo": month_index("from_date"), "hi": month_index("to_date")}
        )
        .withColumn("month", explode_range("lo", f"least(hi, {last_month})"))
        .withColumns(
            {
                "month_start_date": month_start("month"),
                "days": F.datediff("to_date", "from_date") + 1,
            }
        )
        .groupBy("customer_id", "month_start_date")
        .agg(
            *(
                F.expr(f"sum({amount}) AS {name}")
                for name, amount in zip(LEDGER_AMOUNTS, amount_exprs)
            )
        )
        .join(customer_markets, "customer_id", "left")
    )


def aggregate_ledger_by_market(ledger: DataFrame, close_date: date) -> DataFrame:
    """Sum ledger amounts by market for every month from the market's first through the month of ``close_date``."""
    monthly_totals = ledger.groupBy(
        "market", month_index("month_start_date").alias("month")
    ).agg(*sum_columns(LEDGER_AMOUNTS))
    gap_filled = fill_gaps(
        monthly_totals, ["market"], "month", reporting_month(close_date)
    )
    return gap_filled.select(
        "market", month_start("month").alias("month_start_date"), *LEDGER_AMOUNTS
    )
