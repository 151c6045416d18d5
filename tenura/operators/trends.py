"""Monthly customer counts and rates derived from the monthly table.

Each report is a single scan with partial aggregation. Subsequent windows process one row per group and month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import grain_label, month_index
from tenura.functions.rows import sum_columns, union_all
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.operators.monthly import IS_AT_RISK
from tenura.sources.schemas import CATEGORY, COUNTRY

# Maps each count column in the monthly report to its source flag in the monthly table.
COUNT_CONDITIONS = {
    "active_customers": "is_active",
    "new_customers": "is_acquisition",
    "reactivated_customers": "is_reactivation",
    "churned_customers": "is_churn",
}
RATE_COLUMNS = ("retention_rate", "churn_rate", "acquisition_rate", "reactivation_rate")
COUNTS_SCHEMA = ", ".join(
    ["month_start_date date", *(f"{name} bigint" for name in COUNT_CONDITIONS)]
)
REPORT_SCHEMA = ", ".join([COUNTS_SCHEMA, *(f"{name} double" for name in RATE_COLUMNS)])


def monthly_counts(monthly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count active, new, reactivated and churned customers per month. Input rows are not deduplicated."""
    count_exprs = (
        F.expr(f"count_if({flag}) AS {name}") for name, flag in COUNT_CONDITIONS.items()
    )
    return monthly.groupBy(*group_cols, "month_start_date").agg(*count_exprs)


def retained_customers_sql(active: str, new: str, reactivated: str) -> str:
    """Build the SQL expression for customers retained from the prior month, given the three count expressions."""
    return f"{active} - {new} - {reactivated}"


def rate_terms(
    active: str, new: str, reactivated: str, churned: str, prior_active: str
) -> dict[str, tuple[str, str]]:
    """Return the canonical numerator and denominator of each rate, given SQL expressions for the counts.

    Retention and churn divide by ``prior_active``; the other rates divide by the current month's active customers.
    """
    terms = [
        (retained_customers_sql(active, new, reactivated), prior_active),
        (churned, prior_active),
        (new, active),
        (reactivated, active),
    ]
    return dict(zip(RATE_COLUMNS, terms))


def with_rates(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the four rates to monthly counts as fractions, or null where the denominator is zero or missing.

    The prior month is taken from the previous row, so the first month has null retention and churn rates.
    """
    prior_active = F.lag("active_customers").over(
        Window.partitionBy(*group_cols).orderBy("month_start_date")
    )
    rates = {
        name: F.try_divide(*map(F.expr, terms))
        for name, terms in rate_terms(*COUNT_CONDITIONS, "prior").items()
    }
    return counts.withColumn("prior", prior_active).withColumns(rates).drop("prior")


def monthly_rates(monthly: DataFrame) -> DataFrame:
    """Build the monthly report of customer counts and rates, ordered by month."""
    return with_rates(monthly_counts(monthly)).orderBy("month_start_date")


def summarize_country_months(
    periods: DataFrame, dim_customer: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Combine monthly counts by country with signups from the customer dimension and renewals from the period fact."""
    signups = dim_customer.groupBy(
        COUNTRY, F.trunc("customer_join_date", "month").alias("month_start_date")
    ).agg(
        F.expr("count(*) AS joined_customers"),
        F.expr("count_if(customer_status = 'Active') AS joined_still_active"),
    )
    renewals = (
        periods.where("subscription_period > 1")
        .groupBy(
            "customer_id",
            F.trunc("subscription_period_start_date", "month").alias(
                "month_start_date"
            ),
        )
        .agg(F.count("*").alias("renewals"))
        .join(deduplicate_customer_labels(dim_customer, COUNTRY), "customer_id", "left")
    )
    extra_cols = ["joined_customers", "joined_still_active", "renewals"]
    grouped = union_all(
        [monthly_counts(monthly, [COUNTRY]), signups, renewals]
    ).groupBy("month_start_date", COUNTRY)
    return (
        grouped.agg(*sum_columns([*COUNT_CONDITIONS, *extra_cols]))
        .where("active_customers IS NOT NULL")
        .fillna(0, extra_cols)
    )


def latest_kpis(rates: DataFrame) -> DataFrame:
    """Return the KPIs for the latest month of a monthly report."""
    kpis = rates.select(
        "month_start_date",
        "active_customers",
        "retention_rate",
        "churn_rate",
        "acquisition_rate",
    )
    return kpis.orderBy(F.desc("month_start_date")).limit(1)


def format_monthly_detail(rates: DataFrame) -> DataFrame:
    """Format a monthly report for display, with readable headers and percentages rounded half-even to one decimal."""

    def format_header(name: str) -> str:
        return name.replace("_", " ").capitalize()

    return rates.select(
        grain_label("month_start_date", "month").alias("Month"),
        *(F.col(name).alias(format_header(name)) for name in COUNT_CONDITIONS),
        *(
            F.expr(f"rint({name} * 100 * 10) / 10").alias(f"{format_header(name)} (%)")
            for name in RATE_COLUMNS
        ),
    )


def compute_segment_rates(monthly: DataFrame) -> DataFrame:
    """Compute the monthly report overall, by country, by category, and by country and category.

    The monthly table is pre-aggregated to the finest grain, so only that summary is expanded into four grouping sets.
    """
    segment_cols = [COUNTRY, CATEGORY]
    grouping_sets = {
        "country_category": segment_cols,
        "country": [COUNTRY],
        "category": [CATEGORY],
        "total": [],
    }
    segment_level = F.get(
        F.lit(list(grouping_sets)), (F.grouping(COUNTRY) * 2 + F.grouping(CATEGORY))
    )
    counts = (
        monthly_counts(monthly, segment_cols)
        .groupingSets(
            [[*columns, "month_start_date"] for columns in grouping_sets.values()],
            *segment_cols,
            "month_start_date",
        )
        .agg(segment_level.alias("segment_level"), *sum_columns(COUNT_CONDITIONS))
        .select("segment_level", *segment_cols, "month_start_date", *COUNT_CONDITIONS)
    )
    return with_rates(counts, ["segment_level", *segment_cols])


def churn_spikes(
    monthly: DataFrame, baseline_months: int = 6, threshold: float = 3.0
) -> DataFrame:
    """Flag spikes in each country's monthly churn using a binomial z-score against its pooled trailing rate.

    Months with no prior active customers, or a baseline rate of 0 or 1, cannot be scored and are omitted.
    """
    country_window = Window.partitionBy(COUNTRY).orderBy("month")
    baseline_window = country_window.rangeBetween(-baseline_months, -1)
    # Cast the baseline to double: a product of three counts overflows 64-bit integers at a few million customers.
    return (
        monthly_counts(monthly, [COUNTRY])
        .withColumn("month", month_index("month_start_date"))
        .withColumn(
            "prior_active",
            F.sum("active_customers").over(country_window.rangeBetween(-1, -1)),
        )
        .withColumns(
            {
                "churns": F.sum("churned_customers")
                .over(baseline_window)
                .cast("double"),
                "base": F.sum("prior_active").over(baseline_window).cast("double"),
            }
        )
        .where("prior_active > 0 AND churns > 0 AND churns < base")
        .selectExpr(
            COUNTRY,
            "month_start_date",
            "churned_customers",
            "prior_active",
            "churned_customers / prior_active AS churn_rate",
            "churns / base AS baseline_rate",
            "(churned_customers * base - prior_active * churns) / sqrt(prior_active * churns * (base - churns))"
            " AS z_score",
        )
        .withColumn("is_spike", F.col("z_score") > threshold)
    )


def churn_mix_effects(
    monthly: DataFrame, tenure_bands: Sequence[int] = (1, 2, 4, 7, 13)
) -> DataFrame:
    """Decompose the month-over-month change in churn rate into mix and rate effects per tenure band.

    New customers churn fastest, so high acquisition raises the next month's churn without any change in behaviour.
    The mix effect is a band's change in share of at-risk customers times its mean rate; the rate effect is its change
    in rate times its mean share (Kitagawa, 1955). Across all bands, the effects sum to the total change. Bands are
    labelled by their lower bound. A month is reported only if both it and the prior month have at-risk customers.
    """
    lower_bounds = sorted({1, *tenure_bands})
    band = F.expr(
        f"CASE {' '.join(f'WHEN tenure >= {bound:d} THEN {bound:d}L' for bound in reversed(lower_bounds))} END"
    )
    band_stats = (
        monthly.where(IS_AT_RISK)
        .withColumnRenamed("months_since_acquisition", "tenure")
        .groupBy("month_start_date", band.alias("tenure_from"))
        .agg(F.count("*").alias("base"), F.count_if("is_churn").alias("churned"))
        .withColumn(
            "share", F.expr("base / sum(base) OVER (PARTITION BY month_start_date)")
        )
        .withColumn("cell", F.expr("struct(base, share, churned / base AS rate)"))
    )
    month_window = Window.partitionBy("month_start_date")
    month_pairs = (
        band_stats.withColumn("next_month", F.add_months("month_start_date", 1))
        .selectExpr(
            "tenure_from",
            "stack(2, month_start_date, cell, NULL, next_month, NULL, cell)",
        )
        .toDF("tenure_from", "month_start_date", "now", "before")
        .groupBy("month_start_date", "tenure_from")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .withColumn(
            "comparable",
            F.least(
                F.count("now").over(month_window), F.count("before").over(month_window)
            )
            > 0,
        )
    )
    # If a band is empty in one of the two months, its rate is undefined, so fall back to the other month's rate.
    share = "coalesce(now.share, 0)"
    prior_share = "coalesce(before.share, 0)"
    rate = "coalesce(now.rate, before.rate)"
    prior_rate = "coalesce(before.rate, now.rate)"
    return month_pairs.where("comparable").selectExpr(
        "month_start_date",
        "tenure_from",
        "coalesce(now.base, 0) AS prior_active",
        "now.rate AS churn_rate",
        f"({share} - {prior_share}) * ({rate} + {prior_rate}) / 2 AS mix_effect",
        f"({rate} - {prior_rate}) * ({share} + {prior_share}) / 2 AS rate_effect",
    )


def reconcile_monthly_counts(monthly: DataFrame, month_spine: DataFrame) -> DataFrame:
    """Reconcile opening to closing active customer counts for each month in the spine.

    Two data quality issues break 'opening + new + reactivated - churned = closing' and get separate line items:
    customers acquired through a period that covers no days, and customers active before the calendar starts. Any
    remaining ``unexplained`` difference means the stored table has missing or extra rows.
    """
    line_items = {
        "new_customers": "is_acquisition",
        "reactivated_customers": "is_reactivation",
        "churned_customers": "is_churn",
        "acquired_inactive": "is_acquisition AND NOT is_active",
        "carried_in": "is_active AND is_reactivation IS NULL",
        "closing_customers": "is_active",
    }
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in line_items.items()
    )
    net_change_sql = "new_customers - acquired_inactive + carried_in + reactivated_customers - churned_customers"
    return (
        month_spine.join(
            monthly.groupBy("month_start_date").agg(*count_exprs),
            "month_start_date",
            "left",
        )
        .fillna(0, list(line_items))
        .withColumn(
            "opening_customers",
            F.lag("closing_customers", default=0).over(
                Window.orderBy("month_start_date")
            ),
        )
        .select(*month_spine.columns, "opening_customers", *line_items)
        .withColumn(
            "unexplained",
            F.expr(f"closing_customers - opening_customers - ({net_change_sql})"),
        )
    )
