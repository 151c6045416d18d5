"""Cohort retention curves: the number of active customers in each period after acquisition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import (
    CALENDAR_START,
    validate_grain,
    grain_label,
    validate_calendar_date,
    week_index,
    date_to_week_index,
    week_start,
)
from tenura.functions.intervals import fill_gaps, merge_intervals, running_total
from tenura.functions.rows import sum_columns
from tenura.operators.coverage import clip_to_date_range, drop_null_customer_ids

TENURE_COLUMN = "months_since_acquisition"
COHORT_COUNT_COLUMNS = ("active_customers", "eligible_customers")


def compute_cohort_counts(
    monthly: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count active and eligible customers per cohort month and tenure. Eligible customers have reached that tenure."""
    return monthly.groupBy(*group_cols, "cohort_month", TENURE_COLUMN).agg(
        F.count_if("is_active").alias("active_customers"),
        F.count("*").alias("eligible_customers"),
    )


def roll_up_cohorts(
    cohort_counts: DataFrame, grain: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate monthly cohorts into one ``cohort_group`` per period of ``grain`` and add the retention percentage."""
    cohort_group = F.call_function("trunc", F.col("cohort_month"), grain).alias(
        "cohort_group"
    )
    totals = cohort_counts.groupBy(*group_cols, cohort_group, TENURE_COLUMN).agg(
        *sum_columns(COHORT_COUNT_COLUMNS)
    )
    return totals.withColumn(
        "retention_pct", F.expr("active_customers / eligible_customers * 100")
    )


def cohort_retention(
    monthly: DataFrame, grain: str = "year", max_tenure: int = 24
) -> DataFrame:
    """Compute retention curves by 'month', 'quarter' or 'year' cohort. Reactivations can make a curve rise."""
    cohort_counts = compute_cohort_counts(
        monthly.where(F.col(TENURE_COLUMN).between(0, max_tenure))
    )
    return roll_up_cohorts(cohort_counts, F.lit(validate_grain(grain)))


def cohort_size(group_cols: Sequence[str] = ()) -> Column:
    """Return a window expression for the size of a rolled-up cohort: its eligible customers at tenure 0."""
    initial_size = F.expr(f"max(if({TENURE_COLUMN} = 0, eligible_customers, NULL))")
    return initial_size.over(Window.partitionBy(*group_cols, "cohort_group"))


def select_cohorts(
    curves: DataFrame, grain: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Filter curves to ``labels`` (all if ``None``) and add the cohort label, size and a legend combining both."""
    labelled = curves.withColumn("cohort_label", grain_label("cohort_group", grain))
    if labels is not None:
        labelled = labelled.where(F.col("cohort_label").isin(list(labels)))
    legend = F.expr("concat(cohort_label, ' (n=', format_number(cohort_size, 0), ')')")
    return labelled.withColumn("cohort_size", cohort_size()).withColumn(
        "legend", legend
    )


def cohort_sizes(curves: DataFrame, grain: str) -> DataFrame:
    """Return one row per cohort group, with its label, size and legend."""
    initial_points = select_cohorts(curves.where(f"{TENURE_COLUMN} = 0"), grain)
    return initial_points.select(
        "cohort_group", "cohort_label", "cohort_size", "legend"
    )


def cohort_matrix(monthly: DataFrame, max_tenure: int = 12) -> DataFrame:
    """Build the retention matrix: one row per monthly cohort and one ``mN`` column per tenure, null until reached."""
    curves = cohort_retention(monthly, "month", max_tenure)
    return (
        curves.groupBy(F.col("cohort_group").alias("cohort_month"))
        .agg(
            F.expr(
                f"max(if({TENURE_COLUMN} = 0, eligible_customers, NULL)) AS cohort_size"
            ),
            *(
                F.expr(f"max(if({TENURE_COLUMN} = {n}, retention_pct, NULL)) AS m{n}")
                for n in range(max_tenure + 1)
            ),
        )
        .where("cohort_size IS NOT NULL")
    )


def compute_weekly_cohort_retention(activity: DataFrame, as_of: date) -> DataFrame:
    """Compute weekly retention curves, grouping customers by the Monday-to-Sunday week of their first start date.

    Each interval of active weeks emits +1 at its start and -1 after its end, so the cost scales with the number of
    intervals rather than customers times weeks.
    """
    customer_activity = drop_null_customer_ids(activity)
    cohorts = (
        customer_activity.groupBy("customer_id")
        .agg(F.min("from_date").alias("first_date"))
        .where(
            F.col("first_date").between(CALENDAR_START, validate_calendar_date(as_of))
        )
        .select("customer_id", week_index("first_date").alias("cohort"))
    )
    intervals = merge_intervals(
        clip_to_date_range(customer_activity, week_index), ["customer_id"]
    )
    deltas = (
        cohorts.join(intervals, "customer_id", "left")
        .selectExpr(
            "cohort",
            "stack(3, cohort, if(number > 1, 0, 1), 0, lo, 0, 1, hi + 1, 0, -1)",
        )
        .toDF("cohort", "week", "joined", "change")
        .where("week IS NOT NULL")
        .groupBy("cohort", "week")
        .agg(*sum_columns(["joined", "change"]))
    )
    curves = fill_gaps(deltas, ["cohort"], "week", date_to_week_index(as_of)).select(
        week_start("cohort").alias("cohort_week"),
        F.expr("bigint(week - cohort) AS weeks_since_acquisition"),
        running_total("joined", ["cohort"], "week").alias("cohort_size"),
        running_total("change", ["cohort"], "week").alias("active_customers"),
    )
    return curves.withColumn(
        "retention_pct", F.expr("active_customers / cohort_size * 100")
    )
