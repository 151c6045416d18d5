"""Profile and repair the last weeks of an extract, where the source reports open periods as repeated snapshots.

A snapshot's end date is only its observation date, and periods that are still open are truncated at the extract
date. Left uncorrected, these rows shorten the latest periods and make all customers appear to expire at once.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import CALENDAR_END
from tenura.functions.intervals import explode_range
from tenura.operators.periods import renewal_order_window
from tenura.operators.quality import activity_rejection_reason, outside_calendar
from tenura.sources.schemas import ACTIVITY_COLUMNS, SUBSCRIPTION_KEY
from tenura.sources.scratch import prepare_lookup_table, materialize

# Sentinel values for previous_length: a subscription's first period, and a wildcard that ignores the previous period.
_FIRST_PERIOD, _ANY_PERIOD = 0, -1


def profile_restated_end_dates(activity: DataFrame) -> DataFrame:
    """For each end date, count the distinct rows and those superseded by a later end date, with the mean extension."""
    final_end = F.max("to_date").over(
        Window.partitionBy(*SUBSCRIPTION_KEY, "from_date")
    )
    return (
        activity.where("to_date IS NOT NULL")
        .select(*ACTIVITY_COLUMNS)
        .distinct()
        .withColumn("extension", F.datediff(final_end, "to_date"))
        .groupBy("to_date")
        .agg(
            F.expr("count(*) AS reported_rows"),
            F.expr("count_if(extension > 0) AS superseded_rows"),
            F.expr("count_if(extension > 0) / count(*) AS superseded_share"),
            F.expr(
                "try_divide(sum(extension), count_if(extension > 0)) AS mean_extension_days"
            ),
        )
    )


def repair_recent_end_dates(
    activity: DataFrame, extract_date: date, tail_days: int = 21
) -> DataFrame:
    """Return one corrected row per period whose latest end date is at most ``tail_days`` before the extract date.

    Snapshots are deduplicated to their latest end date, which is final unless it equals the extract date ('reported').
    A placeholder end date is used only if no other exists; periods with a placeholder, null or reversed date are left
    unchanged ('unusable'). Truncated periods are imputed to a full billing cycle: a calendar month if the previous two
    periods were calendar months ('calendar_month'), else the most common historical length following the previous
    period's length ('usual_renewal'), else the most common length overall ('usual_cycle'). Only cycles at least as
    long as the observed length qualify. If none does, the period is 'unresolved'.
    """
    non_placeholder_end = F.max(
        F.when(F.col("to_date") <= CALENDAR_END, F.col("to_date"))
    )
    latest_end = F.coalesce(non_placeholder_end, F.max("to_date")).alias("to_date")
    deduplicated = activity.groupBy(*SUBSCRIPTION_KEY, "from_date").agg(latest_end)
    deduplicated = materialize(deduplicated)
    is_valid = activity_rejection_reason().isNull() & ~outside_calendar()
    is_recent = F.col("to_date") >= extract_date - timedelta(days=tail_days)
    invalid_periods = deduplicated.where(~is_valid & is_recent)
    invalid_periods = invalid_periods.selectExpr(
        "*", "to_date AS reported_to_date", "'unusable' AS end_source"
    )
    valid_periods = _with_cycle_history(deduplicated.where(is_valid))
    length_lookup = prepare_lookup_table(
        _most_common_final_lengths(
            valid_periods.where(F.col("to_date") != extract_date)
        )
    )
    fallback_lookup = length_lookup.where(
        f"previous_length = {_ANY_PERIOD}"
    ).selectExpr("length", "likely_length AS common_length")
    monthly_cycle_end = F.expr("add_months(from_date, 1) - 1")
    candidate_ends = {
        "reported": F.when(F.col("to_date") != extract_date, F.col("to_date")),
        "calendar_month": F.when(
            F.col("bills_monthly") & (monthly_cycle_end >= F.col("to_date")),
            monthly_cycle_end,
        ),
        "usual_renewal": F.expr("from_date + likely_length - 1"),
        "usual_cycle": F.expr("from_date + common_length - 1"),
        "unresolved": F.col("to_date"),
    }
    return (
        valid_periods.where(is_recent)
        .join(length_lookup, ["previous_length", "length"], "left")
        .join(fallback_lookup, "length", "left")
        .select(
            *SUBSCRIPTION_KEY,
            "from_date",
            F.col("to_date").alias("reported_to_date"),
            F.coalesce(*candidate_ends.values()).alias("to_date"),
            F.coalesce(
                *(F.when(end.isNotNull(), name) for name, end in candidate_ends.items())
            ).alias("end_source"),
        )
        .unionByName(invalid_periods)
    )


def _with_cycle_history(periods: DataFrame) -> DataFrame:
    length = F.expr("datediff(to_date, from_date) + 1")
    is_calendar_month = F.expr("to_date = add_months(from_date, 1) - 1")
    window = renewal_order_window()
    return periods.withColumns(
        {
            "length": length,
            "previous_length": F.lag(length, 1, _FIRST_PERIOD).over(window),
            "bills_monthly": F.lag(is_calendar_month, 1).over(window)
            & F.lag(is_calendar_month, 2).over(window),
        }
    )


def _most_common_final_lengths(closed_periods: DataFrame) -> DataFrame:
    """Return the most common final period length for each ``previous_length`` and elapsed ``length``."""
    frequencies = (
        closed_periods.withColumnRenamed("length", "final_length")
        .selectExpr(
            f"explode(array(previous_length, {_ANY_PERIOD})) AS previous_length",
            "final_length",
        )
        .groupBy("previous_length", "final_length")
        .count()
    )
    length_window = Window.partitionBy("previous_length").orderBy(
        F.desc("final_length")
    )
    return (
        frequencies.withColumns(
            {
                "likely_length": F.max_by(
                    "final_length", F.struct("count", "final_length")
                ).over(length_window),
                "next_shorter": F.lead("final_length", 1, 0).over(length_window),
            }
        )
        .withColumn("length", explode_range("next_shorter + 1", "final_length"))
        .select("previous_length", "length", "likely_length")
    )
