"""The monthly fact table: one row per customer and month, from the first period through the as-of month.

The output is several times larger than the input, so all shuffles run first, on one compact row per customer. Months
are exploded last, in the task that writes them. The lifecycle flags need no window function because each row still
carries the customer's full set of covered days.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import day_sets
from tenura.functions.dates import (
    month_end,
    month_index,
    month_length,
    month_start,
    reporting_month,
)
from tenura.functions.intervals import explode_range
from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.rows import (
    count_copies,
    expand_copies,
    has_oversized_group,
    join_null_safe,
    may_have_hot_key,
    expand_copies_without_shuffle,
)
from tenura.operators.coverage import drop_null_customer_ids
from tenura.operators.dimensions import PROFILE_COLUMNS
from tenura.sources.schemas import CATEGORY, COUNTRY

COVERAGE_COLUMNS = ("customer_id", "first_active_date", "days")
MONTHLY_KEY = ("customer_id", "month_start_date")
MONTHLY_COLUMNS = (
    *MONTHLY_KEY,
    "first_active_date",
    "cohort_month",
    "months_since_acquisition",
    COUNTRY,
    CATEGORY,
    "active_days",
    "non_active_days",
    "is_active",
    "is_acquisition",
    "is_reactivation",
    "is_churn",
)

# Of the customers active in the previous month, retained ones are still active; at-risk also includes churned ones.
IS_RETAINED = "is_active AND NOT is_acquisition AND NOT is_reactivation"
IS_AT_RISK = f"is_churn OR ({IS_RETAINED})"

# Matches rows that may have changed after a coverage merge. A month's active days also affect the next month's flags.
_IS_REVISED = (
    "revised_months IS NULL OR arrays_overlap(revised_months, array(month, month - 1))"
)
_PUBLISHED_VALUE_COLUMNS = (
    "active_days",
    "is_acquisition",
    "is_reactivation",
    "is_churn",
)


def compute_customer_coverage(activity: DataFrame) -> DataFrame:
    """Return the ``first_active_date`` and set of covered ``days`` for each customer that has a start date.

    Invalid periods still count toward the first active date. Null IDs are grouped as one customer that is never active.
    """
    periods = activity.where("from_date IS NOT NULL").selectExpr(
        "customer_id", "from_date", "if(customer_id IS NULL, NULL, to_date) AS to_date"
    )
    coverage = day_sets.collect_days(periods, ["customer_id"], "from_date", "to_date")
    return coverage.withColumnRenamed("earliest_start", "first_active_date")


def build_customer_month_grid(coverage: DataFrame, as_of: date) -> DataFrame:
    """Explode each customer to one row per month from its cohort through the as-of month, including inactive months."""
    cohort_columns = {
        "cohort": month_index("first_active_date"),
        "cohort_month": F.trunc("first_active_date", "month"),
    }
    return (
        coverage.withColumns(cohort_columns)
        .withColumn(
            "month", explode_range("greatest(cohort, 0)", reporting_month(as_of))
        )
        .withColumns(
            {
                "month_start_date": month_start("month"),
                "months_since_acquisition": F.expr("bigint(month - cohort)"),
                "days_in_month": month_length("month").cast("long"),
            }
        )
    )


def lifecycle_flags(grid: DataFrame) -> DataFrame:
    """Add active and inactive day counts and the four lifecycle flags to the customer-month grid.

    A customer's first row has no previous month, so flags that depend on it are null. This only affects customers
    whose first period is invalid or precedes the calendar.
    """
    was_active = F.when(
        F.expr("month > greatest(cohort, 0)"),
        day_sets.overlaps_month("days", "month - 1"),
    )
    active_days = day_sets.days_in_month("days", "month").cast("long")
    return grid.withColumns(
        {"active_days": active_days, "was_active": was_active}
    ).withColumns(
        {
            "non_active_days": F.expr("days_in_month - active_days"),
            "is_active": F.expr("active_days > 0"),
            "is_acquisition": F.expr("month = cohort"),
            "is_reactivation": F.expr(
                "active_days > 0 AND month > cohort AND NOT was_active"
            ),
            "is_churn": F.expr("active_days = 0 AND was_active"),
        }
    )


def build_monthly_rows(
    coverage: DataFrame,
    profiles: DataFrame,
    as_of: date,
    row_filter: str = "true",
    spread: bool = True,
) -> DataFrame:
    """Build the monthly rows matching ``row_filter`` from customer coverage and profiles with a ``copies`` count.

    Only customers with activity are included. Those without a profile get a null country and category, and those with
    duplicate profiles get duplicate rows. With ``spread=False``, duplicates stay in the join task to avoid a shuffle.

    The output is clustered by country, category and cohort, which keeps files small and lets report filters skip data
    using Parquet page statistics. The sort runs on customer rows, before they are exploded into months.
    """
    customers = coverage.join(profiles, "customer_id", "left").fillna({"copies": 1})
    expanded = (
        expand_copies(customers, PROFILE_COLUMNS)
        if spread
        else expand_copies_without_shuffle(customers)
    )
    clustered = expanded.sortWithinPartitions(COUNTRY, CATEGORY, "first_active_date")
    return lifecycle_flags(
        build_customer_month_grid(clustered, as_of).where(row_filter)
    ).select(*MONTHLY_COLUMNS)


def build_monthly_rows_from_dimension(
    activity: DataFrame, dim_customer: DataFrame, as_of: date
) -> DataFrame:
    """Build the monthly table from activity and a stored customer dimension.

    A customer's months are generated in the join task. Only hot keys (IDs with too many dimension rows for one task)
    have their duplicates counted and redistributed, which costs two extra shuffles.
    """
    profiles = dim_customer.dropna(subset="customer_id").select(*PROFILE_COLUMNS)
    is_hot_key = may_have_hot_key(profiles, ["customer_id"])
    regular_profiles = (
        profiles.where(~is_hot_key).withColumn("copies", F.lit(1)).hint("merge")
    )
    hot_key_profiles = count_copies(profiles.where(is_hot_key), PROFILE_COLUMNS)
    regular_rows = build_monthly_rows(
        compute_customer_coverage(activity.where(~is_hot_key)),
        regular_profiles,
        as_of,
        spread=False,
    )
    return regular_rows.union(
        build_monthly_rows(
            compute_customer_coverage(activity.where(is_hot_key)),
            hot_key_profiles,
            as_of,
        )
    )


def count_active_days_by_month(activity: DataFrame) -> DataFrame:
    """Count distinct active days per customer and month, omitting inactive months. Null IDs count as one customer."""
    return (
        day_sets.collect_days(activity, ["customer_id"], "from_date", "to_date")
        .withColumn("year", F.explode(F.map_keys("days")))
        .withColumn("month", explode_range("year * 12", "year * 12 + 11"))
        .where(day_sets.overlaps_month("days", "month"))
        .select(
            "customer_id",
            month_start("month").alias("month_start_date"),
            day_sets.days_in_month("days", "month").cast("long").alias("active_days"),
        )
    )


def merge_coverage(stored_coverage: DataFrame, batch: DataFrame) -> DataFrame:
    """Return updated coverage for the customers in the batch, along with their ``old_first_date`` and ``old_days``.

    ``revised_months`` lists the months that gained days. It is null if the first date changed, which affects every row.
    """
    existing = filter_by_batch_keys(stored_coverage, batch, ["customer_id"]).selectExpr(
        "customer_id", "first_active_date AS old_first_date", "days AS old_days"
    )
    merged = join_null_safe(
        compute_customer_coverage(batch), existing, ["customer_id"], "left"
    ).withColumns(
        {
            "first_active_date": F.least("first_active_date", "old_first_date"),
            "days": day_sets.union("days", "old_days"),
        }
    )
    has_same_start = F.expr("first_active_date = old_first_date")
    return merged.withColumn(
        "revised_months",
        F.when(has_same_start, day_sets.differing_months("days", "old_days")),
    )


def mark_all_months_revised(coverage: DataFrame) -> DataFrame:
    """Set ``revised_months`` to null, as ``merge_coverage`` does when every month may have changed."""
    return coverage.withColumn("revised_months", F.lit(None).cast("array<int>"))


def recompute_revised_months(
    merged_coverage: DataFrame, profiles: DataFrame, published_as_of: date
) -> DataFrame:
    """Recompute the published rows that must be rewritten, given the output of ``merge_coverage``."""
    affected = merged_coverage.where(
        f"revised_months IS NULL OR array_min(revised_months) <= {reporting_month(published_as_of)}"
    )
    return build_monthly_rows(
        affected,
        filter_by_batch_keys(profiles, affected, ["customer_id"]),
        published_as_of,
        _IS_REVISED,
    )


def build_new_months(
    coverage: DataFrame, profiles: DataFrame, published_as_of: date, as_of: date
) -> DataFrame:
    """Build rows for all customers for the months after the last published month, through the as-of month.

    Days before the last published month do not affect these rows, so they are pruned before the shuffle.
    """
    last_published = reporting_month(published_as_of)
    pending = coverage.where(F.lit(reporting_month(as_of) > last_published))
    pruned = pending.withColumn(
        "days", day_sets.prune_before_month("days", last_published)
    )
    return build_monthly_rows(
        pruned,
        profiles,
        as_of,
        f"month > {last_published}",
        spread=has_oversized_group(profiles),
    )


def find_restatements(
    activity: DataFrame, batch: DataFrame, published_as_of: date
) -> DataFrame:
    """Return the customer-months that the batch changes or adds in published months, with old and new values."""
    late_arrivals = drop_null_customer_ids(batch).where(
        F.col("from_date") <= month_end(reporting_month(published_as_of))
    )
    merged = merge_coverage(
        compute_customer_coverage(drop_null_customer_ids(activity)), late_arrivals
    )
    grid = build_customer_month_grid(merged, published_as_of).where(_IS_REVISED)
    with_new = lifecycle_flags(grid).withColumn(
        "new", F.struct(*_PUBLISHED_VALUE_COLUMNS)
    )
    with_old = lifecycle_flags(
        with_new.withColumns(
            {"days": F.col("old_days"), "cohort": month_index("old_first_date")}
        )
    )
    value_exprs = (
        f"{version}.{name} AS {version}_{name}"
        for name in _PUBLISHED_VALUE_COLUMNS
        for version in ("old", "new")
    )
    return (
        with_old.withColumn(
            "old",
            F.when(F.expr("month >= cohort"), F.struct(*_PUBLISHED_VALUE_COLUMNS)),
        )
        .where("NOT old <=> new")
        .selectExpr(*MONTHLY_KEY, *value_exprs)
    )
