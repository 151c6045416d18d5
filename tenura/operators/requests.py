"""Batch evaluation of saved report requests with a single scan of the monthly table.

The monthly table is aggregated by country, category, cohort and time, then rolled up to "any country" and "any
category". Each request joins to its segments by key, so its cost depends only on the aggregate cells it selects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.dates import GRAIN_LABELS, grain_label
from tenura.functions.rows import join_null_safe, sum_columns
from tenura.operators.cohorts import (
    COHORT_COUNT_COLUMNS,
    TENURE_COLUMN,
    compute_cohort_counts,
    cohort_size,
    roll_up_cohorts,
)
from tenura.operators.trends import COUNT_CONDITIONS, monthly_counts, with_rates
from tenura.sources.schemas import CATEGORY, COUNTRY

# Maps the grain names used in saved requests to internal grain names.
REQUEST_GRAINS = {grain.capitalize(): grain for grain in GRAIN_LABELS}


def compute_request_trends(monthly: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute monthly counts and rates for each request, applying its country, category, month and cohort filters."""
    cells = monthly_counts(monthly, [COUNTRY, CATEGORY, "cohort_month"])
    counts = (
        _join_requests_to_cells(
            cells, requests, "month_start_date", list(COUNT_CONDITIONS)
        )
        .where("month_start_date BETWEEN month_start AND month_end")
        .groupBy("request_id", "month_start_date")
        .agg(*sum_columns(COUNT_CONDITIONS))
    )
    return with_rates(counts, ["request_id"])


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests excluded from cohort curves because their grain is unsupported."""
    return requests.where(~F.col("grain").isin(list(REQUEST_GRAINS))).select(
        "request_id", "grain"
    )


def compute_request_cohort_curves(monthly: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute cohort curves for each request, using its grain, tenure limit and selected cohort labels.

    The month range filter is ignored: cohort size is fixed at acquisition, regardless of which months are displayed.
    """
    valid_requests = requests.where(F.col("grain").isin(list(REQUEST_GRAINS)))
    label_exprs = (
        F.when(F.col("grain") == request_grain, grain_label("cohort_month", grain))
        for request_grain, grain in REQUEST_GRAINS.items()
    )
    cells = (
        _join_requests_to_cells(
            compute_cohort_counts(monthly, [COUNTRY, CATEGORY]),
            valid_requests,
            TENURE_COLUMN,
            COHORT_COUNT_COLUMNS,
        )
        .where(f"{TENURE_COLUMN} BETWEEN 0 AND max_tenure_months")
        .withColumn("cohort_label", F.coalesce(*label_exprs))
        .where("timeframes IS NULL OR array_contains(timeframes, cohort_label)")
    )
    return roll_up_cohorts(
        cells, F.col("grain"), ["request_id", "cohort_label"]
    ).select(
        "request_id",
        "cohort_group",
        TENURE_COLUMN,
        *COHORT_COUNT_COLUMNS,
        "retention_pct",
        "cohort_label",
        cohort_size(["request_id"]).alias("cohort_size"),
    )


def _join_requests_to_cells(
    cells: DataFrame,
    requests: DataFrame,
    time_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Join each request to the cells for its countries, categories and cohorts. A null join key means any value."""
    time_keys = ["cohort_month", time_column]
    segments = [[COUNTRY, CATEGORY], [COUNTRY], [CATEGORY], []]
    # Filter lists cannot select a null country or category, so those cells only count toward the "any" rollup.
    selectable = [
        (F.grouping(column) == 1) | F.isnotnull(column)
        for column in (COUNTRY, CATEGORY)
    ]
    rolled_up = (
        cells.groupingSets(
            [[*segment, *time_keys] for segment in segments],
            COUNTRY,
            CATEGORY,
            *time_keys,
        )
        .agg(
            (selectable[0] & selectable[1]).alias("selectable"),
            *sum_columns(count_columns),
        )
        .where("selectable")
    )
    for column, filter_column in ((COUNTRY, "countries"), (CATEGORY, "categories")):
        requests = requests.withColumn(
            column, F.explode_outer(F.array_distinct(filter_column))
        )
        requests = requests.where(f"size({filter_column}) = 0 OR {column} IS NOT NULL")
    in_cohort_range = F.expr("cohort_month BETWEEN cohort_start AND cohort_end")
    return join_null_safe(
        rolled_up, requests, [COUNTRY, CATEGORY], condition=in_cohort_range
    )
