"""Reporting jobs over the stored monthly table.

If ``target`` points to an earlier build, reports read its monthly table without refreshing it. Otherwise the table is
first built from ``source`` using the default as-of date.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    validate_grain,
    month_end,
    date_to_month_index,
)
from tenura.operators import cohorts, requests, trends
from tenura.operators import metrics as definitions
from tenura.operators import selection as filters
from tenura.operators.selection import SELECT_ALL, Selection
from tenura.plans import defaults
from tenura.plans.building import get_or_build_relations, get_or_build_monthly_table
from tenura.plans.registry import job
from tenura.sources.batches import get_delivery_batch_names
from tenura.sources.schemas import CUSTOMER_DIMENSION, MONTHLY_FACT, PERIOD_FACT
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEGMENT_RATES = "segment_rates"
REJECTED_REQUESTS = "refused_requests"


@job
def slice_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = defaults.PARTNER_REVIEW,
) -> DataFrame:
    """Return the customer-month rows matching a selection, by default the referral and retail partner review."""
    return filters.apply_selection(
        get_or_build_monthly_table(spark, source, target), selection
    )


@job
def filter_options(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the countries, categories and month bounds available as report filters."""
    return filters.filter_options(get_or_build_monthly_table(spark, source, target))


@job
def month_bounds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the earliest and latest months available for reporting."""
    return filters.month_bounds(get_or_build_monthly_table(spark, source, target))


@job
def monthly_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Count active, new, reactivated and churned customers per month."""
    return trends.monthly_counts(
        slice_activity(spark, source, target, selection=selection)
    ).orderBy("month_start_date")


@job
def monthly_rates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute the monthly report: customer counts plus retention, churn, acquisition and reactivation rates."""
    return trends.monthly_rates(
        slice_activity(spark, source, target, selection=selection)
    )


@job
def monthly_rates_filtered(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = defaults.CAMPAIGN_REVIEW,
) -> DataFrame:
    """Compute a filtered monthly report, by default for the campaign review's countries, channels and cohorts."""
    return monthly_rates(spark, source, target, selection=selection)


@job
def latest_kpis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the latest month's active customers and retention, churn and acquisition rates. Reads only two months."""
    warehouse = Warehouse(spark, target)
    start_date, end_date = selection.months or (CALENDAR_START, CALENDAR_END)
    end_date = min(end_date, warehouse.as_of(MONTHLY_FACT) or defaults.AS_OF)
    recent_months = (
        max(
            start_date, month_end(date_to_month_index(end_date) - 2) + timedelta(days=1)
        ),
        end_date,
    )
    return trends.latest_kpis(
        monthly_rates(
            spark,
            source,
            warehouse.root,
            selection=replace(selection, months=recent_months),
        )
    )


@job
def monthly_detail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Format the monthly report for display, with readable headers and rounded percentages."""
    return trends.format_monthly_detail(
        monthly_rates(spark, source, target, selection=selection)
    )


@job
def segment_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Pre-aggregate and store the monthly report per country, category and country-category pair for dashboards."""
    rates = trends.compute_segment_rates(
        get_or_build_monthly_table(spark, source, target)
    )
    return Warehouse(spark, target).replace(SEGMENT_RATES, rates)


@job
def churn_spikes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    baseline_months: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Score each country's monthly churn against its trailing baseline and flag spikes."""
    return trends.churn_spikes(
        get_or_build_monthly_table(spark, source, target), baseline_months, threshold
    )


@job
def churn_mix_effects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    tenure_bands: Sequence[int] = (1, 2, 4, 7, 13),
) -> DataFrame:
    """Decompose the month-over-month change in churn into a tenure mix effect and a rate effect."""
    return trends.churn_mix_effects(
        get_or_build_monthly_table(spark, source, target), tenure_bands
    )


@job
def cohort_retention(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = SELECT_ALL,
    grain: str = "year",
    max_tenure: int = 24,
) -> DataFrame:
    """Compute retention curves by month of tenure, with cohorts grouped by month, quarter or year.

    The selection's month range is ignored because it could exclude the acquisition month, which determines cohort size.
    """
    validate_grain(grain)
    activity_df = slice_activity(
        spark, source, target, selection=replace(selection, months=None)
    )
    return cohorts.cohort_retention(activity_df, grain, max_tenure).orderBy(
        "cohort_group", cohorts.TENURE_COLUMN
    )


@job
def cohort_curves_selected(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = defaults.HOME_COHORTS,
    grain: str = "quarter",
    max_tenure: int = 12,
    labels: Sequence[str] = defaults.COMPARED_QUARTERS,
) -> DataFrame:
    """Return selected cohort curves with label, size and legend, by default four quarters in the two home countries."""
    curves = cohort_retention(
        spark, source, target, selection=selection, grain=grain, max_tenure=max_tenure
    )
    return cohorts.select_cohorts(curves, grain, labels).orderBy(
        "cohort_group", cohorts.TENURE_COLUMN
    )


@job
def cohort_sizes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    selection: Selection = SELECT_ALL,
    grain: str = "quarter",
) -> DataFrame:
    """Return the label and size of each cohort group, for use in selecting curves."""
    month_zero_df = cohort_retention(
        spark, source, target, selection=selection, grain=grain, max_tenure=0
    )
    return cohorts.cohort_sizes(month_zero_df, grain).orderBy("cohort_group")


@job
def cohort_matrix(
    spark: SparkSession, source: str, target: str | None = None, *, max_tenure: int = 12
) -> DataFrame:
    """Build the retention matrix, with one row per monthly cohort and one column per month of tenure."""
    return cohorts.cohort_matrix(
        get_or_build_monthly_table(spark, source, target), max_tenure
    ).orderBy("cohort_month")


@job
def request_trends(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the monthly report for every saved request in a single scan of the monthly table."""
    requests_df = read_table(spark, source, "report_requests")
    return requests.compute_request_trends(
        get_or_build_monthly_table(spark, source, target), requests_df
    )


@job
def request_cohort_curves(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute cohort curves for every saved request, writing those with an unknown grain to ``refused_requests``."""
    warehouse = Warehouse(spark, target)
    requests_df = read_table(spark, source, "report_requests")
    if rejected_count := warehouse.replace(
        REJECTED_REQUESTS, requests.get_rejected_requests(requests_df)
    ).count():
        log.warning(
            "%d requests have an unknown grain; see %s/%s",
            rejected_count,
            warehouse.root,
            REJECTED_REQUESTS,
        )
    return requests.compute_request_cohort_curves(
        get_or_build_monthly_table(spark, source, warehouse.root), requests_df
    )


@job
def semantic_metric_queries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    metrics: Sequence[str] = (),
    dimensions: Sequence[str] = (),
    grain: str = "month",
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Query named metrics by dimensions and grain, one row per value. Without ``metrics``, run the default requests.

    Requests that need more than the monthly table are rejected if the tables are out of sync.
    """
    if metrics:
        metric_requests = {
            "ad_hoc": definitions.MetricRequest(metrics, dimensions, grain, selection)
        }
    else:
        metric_requests = {
            name: replace(request, selection=selection)
            for name, request in defaults.METRIC_REQUESTS.items()
        }
    warehouse = Warehouse(spark, target)
    relations = get_or_build_relations(source, warehouse)
    if any(
        request.facts != {"months"} or "status" in request.dimensions
        for request in metric_requests.values()
    ):
        _check_tables_in_sync(warehouse)
    needs_markets = any(
        "market" in request.dimensions for request in metric_requests.values()
    )
    markets = read_table(spark, source, "country_markets") if needs_markets else None
    tables = (
        relations[PERIOD_FACT],
        relations[CUSTOMER_DIMENSION],
        relations[MONTHLY_FACT],
    )
    return definitions.run_metric_requests(
        definitions.build_metric_facts(*tables, warehouse.as_of(MONTHLY_FACT), markets),
        metric_requests,
    )


def _check_tables_in_sync(warehouse: Warehouse) -> None:
    tables = (PERIOD_FACT, CUSTOMER_DIMENSION, MONTHLY_FACT)
    period_batches, customer_batches, monthly_batches = (
        get_delivery_batch_names(warehouse.batches(table)) for table in tables
    )
    if not period_batches == customer_batches == monthly_batches or warehouse.as_of(
        CUSTOMER_DIMENSION
    ) != warehouse.as_of(MONTHLY_FACT):
        raise ValueError(
            "the built tables stand at different dates or deliveries; warehouse_catch_up levels them"
        )
