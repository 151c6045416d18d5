"""Metrics layer: named metrics that are defined once and can be queried by any dimension and time grain.

A measure is an aggregate over one of three fact tables with conformed dimensions. A ratio divides two measures after
aggregation, so a quarterly churn rate is computed over the quarter's customer-months, not averaged from monthly rates.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.dates import (
    CALENDAR_START,
    GRAIN_LABELS,
    month_end,
    reporting_month,
)
from tenura.functions.rows import union_all
from tenura.operators.dimensions import with_market
from tenura.operators.monthly import IS_AT_RISK
from tenura.operators.selection import SELECT_ALL, Selection, apply_selection
from tenura.operators.trends import COUNT_CONDITIONS, retained_customers_sql, rate_terms
from tenura.sources.schemas import CATEGORY, COUNTRY


class Measure(NamedTuple):
    """A SQL aggregate over the 'months', 'periods' or 'joiners' fact table."""

    fact: str
    aggregate: str


class Ratio(NamedTuple):
    """A ratio of two SQL expressions over measures. Evaluates to null when the denominator is zero."""

    numerator: str
    denominator: str


_ACTIVE, _NEW, _REACTIVATED, _CHURNED = (
    f"count_if({condition})" for condition in COUNT_CONDITIONS.values()
)

MEASURES = {
    "active_customers": Measure(
        "months", "count(DISTINCT if(is_active, customer_id, NULL))"
    ),
    "active_customer_months": Measure("months", _ACTIVE),
    "new_customers": Measure("months", _NEW),
    "reactivations": Measure("months", _REACTIVATED),
    "churns": Measure("months", _CHURNED),
    "retentions": Measure(
        "months", retained_customers_sql(_ACTIVE, _NEW, _REACTIVATED)
    ),
    "months_at_risk": Measure("months", f"count_if({IS_AT_RISK})"),
    "gains": Measure("months", "count_if(is_acquisition OR is_reactivation)"),
    "active_days": Measure("months", "sum(active_days)"),
    "subscriptions_started": Measure("periods", "sum(first_periods)"),
    "renewals": Measure("periods", "sum(periods - first_periods)"),
    "joined_customers": Measure("joiners", "count(*)"),
    "joined_still_active": Measure("joiners", "count_if(customer_status = 'Active')"),
}

_REPORT_RATES = rate_terms(
    "active_customer_months",
    "new_customers",
    "reactivations",
    "churns",
    "months_at_risk",
)

RATIOS = {
    **{name: Ratio(*terms) for name, terms in _REPORT_RATES.items()},
    "quick_ratio": Ratio("gains", "churns"),
    "days_per_active_customer": Ratio("active_days", "active_customers"),
    "renewals_per_active_month": Ratio("renewals", "active_customer_months"),
    "still_active_share": Ratio("joined_still_active", "joined_customers"),
}

DIMENSIONS = {
    "country": COUNTRY,
    "category": CATEGORY,
    "market": "market",
    "status": "customer_status",
    "cohort_year": "bigint(year(cohort_month))",
    "cohort_month": "cohort_month",
    "tenure": "bigint(months_between(month_start_date, cohort_month))",
}
# The monthly fact does not support grains finer than a month. The other facts have daily granularity.
DAY_GRAINS = ("day", "week")


@dataclass(frozen=True)
class MetricRequest:
    """A metric query: metrics, group-by dimensions, time grain (day, week, month, quarter or year) and filters."""

    metrics: Sequence[str]
    dimensions: Sequence[str] = ()
    grain: str = "month"
    selection: Selection = SELECT_ALL

    def __post_init__(self) -> None:
        if not self.metrics:
            raise ValueError("a request names at least one metric")
        _validate_names("metric", self.metrics, [*MEASURES, *RATIOS])
        _validate_names("dimension", self.dimensions, DIMENSIONS)
        _validate_names(
            "grain",
            [self.grain],
            [*(() if "months" in self.facts else DAY_GRAINS), *GRAIN_LABELS],
        )

    @property
    def measures(self) -> list[str]:
        """The measures required to compute the requested metrics."""
        terms = " ".join(
            term for metric in self.metrics for term in RATIOS.get(metric, [metric])
        )
        return list(dict.fromkeys(re.findall(r"\w+", terms)))

    @property
    def facts(self) -> set[str]:
        """The fact tables that provide the required measures."""
        return {MEASURES[measure].fact for measure in self.measures}


def _validate_names(kind: str, names: Sequence[str], allowed: Iterable[str]) -> None:
    if len(set(names)) < len(names) or not set(names) <= set(allowed):
        raise ValueError(
            f"name each {kind} once, out of {', '.join(allowed)}; got {', '.join(names)}"
        )


def build_metric_facts(
    periods: DataFrame,
    dim_customer: DataFrame,
    monthly: DataFrame,
    as_of: date,
    markets: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the three fact tables for the monthly table's date range, each with ``day``, month and dimension columns.

    Periods are counted on their start date. They are pre-aggregated by customer and day, then joined to a deduplicated
    customer dimension so that duplicate accounts do not fan out the join. Spark eliminates joins whose columns no
    request uses. The market dimension is only available when ``markets`` is provided.
    """
    customers = dim_customer.withColumn(
        "cohort_month", F.trunc("customer_join_date", "month")
    )
    attributes = customers.groupBy("customer_id").agg(
        *(
            F.min(column).alias(column)
            for column in (COUNTRY, CATEGORY, "cohort_month", "customer_status")
        )
    )
    period_starts = periods.groupBy(
        "customer_id", F.col("subscription_period_start_date").alias("day")
    ).agg(
        F.expr("count(*) AS periods"),
        F.expr("count_if(subscription_period = 1) AS first_periods"),
    )
    statuses = attributes.select("customer_id", "customer_status")
    in_reporting_range = F.col("day").between(
        CALENDAR_START, month_end(reporting_month(as_of))
    )
    daily_facts = {
        "periods": period_starts.where(in_reporting_range).join(
            attributes, "customer_id", "left"
        ),
        "joiners": customers.withColumn("day", F.col("customer_join_date")).where(
            in_reporting_range
        ),
    }
    facts = {
        name: fact.withColumn("month_start_date", F.trunc("day", "month"))
        for name, fact in daily_facts.items()
    }
    facts["months"] = monthly.withColumn("day", F.col("month_start_date")).join(
        statuses, "customer_id", "left"
    )
    return (
        facts
        if markets is None
        else {name: with_market(fact, markets) for name, fact in facts.items()}
    )


def query_metrics(facts: Mapping[str, DataFrame], request: MetricRequest) -> DataFrame:
    """Return one row per ``period_start`` and combination of dimension values, with one column per metric.

    Only the required fact tables are read. Each is aggregated separately, then merged on the grouping keys.
    """
    measure_names = request.measures
    group_exprs = [
        (
            F.col("day") if request.grain == "day" else F.trunc("day", request.grain)
        ).alias("period_start"),
        *(F.expr(DIMENSIONS[name]).alias(name) for name in request.dimensions),
    ]
    fact_results = []
    for fact in sorted(request.facts):
        aggregates = [
            F.expr(MEASURES[name].aggregate).alias(name)
            for name in measure_names
            if MEASURES[name].fact == fact
        ]
        fact_results.append(
            apply_selection(facts[fact], request.selection)
            .groupBy(*group_exprs)
            .agg(*aggregates)
        )
    keys = ["period_start", *request.dimensions]
    measures = (
        union_all(fact_results)
        .groupBy(*keys)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_names))
    )
    ratios = {
        name: F.try_divide(*map(F.expr, RATIOS[name]))
        for name in request.metrics
        if name in RATIOS
    }
    return measures.withColumns(ratios).select(*keys, *request.metrics)


def run_metric_requests(
    facts: Mapping[str, DataFrame], requests: Mapping[str, MetricRequest]
) -> DataFrame:
    """Run the named requests and union their results in long format. Dimensions a request does not use are null."""
    results = union_all(
        query_metrics(facts, request)
        .unpivot(
            ["period_start", *request.dimensions],
            list(request.metrics),
            "metric",
            "value",
        )
        .withColumns({"request_name": F.lit(name), "grain": F.lit(request.grain)})
        for name, request in requests.items()
    )
    dimensions = [name for name in DIMENSIONS if name in results.columns]
    return results.selectExpr(
        "request_name",
        "grain",
        "period_start",
        *dimensions,
        "metric",
        "double(value) AS value",
    )
