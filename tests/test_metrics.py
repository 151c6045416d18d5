"""Test that named metrics match the reports and direct counts at every grain."""

from datetime import date

import pytest

from tenura.operators import trends
from tenura.operators.metrics import (
    MEASURES,
    RATIOS,
    MetricRequest,
    build_metric_facts,
    query_metrics,
)
from tenura.operators.selection import Selection
from tenura.plans import building, maintenance, reporting
from tenura.plans.defaults import AS_OF, METRIC_REQUESTS
from tenura.plans.specifications import render_specification
from tenura.sources.schemas import CUSTOMER_DIMENSION, MONTHLY_FACT, PERIOD_FACT
from tenura.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    collect_multiset,
    get_physical_plan,
    sql,
    collect_tuples,
)


def facts_of(spark, source):
    relations = building.get_or_build_relations(source, Warehouse(spark))
    return build_metric_facts(
        relations[PERIOD_FACT],
        relations[CUSTOMER_DIMENSION],
        relations[MONTHLY_FACT],
        AS_OF,
    )


@pytest.fixture(scope="module")
def facts(spark, example):
    return facts_of(spark, example)


@pytest.mark.parametrize("tables", ["example", "awkward", "medium", "odd"])
def test_monthly_rates_match_monthly_report(spark, request, tables):
    facts = facts_of(spark, request.getfixturevalue(tables))
    result_df = query_metrics(
        facts, MetricRequest(trends.RATE_COLUMNS)
    ).withColumnRenamed("period_start", "month_start_date")
    assert_same_table(
        result_df.toArrow(),
        trends.monthly_rates(facts["months"]).select(*result_df.columns).toArrow(),
    )


def test_all_metrics_for_single_country_and_year(facts):
    request = MetricRequest(
        [*MEASURES, *RATIOS], ["cohort_year"], "year", Selection(countries=["UK"])
    )
    (row,) = query_metrics(facts, request).collect()
    assert row.asDict() == {
        "period_start": date(2024, 1, 1),
        "cohort_year": 2024,
        "active_customers": 3,
        "active_customer_months": 7,
        "new_customers": 3,
        "reactivations": 2,
        "churns": 3,
        "retentions": 2,
        "months_at_risk": 5,
        "gains": 5,
        "active_days": 118,
        "subscriptions_started": 5,
        "renewals": 2,
        "joined_customers": 3,
        "joined_still_active": 2,
        "retention_rate": 2 / 5,
        "churn_rate": 3 / 5,
        "acquisition_rate": 3 / 7,
        "reactivation_rate": 2 / 7,
        "quick_ratio": 5 / 3,
        "days_per_active_customer": 118 / 3,
        "renewals_per_active_month": 2 / 7,
        "still_active_share": 2 / 3,
    }


def test_duplicate_accounts_do_not_inflate_customer_or_period_counts(spark, awkward):
    result_df = query_metrics(
        facts_of(spark, awkward),
        MetricRequest(["active_customers", "renewals"], grain="quarter"),
    )
    query = f"""
        SELECT period_start, count(DISTINCT customer_id) FILTER (is_active) AS active_customers,
               (SELECT count(*) FROM ({render_specification("subscription_periods")})
                WHERE subscription_period > 1 AND subscription_period_start_date < '2024-08-01'
                  AND date_trunc('quarter', subscription_period_start_date) = period_start) AS renewals
        FROM (SELECT *, date_trunc('quarter', month_start_date)::DATE AS period_start
              FROM ({render_specification("lifecycle_flags")}))
        GROUP BY period_start"""
    assert_same_table(result_df.toArrow(), sql(awkward, query))


def test_query_reads_only_required_facts(facts):
    files = query_metrics(facts, MetricRequest(["still_active_share"])).inputFiles()
    assert files
    assert all(f"/{CUSTOMER_DIMENSION}/" in file for file in files)


def test_query_skips_join_when_monthly_fact_has_all_dimensions(facts):
    assert "Join" not in get_physical_plan(
        query_metrics(facts, MetricRequest(trends.RATE_COLUMNS, ["country", "tenure"]))
    )


def test_groups_monthly_fact_by_market_status_and_tenure(spark, awkward):
    dimensions = ["market", "status", "tenure"]
    result_df = reporting.semantic_metric_queries(
        spark, awkward, metrics=["churns"], dimensions=dimensions
    )
    status_query = f"SELECT DISTINCT customer_id, customer_status FROM ({render_specification('dim_customer')})"
    query = f"""
        SELECT month_start_date, market, customer_status, months_since_acquisition, count(*) FILTER (is_churn)
        FROM ({render_specification("monthly_activity")}) LEFT JOIN ({status_query}) USING (customer_id)
        LEFT JOIN country_markets USING (customer_country) GROUP BY ALL"""
    assert collect_multiset(
        result_df.drop("request_name", "grain", "metric")
    ) == collect_multiset(sql(awkward, query))


@pytest.mark.parametrize(("grain", "days"), [("day", [15, 31]), ("week", [15, 29])])
def test_daily_facts_support_day_and_week_grains(facts, grain, days):
    january = Selection(months=(date(2024, 1, 1), date(2024, 1, 1)))
    result_df = query_metrics(
        facts,
        MetricRequest(
            ["joined_customers", "subscriptions_started"], [], grain, january
        ),
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(date(2024, 1, day), 1, 1) for day in days]
    )


def test_rejects_tables_with_mismatched_as_of_dates(spark, example, target):
    building.build_warehouse(spark, example, target)
    maintenance.monthly_activity_refresh(spark, example, target)
    assert not reporting.semantic_metric_queries(
        spark, example, target, metrics=["churn_rate"]
    ).isEmpty()
    with pytest.raises(ValueError, match="different dates"):
        reporting.semantic_metric_queries(spark, example, target)
    maintenance.warehouse_catch_up(spark, example, target)
    result_df = reporting.semantic_metric_queries(
        spark, example, target, metrics=["new_customers", "joined_customers"]
    )
    assert collect_tuples(
        result_df.where("period_start = '2024-08-01'").select("value")
    ) == [(1,), (1,)]


def test_default_requests_return_one_row_per_value(spark, example):
    rows = collect_tuples(reporting.semantic_metric_queries(spark, example))
    assert len({row[:-1] for row in rows}) == len(rows)
    requested_metrics = {
        (name, metric)
        for name, request in METRIC_REQUESTS.items()
        for metric in request.metrics
    }
    assert {(row[0], row[-2]) for row in rows} == requested_metrics


@pytest.mark.parametrize(
    "arguments",
    [
        ([],),
        (["revenue"],),
        (["churns", "churns"],),
        (["churns"], ["city"]),
        (["churns"], [], "week"),
    ],
)
def test_rejects_invalid_metric_requests(arguments):
    with pytest.raises(ValueError):
        MetricRequest(*arguments)
