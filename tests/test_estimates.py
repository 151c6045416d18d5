"""Test that approximate results stay within their error bounds of the exact results."""

from math import sqrt

import pytest

from tenura.operators.estimates import sample_customers
from tenura.plans import building, estimating
from tenura.plans.specifications import render_specification
from tenura.sources.warehouse import Warehouse
from tests.support import collect_multiset, sql, collect_tuples

CUSTOMER_DAYS_SQL = f"({render_specification('known_customer_days')})"
MONTH_STATES_SQL = f"({render_specification('customer_month_states')})"
CUSTOMER_COUNTRIES_SQL = f"({render_specification('customer_countries')})"


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def index_by_key(result, key_length):
    rows = collect_tuples(result)
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_active_customer_sketches_are_within_error_and_size_bounds(
    spark, source, target
):
    estimates = index_by_key(
        estimating.approx_active_customers(spark, source, target), 3
    )
    query = f"""
        SELECT grain, date_trunc(grain, month_start_date)::DATE, customer_country, count(DISTINCT customer_id)
        FROM {MONTH_STATES_SQL} LEFT JOIN {CUSTOMER_COUNTRIES_SQL} USING (customer_id), unnest(['month', 'quarter', 'year']) grains(grain)
        WHERE is_active GROUP BY ALL"""
    exact = index_by_key(sql(source, query), 3)
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key][0] - count) <= max(2, 0.05 * count)
        for key, (count,) in exact.items()
    )
    assert (
        Warehouse(spark, target)
        .read(estimating.ACTIVE_SKETCHES)
        .where("length(sketch) > 16500")
        .isEmpty()
    )


def test_month_overlap_matches_exact_counts(spark, source):
    query = f"""
        WITH active AS (SELECT customer_id, month_start_date AS month FROM {MONTH_STATES_SQL} WHERE is_active)
        SELECT a.month, later.month, count(*), count(b.month)
        FROM active a
        JOIN (SELECT DISTINCT month FROM active) later ON later.month > a.month
        LEFT JOIN active b ON b.customer_id = a.customer_id AND b.month = later.month
        GROUP BY ALL"""
    assert collect_multiset(
        estimating.approx_month_overlap(spark, source)
    ) == collect_multiset(sql(source, query))


def test_lifetime_quantiles_are_within_rank_error(spark, source):
    quantiles = index_by_key(estimating.approx_lifetime_quantiles(spark, source), 2)
    query = f"""
        SELECT year, list(days)
        FROM (SELECT year(min(date_day)) AS year, count(*) AS days FROM {CUSTOMER_DAYS_SQL}
              WHERE date_day <= '2024-07-24' GROUP BY customer_id)
        GROUP BY year"""
    lifetimes_by_year = dict(collect_tuples(sql(source, query)))
    assert quantiles.keys() == {
        (year, percentile)
        for year in lifetimes_by_year
        for percentile in (10, 25, 50, 75, 90, 99)
    }
    for (year, percentile), (customer_count, value) in quantiles.items():
        lifetimes = lifetimes_by_year[year]
        assert customer_count == len(lifetimes)
        assert value in lifetimes
        assert (
            100 * sum(days < value for days in lifetimes)
            <= (percentile + 1) * customer_count
        )
        assert (
            100 * sum(days <= value for days in lifetimes)
            >= (percentile - 1) * customer_count
        )


def test_heavy_hitter_accounts_match_exact_counts(spark, source):
    query = """
        SELECT customer_id, count(*), (SELECT count(customer_id) FROM activity) AS total
        FROM activity WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) * 500 >= total"""
    assert collect_multiset(
        estimating.approx_heavy_accounts(spark, source)
    ) == collect_multiset(sql(source, query))


def test_sampled_cohort_retention_is_within_sampling_error(spark, source):
    sampled = index_by_key(estimating.sampled_cohort_retention(spark, source), 2)
    query = f"""
        SELECT year(first_month), tenure, count(*), avg(is_active::INT) * 100 FROM {MONTH_STATES_SQL}
        WHERE tenure <= 24 GROUP BY ALL"""
    exact = index_by_key(sql(source, query), 2)
    assert all(
        0.05 <= sampled[key][0] / eligible <= 0.15
        for key, (eligible, _) in exact.items()
        if eligible >= 1000
    )
    assert all(
        abs(retention_pct - exact[key][1]) <= 250 / sqrt(size)
        for key, (size, retention_pct) in sampled.items()
    )


def test_sampling_keeps_all_rows_per_customer_regardless_of_row_order(spark, small):
    activity_df = building.stg_activity(spark, small)
    sample = collect_multiset(sample_customers(activity_df, 0.1))
    sampled_ids = {row[0] for row in sample}
    assert sample == collect_multiset(sample_customers(activity_df.repartition(3), 0.1))
    assert sample == collect_multiset(
        [row for row in collect_tuples(activity_df) if row[0] in sampled_ids]
    )
    assert sample != collect_multiset(sample_customers(activity_df, 0.1, seed=1))
