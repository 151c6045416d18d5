"""Test non-default job options and edge cases that optimizations could break, using hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tenura.plans import analysis, estimating, maintenance, reporting
from tests.samples import day
from tests.support import collect_multiset, collect_tuples, write_source


@pytest.fixture
def source_of(tmp_path):
    def make_source(*periods, **tables):
        activity = [
            (customer_id, subscription_id, day(start), day(end))
            for customer_id, subscription_id, start, end in periods
        ]
        return write_source(tmp_path, activity=activity, **tables)

    return make_source


def test_rolling_windows_count_returning_customer_once(spark, source_of):
    source = source_of(
        (1, 1, "2024-01-01", "2024-01-01"), (1, 1, "2024-01-03", "2024-01-03")
    )
    rolling_df = analysis.rolling_active_customers(
        spark, source, as_of=date(2024, 1, 6), widths=[1, 3]
    )
    assert rolling_df.columns == ["date_day", "active_1d", "active_3d"]
    assert [row[1:] for row in sorted(collect_tuples(rolling_df))] == [
        (1, 1),
        (0, 1),
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]


def test_gap_counts_as_lapse_only_if_longer_than_grace_period(spark, source_of):
    source = source_of(
        (1, 1, "2024-01-01", "2024-01-29"), (1, 1, "2024-02-02", "2024-03-01")
    )
    lapses_df = analysis.grace_period_churn(
        spark, source, as_of=date(2024, 3, 1), grace_days=[1, 2, 3]
    )
    assert collect_multiset(lapses_df) == collect_multiset(
        [(1, date(2024, 1, 1), 1, 1, 1), (2, date(2024, 2, 1), 1, 1, 1)]
    )


def test_period_summary_excludes_days_outside_date_range(spark, example):
    first_day = date(2024, 1, 31)
    last_day = date(2024, 3, 2)
    summary_df = analysis.customer_period_summary(
        spark, example, first_day=first_day, last_day=last_day
    )
    assert collect_multiset(summary_df) == collect_multiset(
        [(1, 32, 3, first_day, last_day, 32, 0), (2, 3, 2, first_day, last_day, 2, 29)]
    )


def test_month_or_quarter_is_included_once_as_of_reaches_its_last_day(spark, example):
    statuses_df = analysis.status_backfill(
        spark, example, since=date(2024, 3, 1), as_of=date(2024, 3, 31)
    )
    assert {status: count for _, status, count in collect_tuples(statuses_df)} == {
        "Active": 1,
        "Expired": 1,
        "Inactive": 5,
    }
    assert analysis.market_quarter_retention(
        spark, example, as_of=date(2024, 3, 30)
    ).isEmpty()
    first_quarter_df = analysis.market_quarter_retention(
        spark, example, as_of=date(2024, 3, 31)
    )
    assert collect_tuples(first_quarter_df) == [(None, date(2024, 1, 1), 2, 0, 0, None)]


def test_overlap_requires_two_subscriptions_active_on_same_day(spark, source_of):
    source = source_of(
        *[(1, 1, "2020-01-01", "2020-01-31"), (1, 2, "2020-02-01", "2020-02-29")],
        *[(2, 3, "2021-01-01", "2021-01-31"), (2, 3, "2021-01-15", "2021-02-28")],
        *[
            (3, 4, "2022-01-01", "2022-12-31"),
            (3, 4, "2022-02-01", "2022-02-02"),
            (3, 5, "2022-12-31", "2023-01-30"),
        ],
    )
    overlap_counts = {
        year: count
        for year, _, count, _ in collect_tuples(analysis.overlap_share(spark, source))
    }
    assert overlap_counts == {2020: 0, 2021: 0, 2022: 1, None: 1}


def test_long_subscription_chain_is_traced_to_its_root(spark, tmp_path):
    days = [date(2019, 1, 1) + timedelta(i) for i in range(2050)]
    source = write_source(
        tmp_path,
        activity=[
            (1, -i, active_date, active_date) for i, active_date in enumerate(days)
        ],
    )
    expected = [(1, -i, 1 - i if i else None, 0, days[0], i) for i in range(len(days))]
    assert collect_multiset(
        analysis.subscription_succession(spark, source, max_gap_days=1)
    ) == collect_multiset(expected)


def test_switch_between_linked_accounts_is_not_churn_or_acquisition(spark, source_of):
    source = source_of(
        (2, 7, "2024-01-01", "2024-01-31"), (1, 7, "2024-02-01", "2024-02-29")
    )
    february_row = collect_tuples(
        analysis.linked_monthly_rates(spark, source, as_of=date(2024, 2, 1))
    )[-1]
    assert february_row == (date(2024, 2, 1), 1, 0, 0, 0, 1.0, 0.0, 0.0, 0.0)


def test_country_change_at_month_boundary_applies_to_new_month(spark, source_of):
    midnight = datetime(2024, 2, 1)
    source = source_of(
        (1, 1, "2024-01-01", "2024-02-10"),
        customers=[(1, "old")],
        customer_feed=[(1, midnight, midnight, "update", 1, "new")],
    )
    counts_df = maintenance.monthly_counts_by_country_then(
        spark, source, since=date(2024, 1, 1), as_of=date(2024, 4, 1)
    )
    assert [row[1:] for row in sorted(collect_tuples(counts_df))] == [
        ("old", 1, 0),
        ("new", 1, 0),
        ("new", 0, 1),
    ]


def test_mix_and_rate_effects_sum_to_churn_rate_change(spark, small, target):
    effects_df = reporting.churn_mix_effects(spark, small, target, tenure_bands=[3, 6])
    totals_df = (
        effects_df.selectExpr("month_start_date", "mix_effect + rate_effect")
        .groupBy("month_start_date")
        .sum()
    )
    rates = {
        row.month_start_date: row.churn_rate
        for row in reporting.monthly_rates(spark, small, target).collect()
    }
    assert totals_df.count() > 50
    for month, total in totals_df.collect():
        assert total == pytest.approx(
            rates[month] - rates[(month - timedelta(1)).replace(day=1)], abs=1e-12
        )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (analysis.rolling_active_customers, {"widths": [0]}),
        (analysis.min_active_days_rates, {"min_days": []}),
        (analysis.grace_period_churn, {"grace_days": [-1]}),
        (analysis.daily_active_customers, {"as_of": date(2030, 1, 1)}),
        (estimating.sampled_cohort_retention, {"fraction": 10}),
    ],
)
def test_rejects_invalid_options(spark, example, job, options):
    with pytest.raises(ValueError):
        job(spark, example, **options)
