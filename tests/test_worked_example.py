"""Check the core tables and reports against hand-calculated values for nine customers."""

from datetime import date

import pytest

from tenura.operators import cohorts, dimensions, quality
from tenura.operators.selection import Selection
from tenura.plans import building, checking, reporting
from tenura.sources.schemas import (
    CUSTOMER_DIMENSION,
    DATE_DIMENSION,
    MONTHLY_FACT,
    PERIOD_FACT,
)
from tenura.sources.warehouse import Warehouse
from tests.samples import day, make_worked_example
from tests.support import collect_multiset, nearly, collect_tuples, write_source


@pytest.fixture(scope="module")
def built(spark, example, tmp_path_factory):
    store = Warehouse(spark, tmp_path_factory.mktemp("built"))
    building.build_warehouse(spark, example, store.root)
    return store


def format_timelines(monthly_df):
    """Format each customer's active days per month, marked A (acquisition), R (reactivation), C (churn) or ? (null churn)."""
    timelines = {}
    for row in monthly_df.orderBy("month_start_date").collect():
        flags = (
            "A" * row.is_acquisition
            + "R" * row.is_reactivation
            + {True: "C", False: "", None: "?"}[row.is_churn]
        )
        timelines.setdefault(row.customer_id, []).append(f"{row.active_days}{flags}")
    return {customer_id: " ".join(months) for customer_id, months in timelines.items()}


def test_monthly_fact(built):
    assert format_timelines(built.read(MONTHLY_FACT)) == {
        1: "17A 29 14 0C 0 0 0",
        2: "1A 0C 31R 0C 0 0 22R",
        3: "1A 1 24",
        5: "31A 30 23",
        7: "4A",
        9: "30A 0C",
    }


def test_restated_periods_are_deduplicated_and_renewals_are_numbered(built):
    assert collect_multiset(
        built.read(PERIOD_FACT).where("subscription_id = 10")
    ) == collect_multiset(
        [
            (1, 10, day("2024-01-15"), day("2024-02-14"), day("2024-01-15"), 1),
            (1, 10, day("2024-02-15"), day("2024-03-14"), day("2024-01-15"), 2),
        ]
    )


def test_customer_status(built):
    statuses = dict(
        built.read(CUSTOMER_DIMENSION)
        .select("customer_id", "customer_status")
        .collect()
    )
    assert statuses == {
        1: "Expired",
        2: "Active",
        3: "Active",
        4: "Inactive",
        5: "Expired",
        6: "Active",
        7: "Active",
    }


def test_date_dimension(built):
    calendar_df = built.read(DATE_DIMENSION)
    rows = sorted(collect_tuples(calendar_df))
    assert (len(rows), rows[0][0], rows[-1][0]) == (
        5479,
        date(2015, 1, 1),
        date(2029, 12, 31),
    )
    month_ends = {row[0].replace(day=1): row[0] for row in rows}
    for row_date, *attributes in rows:
        month_start = row_date.replace(day=1)
        quarter_start = date(row_date.year, (row_date.month - 1) // 3 * 3 + 1, 1)
        weekday_attrs = [
            row_date.isoweekday(),
            f"{row_date:%A}",
            row_date.isoweekday() > 5,
        ]
        assert attributes == [
            *weekday_attrs,
            month_start,
            month_ends[month_start],
            f"{row_date:%B}",
            quarter_start,
            row_date.year,
        ]
    assert dict(
        dimensions.build_month_spine(calendar_df, date(2015, 3, 1)).collect()
    ) == dict(list(month_ends.items())[:3])


def test_staging_views_can_be_queried(spark, example):
    building.register_staging_views(spark, example)
    assert (
        spark.sql(
            "SELECT * FROM stg_activity JOIN stg_customers USING (customer_id)"
        ).count()
        == 12
    )


def test_monthly_report_reads_only_the_stored_table(spark, built):
    report = collect_tuples(
        reporting.monthly_rates(spark, "no such source", built.root)
    )
    assert [list(row[1:]) for row in report] == [
        nearly([2, 2, 0, 0, None, None, 1.0, 0.0]),
        nearly([1, 0, 0, 1, 1 / 2, 1 / 2, 0.0, 0.0]),
        nearly([2, 0, 1, 0, 1.0, 0.0, 0.0, 1 / 2]),
        nearly([0, 0, 0, 2, 0.0, 1.0, None, None]),
        nearly([2, 2, 0, 0, None, None, 1.0, 0.0]),
        nearly([3, 1, 0, 0, 1.0, 0.0, 1 / 3, 0.0]),
        nearly([4, 1, 1, 1, 2 / 3, 1 / 3, 1 / 4, 1 / 4]),
    ]


def test_first_selected_month_has_churn_count_but_null_churn_rate(
    spark, example, built
):
    from_mid_january = Selection(months=(date(2024, 1, 15), date(2024, 7, 1)))
    first_row = reporting.monthly_rates(
        spark, example, built.root, selection=from_mid_january
    ).first()
    assert first_row[:7] == (date(2024, 2, 1), 1, 0, 0, 1, None, None)


def test_country_filter_keeps_nulls_only_when_empty(spark, example, built):
    def get_customer_ids(countries):
        filtered_df = reporting.slice_activity(
            spark, example, built.root, selection=Selection(countries=countries)
        )
        return {row.customer_id for row in filtered_df.collect()}

    assert get_customer_ids([]) - get_customer_ids(["UK", "BR"]) == {5, 9}


def test_cohort_retention_counts_only_customers_reaching_each_age_and_ignores_month_filter(
    spark, example, built
):
    only_july = Selection(months=(date(2024, 7, 1), date(2024, 7, 1)))
    retention_df = reporting.cohort_retention(
        spark, example, built.root, selection=only_july
    )
    assert [row[2:4] for row in collect_tuples(retention_df)] == [
        (6, 6),
        (3, 5),
        (4, 4),
        (0, 2),
        (0, 2),
        (0, 2),
        (1, 2),
    ]


@pytest.mark.parametrize(
    ("grain", "legends"),
    [
        ("year", ["2024 (n=6)"]),
        ("quarter", ["2024-Q1 (n=2)", "2024-Q2 (n=3)", "2024-Q3 (n=1)"]),
        ("month", ["2024-01 (n=2)", "2024-05 (n=2)", "2024-06 (n=1)", "2024-07 (n=1)"]),
    ],
)
def test_cohort_legends(spark, example, built, grain, legends):
    assert [
        row.legend
        for row in reporting.cohort_sizes(
            spark, example, built.root, grain=grain
        ).collect()
    ] == legends


def test_empty_labels_select_no_cohorts_and_invalid_grain_raises(spark, example, built):
    assert cohorts.select_cohorts(
        cohorts.cohort_retention(built.read(MONTHLY_FACT)), "year", []
    ).isEmpty()
    with pytest.raises(ValueError, match="grain"):
        reporting.cohort_retention(spark, example, built.root, grain="week")


def test_earlier_as_of_date_drops_later_months_without_truncating_active_days(
    spark, example
):
    monthly_df = building.monthly_activity(spark, example, as_of=date(2024, 3, 1))
    assert format_timelines(monthly_df) == {1: "17A 29 14", 2: "1A 0C 31R"}


@pytest.mark.parametrize("end", [day("2024-06-01"), None])
def test_invalid_first_period_still_counts_as_acquisition(spark, tmp_path, end):
    source = write_source(tmp_path, activity=[(4, 40, day("2024-06-10"), end)])
    assert format_timelines(building.lifecycle_flags(spark, source)) == {4: "0A? 0"}


def test_clean_data_passes_all_checks(spark, example, built):
    results_df = checking.run_checks(spark, example, built.root)
    assert results_df.count() == 11
    assert quality.all_passed(results_df)


def test_duplicate_customer_fails_checks_in_every_layer(spark, tmp_path):
    tables = make_worked_example()
    tables["customers"].append((1, "BR"))
    results_df = checking.run_checks(spark, write_source(tmp_path, **tables))
    failures = {
        row.model: row.failures for row in results_df.where("NOT passed").collect()
    }
    assert failures == {"stg_customers": 1, CUSTOMER_DIMENSION: 1, MONTHLY_FACT: 7}
    assert not quality.all_passed(results_df)


def test_reconciliation_detects_missing_row(spark, example, built, target):
    incomplete_df = built.read(MONTHLY_FACT).where(
        "NOT (customer_id = 1 AND month_start_date = '2024-02-01')"
    )
    Warehouse(spark, target).replace(
        MONTHLY_FACT, incomplete_df, as_of=built.as_of(MONTHLY_FACT)
    )
    discrepancies_df = checking.monthly_reconciliation(spark, example, target).where(
        "unexplained <> 0"
    )
    assert {
        row.month_start_date.month: row.unexplained
        for row in discrepancies_df.collect()
    } == {2: -1, 3: 1}


def test_custom_rule_returns_violating_rows(spark, example):
    one_day_periods_df = checking.check_expression(
        spark, example, rule="to_date > from_date"
    )
    assert {row.customer_id for row in one_day_periods_df.collect()} == {2, 3}


def test_quarantine_accounts_for_every_row_and_is_overwritten_on_rerun(
    spark, example, awkward, target
):
    checking.activity_quarantine(spark, example, target)
    rejected_count = (
        checking.activity_quarantine(spark, awkward, target)
        .groupBy()
        .sum("rejected_copies")
        .first()[0]
    )
    accepted_rows = collect_multiset(
        Warehouse(spark, target).read(checking.ACCEPTED_ACTIVITY)
    )
    assert set(accepted_rows.values()) == {1}
    assert (
        accepted_rows.total() + rejected_count
        == building.stg_activity(spark, awkward).count()
    )
