"""Test that new months are built incrementally from only each customer's recent active days."""

from datetime import date

import pytest

from tenura.functions import day_sets
from tenura.functions.dates import date_to_month_index
from tenura.functions.rows import COPIES_PER_PIECE, create_local_df
from tenura.operators import monthly
from tenura.sources.schemas import CATEGORY, COUNTRY, get_schema_ddl
from tests.support import collect_multiset, get_physical_plan

PROFILE_SCHEMA = (
    f"customer_id bigint, {COUNTRY} string, {CATEGORY} string, copies bigint"
)


@pytest.fixture
def coverage(spark):
    end_dates = [
        date(2020, 3, 1),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 12, 31),
        date(2025, 2, 3),
        None,
    ]
    activity = [
        (customer_id, 1, date(2019, 5, 5), end_date)
        for customer_id, end_date in enumerate(end_dates)
    ]
    return monthly.compute_customer_coverage(
        create_local_df(spark, activity, get_schema_ddl("activity"))
    )


def test_prune_before_month_drops_earlier_days(coverage):
    since_july = day_sets.prune_before_month(
        "days", date_to_month_index(date(2024, 7, 1))
    )
    recent_days = dict(coverage.select("customer_id", since_july).collect())
    assert [recent_days[customer_id] for customer_id in (0, 1, 2, 5)] == [
        {},
        {},
        {9: [0, 0, 0, 1, 0, 0]},
        {},
    ]


@pytest.mark.parametrize("month", [1, 6, 7, 12])
def test_incremental_build_matches_full_build(spark, coverage, month):
    profiles_df = create_local_df(
        spark,
        [(0, "UK", None, 1), (3, "UK", "Hair", 2), (3, "Ireland", "Hair", 3)],
        PROFILE_SCHEMA,
    )
    published_date = date(2024, month, 24)
    as_of = date(2025, 4, 1)
    full_df = monthly.build_monthly_rows(coverage, profiles_df, as_of)
    expected_df = full_df.where(full_df.month_start_date > published_date)
    assert collect_multiset(
        monthly.build_new_months(coverage, profiles_df, published_date, as_of)
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(
    ("copies", "is_spread"), [(2, False), (COPIES_PER_PIECE + 1, True)]
)
def test_repartitions_only_when_duplicate_count_exceeds_threshold(
    spark, coverage, copies, is_spread
):
    profiles_df = create_local_df(spark, [(3, "UK", "Hair", copies)], PROFILE_SCHEMA)
    august_df = monthly.build_new_months(
        coverage, profiles_df, date(2024, 7, 24), date(2024, 8, 31)
    )
    assert ("REPARTITION_BY_COL" in get_physical_plan(august_df)) == is_spread
    assert august_df.count() == 5 + copies
