"""Test building the subscription period fact table and upserting deliveries into it."""

from datetime import date
from itertools import product

import pytest

from tenura.functions.rows import create_local_df
from tenura.operators import periods
from tenura.sources.schemas import get_schema_ddl
from tenura.sources.scratch import materialize
from tenura.sources.tables import read_table
from tests.support import (
    assert_matches_specification,
    collect_multiset,
    get_physical_plan,
    write_source,
)


def test_unskewed_build_uses_one_shuffle_one_sort_and_no_hash_aggregate(spark, example):
    plan = get_physical_plan(
        periods.subscription_periods(read_table(spark, example, "activity"))
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "HashAggregate" not in plan


@pytest.mark.parametrize("rows_per_task", [0, 20, 10_000])
def test_duplicates_and_nulls_are_handled_identically_for_hot_and_regular_keys(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr("tenura.functions.rows.COPIES_PER_PIECE", rows_per_task)
    days = [date(2024, 3, 1), None, date(2024, 4, 1)]
    rows = [
        *product([1, None], [7, None], days, days),
        *[(1, None, None, days[0])] * 30,
        *[(2, 2, None, None)] * 2,
    ]
    source = write_source(tmp_path, activity=rows)
    periods_df = periods.subscription_periods(read_table(spark, source, "activity"))
    assert ("partial_max" in get_physical_plan(periods_df)) == (rows_per_task < 30)
    assert_matches_specification(periods_df, "subscription_periods", source)


def test_merge_upserts_without_hash_aggregating_existing_periods(spark):
    march, april, may, june = (date(2024, month, 1) for month in range(3, 7))
    existing_rows = [
        (1, 1, april, may),
        (1, 1, may, june),
        (None, None, None, None),
        (2, 2, None, may),
        (2, 2, april, may),
    ]
    incoming_rows = [
        (1, 1, march, april),
        (1, 1, may, may),
        *[(None, None, None, june)] * 2,
        (2, 2, None, None),
    ]
    activity_df, deliveries_df = (
        create_local_df(spark, rows, get_schema_ddl("activity"))
        for rows in (existing_rows, incoming_rows)
    )
    changes_df = periods.merge_deliveries(
        materialize(periods.subscription_periods(activity_df)), deliveries_df
    )
    assert not [
        node
        for node in get_physical_plan(changes_df).splitlines()
        if "HashAggregate" in node and "max(old_" in node
    ]
    assert collect_multiset(changes_df) == collect_multiset(
        [
            (1, 1, march, april, march, 1, "inserted"),
            (1, 1, april, may, march, 2, "updated"),
            (1, 1, may, june, march, 3, "updated"),
            (None, None, None, june, None, 1, "updated"),
        ]
    )
