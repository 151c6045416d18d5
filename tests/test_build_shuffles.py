"""Test that builds minimize shuffles for typical customers and split skewed customers across partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tenura.operators import periods
from tenura.plans import building
from tenura.sources.schemas import MONTHLY_FACT
from tenura.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_specification,
    get_physical_plan,
    session_settings,
    write_source,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def test_customer_periods_share_a_partition_unless_skewed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tenura.functions.rows.COPIES_PER_PIECE", 50)
    rows = [
        (customer_id, subscription_id, MARCH, APRIL)
        for customer_id in range(10)
        for subscription_id in range(8 if customer_id else 100)
    ]
    source = write_source(tmp_path, activity=rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        periods_df = periods.subscription_periods(building.stg_activity(spark, source))
        assert (
            get_physical_plan(periods_df).count("Exchange")
            == get_physical_plan(periods_df).count("Sort [")
            == 1
        )
        customer_partitions = set(
            periods_df.select("customer_id", F.spark_partition_id()).collect()
        )
        assert sorted(customer_id for customer_id, _ in customer_partitions) == [
            0,
            0,
            0,
            *range(10),
        ]
        assert_matches_specification(periods_df, "subscription_periods", source)


@pytest.mark.parametrize("rows_per_task", [1, 20, 10_000])
def test_monthly_fact_reshuffles_only_heavily_duplicated_ids(
    spark, tmp_path, target, monkeypatch, rows_per_task
):
    original_replace, plans = Warehouse.replace, {}

    def capture_plan_and_replace(warehouse, table, rows, *batches, **options):
        plans[table] = get_physical_plan(rows)
        return original_replace(warehouse, table, rows, *batches, **options)

    monkeypatch.setattr(Warehouse, "replace", capture_plan_and_replace)
    monkeypatch.setattr("tenura.functions.rows.COPIES_PER_PIECE", rows_per_task)
    source = write_source(
        tmp_path,
        customers=[
            *[(1, "Brevia")] * 15,
            *[(2, "Brevia")] * 2,
            (2, None),
            (3, "Aldermoor"),
            (None, "Brevia"),
        ],
        acq_orders=[
            (1, "Organic"),
            (1, "Organic"),
            (2, "Organic"),
            (2, "Affiliate"),
            (None, "Organic"),
        ],
        activity=[(customer_id, 7, MARCH, APRIL) for customer_id in (1, 2, 3, 4, None)],
    )
    building.build_warehouse(spark, source, target)
    assert (
        ("piece#" in plans[MONTHLY_FACT])
        == ("partial_count" in plans[MONTHLY_FACT])
        == (rows_per_task < 30)
    )
    assert_matches_specification(
        Warehouse(spark, target).read(MONTHLY_FACT), "monthly_activity", source
    )
