"""Test that builds and merges converge to the same tables after interruptions, reruns and new feed records."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenura.operators import customer_changes, periods
from tenura.plans import building, checking, maintenance, privacy
from tenura.plans.defaults import AS_OF, FEED_AS_OF
from tenura.plans.specifications import render_specification
from tenura.sources.schemas import (
    CUSTOMER_DIMENSION,
    MONTHLY_FACT,
    PERIOD_FACT,
    RAW_TABLES,
)
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse
from tests.samples import make_edge_case_tables, day
from tests.support import (
    assert_matches_specification,
    collect_multiset,
    sql,
    stopping,
    collect_tuples,
    write_source,
)


def folders(target):
    return sorted(path for path in Path(target).rglob("*") if path.is_dir())


def write_source_as_of(folder, cutoff):
    """Write the edge-case tables, keeping only feed records delivered before the cutoff."""
    tables = make_edge_case_tables(seed=1)
    for feed in ("activity_feed", "customer_feed"):
        tables[feed] = [row for row in tables[feed] if row[1] < cutoff]
    return write_source(folder, **tables)


def test_rebuild_after_interruption_replaces_all_previous_data(
    spark, example, awkward, target
):
    building.build_warehouse(spark, example, target)
    with stopping(at_write=4):
        building.build_warehouse(spark, awkward, target)
    assert_matches_specification(
        Warehouse(spark, target).read(MONTHLY_FACT), "monthly_activity", example
    )
    assert_matches_specification(
        building.build_warehouse(spark, awkward, target), "build_warehouse", awkward
    )
    assert_matches_specification(
        Warehouse(spark, target).read(MONTHLY_FACT), "monthly_activity", awkward
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.periods_merge,
        maintenance.customers_upsert,
        maintenance.monthly_activity_refresh,
    ],
)
def test_incremental_merge_recovers_from_interruptions(
    spark, awkward, tmp_path, target, job
):
    job(spark, write_source_as_of(tmp_path / "early", datetime(2024, 9, 12)), target)
    with stopping(at_write=1):
        job(spark, awkward, target)
    with stopping(at_write=1, committed=True):
        job(spark, awkward, target)
    assert_matches_specification(job(spark, awkward, target), job.__name__, awkward)
    folders_before = folders(target)
    job(spark, awkward, target)
    assert folders(target) == folders_before


def test_interrupted_refresh_leaves_consistent_earlier_snapshot(
    spark, awkward, tmp_path, target
):
    building.build_warehouse(spark, awkward, target)
    with stopping(at_write=9):
        maintenance.monthly_activity_refresh(spark, awkward, target)
    warehouse = Warehouse(spark, target)
    assert warehouse.as_of(MONTHLY_FACT) == date(2024, 8, 31)
    tables = make_edge_case_tables(seed=1)
    tables["activity"] += [
        row[3:] for row in tables["activity_feed"] if row[1] < datetime(2024, 9, 1)
    ]
    expected_df = building.monthly_activity(
        spark, write_source(tmp_path / "august", **tables), as_of=date(2024, 8, 31)
    )
    assert collect_multiset(warehouse.read(MONTHLY_FACT)) == collect_multiset(
        expected_df
    )


def test_refresh_preserves_corrections_when_interrupted_batch_grows(
    spark, awkward, tmp_path, target
):
    early_source = write_source_as_of(tmp_path / "early", datetime(2024, 9, 25))
    with stopping(at_write=8, committed=True):
        maintenance.monthly_activity_refresh(spark, early_source, target)
    assert (
        Warehouse(spark, target).superseded(maintenance.COVERAGE)[-1].endswith("000003")
    )
    refreshed_df = maintenance.monthly_activity_refresh(spark, awkward, target)
    assert_matches_specification(refreshed_df, "monthly_activity_refresh", awkward)


def test_refresh_without_deliveries_writes_only_new_months(spark, example, target):
    initial_files = set(building.monthly_activity(spark, example, target).inputFiles())
    new_files = (
        set(maintenance.monthly_activity_refresh(spark, example, target).inputFiles())
        - initial_files
    )
    warehouse = Warehouse(spark, target)
    months_df = spark.read.parquet(*new_files).selectExpr("month(month_start_date)")
    assert collect_multiset(months_df) == {(month,): 7 for month in range(8, 12)}
    assert warehouse.as_of(MONTHLY_FACT) == FEED_AS_OF
    with pytest.raises(ValueError, match="already past"):
        maintenance.monthly_activity_refresh(spark, example, target, as_of=AS_OF)


def test_feed_merges_are_idempotent(spark, awkward):
    feed_df, changes_df = (
        read_table(spark, awkward, table)
        for table in ("activity_feed", "customer_feed")
    )
    merged_df = periods.subscription_periods(
        maintenance.delivered_activity(spark, awkward)
    )
    assert periods.merge_deliveries(merged_df, feed_df).isEmpty()
    initial_df = customer_changes.build_initial_states(
        building.stg_customers(spark, awkward)
    )
    states_df = customer_changes.merge_changes(initial_df, changes_df)
    assert collect_multiset(
        customer_changes.merge_changes(states_df, changes_df)
    ) == collect_multiset(states_df)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.periods_merge,
        maintenance.customers_upsert,
        maintenance.monthly_activity_refresh,
    ],
)
def test_merges_replacement_feed_with_same_row_count(spark, tmp_path, target, job):
    ts = datetime(2024, 9, 1)
    deliveries = [
        (1, ts, ts, 1, 1, day(start), day(start))
        for start in ("2024-03-01", "2024-06-01")
    ]
    changes = [
        (1, ts, ts, "insert", 5, "UK"),
        (1, ts, datetime(2024, 9, 2), "delete", 5, None),
    ]
    for i in range(2):
        feeds = {"activity_feed": [deliveries[i]], "customer_feed": [changes[i]]}
        result_df = job(spark, write_source(tmp_path / str(i), **feeds), target)
    combined_source = write_source(
        tmp_path / "both", activity_feed=deliveries, customer_feed=changes
    )
    assert_matches_specification(result_df, job.__name__, combined_source)


@pytest.mark.parametrize("order", [1, -1])
def test_merge_and_refresh_share_a_target_in_either_order(
    spark, awkward, target, order
):
    building.build_warehouse(spark, awkward, target)
    for job in [maintenance.periods_merge, maintenance.monthly_activity_refresh][
        ::order
    ]:
        assert_matches_specification(job(spark, awkward, target), job.__name__, awkward)
    assert_matches_specification(
        spark.table(MONTHLY_FACT), "monthly_activity_refresh", awkward
    )


def test_incremental_catch_up_is_atomic_and_matches_full_rebuild(
    spark, awkward, erased, tmp_path, target
):
    warehouse = Warehouse(spark, target)
    early_as_of = date(2024, 9, 25)
    early_source = write_source_as_of(tmp_path / "early", datetime(2024, 9, 25))
    maintenance.warehouse_catch_up(spark, early_source, target, as_of=early_as_of)
    superseded_erasure_ids = {
        row.erased_id for row in warehouse.read(maintenance.ERASURES).collect()
    } - erased
    assert superseded_erasure_ids
    tables_before = [
        collect_multiset(warehouse.read(table)) for table in building.BUILT_TABLES
    ]
    with stopping(at_write=12):
        maintenance.warehouse_catch_up(spark, awkward, target)
    assert [
        collect_multiset(warehouse.read(table)) for table in building.BUILT_TABLES
    ] == tables_before
    assert_matches_specification(
        maintenance.warehouse_catch_up(spark, awkward, target),
        "warehouse_catch_up",
        awkward,
    )
    tables = make_edge_case_tables(seed=1)
    delivered_rows = collect_tuples(
        sql(awkward, render_specification("delivered_activity"))
    )
    tables["activity"] = [row for row in delivered_rows if row[0] not in erased]
    tables["customers"] = [
        row[:2]
        for row in collect_tuples(
            sql(awkward, render_specification("customers_upsert"))
        )
    ]
    final_source = write_source(tmp_path / "final", **tables)
    rebuilt_warehouse = Warehouse(spark)
    building.build_tables(final_source, rebuilt_warehouse, FEED_AS_OF)
    assert all(
        collect_multiset(warehouse.read(table))
        == collect_multiset(rebuilt_warehouse.read(table))
        for table in building.BUILT_TABLES
    )
    assert collect_multiset(warehouse.read(checking.CHECK_RESULTS)) == collect_multiset(
        checking.run_checks(spark, final_source, rebuilt_warehouse.root)
    )


def test_each_invalid_change_is_quarantined_once(spark, awkward, tmp_path, target):
    maintenance.customers_upsert(
        spark, write_source_as_of(tmp_path / "early", datetime(2024, 9, 12)), target
    )
    maintenance.customers_upsert(spark, awkward, target)
    invalid_changes = sql(
        awkward, f"FROM customer_feed EXCEPT ({render_specification('valid_changes')})"
    )
    assert collect_multiset(
        Warehouse(spark, target).read(maintenance.INVALID_CHANGES).drop("reason")
    ) == collect_multiset(invalid_changes)


@pytest.fixture(scope="module")
def erased(awkward):
    deleted = sql(
        awkward,
        f"FROM ({render_specification('winning_changes')}) WHERE change_type = 'delete'",
    )
    assert deleted.num_rows
    return set(deleted["customer_id"].to_pylist())


def find_partitions_with_customers(target, customer_ids):
    files = (
        file
        for file in Path(target).rglob("*.parquet")
        if "customer_id" in pq.read_schema(file).names
    )
    return {
        file.parent
        for file in files
        if customer_ids & set(pq.read_table(file)["customer_id"].to_pylist())
    }


def test_erasure_purges_customers_from_target_and_matches_full_rebuild(
    spark, awkward, erased, tmp_path, target
):
    source_contents = {file: file.read_bytes() for file in Path(awkward).iterdir()}
    privacy.customer_erasure(spark, awkward, target)
    assert not find_partitions_with_customers(target, erased)
    assert source_contents == {
        file: file.read_bytes() for file in Path(awkward).iterdir()
    }
    tables = make_edge_case_tables(seed=1)
    filtered_tables = {
        table: [row for row in tables[table] if row[0] not in erased]
        for table in RAW_TABLES
    }
    filtered_source = write_source(tmp_path / "reduced", **filtered_tables)
    warehouse = Warehouse(spark, target)
    assert_matches_specification(
        warehouse.read(PERIOD_FACT), "subscription_periods", filtered_source
    )
    assert_matches_specification(
        warehouse.read(CUSTOMER_DIMENSION), "dim_customer", filtered_source
    )
    assert_matches_specification(
        warehouse.read(MONTHLY_FACT), "monthly_activity", filtered_source
    )
    assert warehouse.as_of(MONTHLY_FACT) == AS_OF


def test_restarted_erasure_completes_and_reports_same_counts(
    spark, awkward, erased, target
):
    with stopping(at_write=5):
        privacy.customer_erasure(spark, awkward, target)
    assert_matches_specification(
        privacy.customer_erasure(spark, awkward, target), "customer_erasure", awkward
    )
    assert Warehouse(spark, target).has(MONTHLY_FACT)
    assert not find_partitions_with_customers(target, erased)


def test_erasure_fails_on_residual_files_and_is_not_undone_by_merges(
    spark, awkward, erased, tmp_path, target
):
    building.build_warehouse(spark, awkward, target)
    maintenance.periods_merge(
        spark, write_source_as_of(tmp_path / "early", datetime(2024, 9, 12)), target
    )
    applied_batches = Warehouse(spark, target).batches(PERIOD_FACT)
    with pytest.raises(privacy.UnfinishedErasure) as exc_info:
        privacy.customer_erasure(spark, awkward, target)
    for folder in exc_info.value.folders:
        assert Path(folder).is_relative_to(tmp_path)
        shutil.rmtree(folder)
    assert (
        not privacy.customer_erasure(spark, awkward, target)
        .where("customers_removed > 0")
        .isEmpty()
    )
    assert Warehouse(spark, target).batches(PERIOD_FACT) == applied_batches
    maintenance.periods_merge(spark, awkward, target)
    maintenance.monthly_activity_refresh(spark, awkward, target)
    assert not find_partitions_with_customers(target, erased)
