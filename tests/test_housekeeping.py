"""Test catalog registration, the data dictionary, storage reclamation, master data and monthly close outputs."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest

from tenura.plans import building, finance, housekeeping
from tenura.plans.specifications import render_specification
from tenura.sources.schemas import MONTHLY_FACT, RAW_TABLES
from tenura.sources.warehouse import Warehouse
from tests.samples import day
from tests.support import (
    assert_matches_specification,
    collect_multiset,
    sql,
    stopping,
    collect_tuples,
    write_source,
)

SPECIFICATION_BY_TABLE = dict(
    zip(
        building.BUILT_TABLES,
        ("subscription_periods", "dim_customer", None, "monthly_activity"),
    )
)


def test_sql_names_resolve_to_latest_successful_build(spark, example, awkward, target):
    building.build_warehouse(spark, example, target, as_of=date(2024, 3, 1))
    assert spark.sql(f"SELECT max(month_start_date) FROM {MONTHLY_FACT}").first()[
        0
    ] == date(2024, 3, 1)
    building.build_warehouse(spark, awkward, target)
    with stopping(at_write=5):
        building.build_warehouse(spark, example, target)
    assert spark.sql("SELECT count(*) FROM dim_date").first()[0] == 5479
    for name, spec_name in (
        SPECIFICATION_BY_TABLE | {view: view for view in building.STAGING_VIEWS}
    ).items():
        if spec_name:
            assert_matches_specification(
                spark.sql(f"SELECT * FROM {name}"), spec_name, awkward
            )


def test_data_dictionary_describes_every_column_of_latest_build(spark, awkward):
    entries = sorted(
        housekeeping.warehouse_catalog(spark, awkward).collect(),
        key=lambda entry: entry.position,
    )
    assert len(entries) == 41 and all(entry.description for entry in entries)
    assert {entry.data_type for entry in entries} == {
        "bigint",
        "string",
        "date",
        "boolean",
    }
    for name in {entry.relation_name for entry in entries} - {"dim_date"}:
        table = sql(
            awkward, render_specification(SPECIFICATION_BY_TABLE.get(name, name))
        )
        expected_stats = [
            (column, len(table), table[column].null_count)
            for column in table.schema.names
        ]
        actual_stats = {
            row.position: (row.column_name, *row[4:6])
            for row in entries
            if row.relation_name == name
        }
        assert actual_stats == dict(enumerate(expected_stats, 1))


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_reclaim_retains_only_current_rows(spark, request, tables, target):
    source = request.getfixturevalue(tables)
    report = {
        row.relation_name: row
        for row in housekeeping.warehouse_reclaim(spark, source, target).collect()
    }
    expected_counts = {
        row[0]: row[2]
        for row in collect_tuples(sql(source, render_specification("build_warehouse")))
        if row[1] == "table"
    }
    assert {name: row.current_rows for name, row in report.items()} == expected_counts
    assert {name: row.stored_rows for name, row in report.items()} == expected_counts
    assert all(row.freed_bytes > 0 for row in report.values())
    rows_through_june = sql(
        source,
        f"FROM ({render_specification('monthly_activity')}) WHERE month_start_date < '2024-07-01'",
    )
    assert report[MONTHLY_FACT].replaced_rows == len(rows_through_june)
    assert housekeeping.superseded_folders(spark, target).isEmpty()


def test_dry_run_and_later_run_list_superseded_folders_without_deleting(
    spark, example, target
):
    housekeeping.warehouse_reclaim(spark, example, target, dry_run=True)
    Path(target, MONTHLY_FACT, "notes.txt").write_text("unrelated")
    files_before = set(Path(target).rglob("*"))
    report = housekeeping.warehouse_reclaim(spark, example, target, builds=()).collect()
    assert all(
        row.stored_rows > row.current_rows and not row.freed_bytes for row in report
    )
    assert set(Path(target).rglob("*")) == files_before
    superseded = collect_tuples(
        housekeeping.superseded_folders(spark, target).select("folder")
    )
    assert superseded == [
        (f"{target}/{table}/000001",) for table in building.BUILT_TABLES
    ]


def compute_expected_master_records(source):
    def get_most_frequent(counts):
        return min(counts, key=lambda text: (-counts[text], text), default=None)

    tables = {
        table: collect_tuples(sql(source, f"FROM {table}")) for table in RAW_TABLES
    }
    attribute_counts = []
    for rows in (tables["customers"], tables["acq_orders"]):
        normalized_rows = [
            (key, unicodedata.normalize("NFC", (text or "").strip(" ")))
            for key, text in rows
        ]
        spelling_counts = defaultdict(Counter)
        counts_by_id = defaultdict(Counter)
        for _, text in normalized_rows:
            spelling_counts[text.casefold()][text] += 1
        for key, text in normalized_rows:
            if text.casefold() not in ("", "unknown", "null"):
                counts_by_id[key][
                    get_most_frequent(spelling_counts[text.casefold()])
                ] += 1
        attribute_counts.append(counts_by_id)
    customer_ids = {row[0] for rows in tables.values() for row in rows} - {None}
    return [
        (
            key,
            *(get_most_frequent(counts[key]) for counts in attribute_counts),
            *(len(counts[key]) > 1 for counts in attribute_counts),
        )
        for key in customer_ids
    ]


@pytest.mark.parametrize("tables", ["odd", "awkward", "empty"])
def test_customer_master_matches_python_reference(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert collect_multiset(
        building.customer_master(spark, source)
    ) == collect_multiset(compute_expected_master_records(source))


def test_spelling_mapping_uses_full_case_folding_and_is_persisted(
    spark, tmp_path, target
):
    countries = [
        (1, " Straße "),
        (2, "STRASSE"),
        (None, "Straße"),
        (3, "São"),
        (3, "Unknown"),
        (4, "\tSão"),
    ]
    master_df = building.customer_master(
        spark, write_source(tmp_path, customers=countries), target
    )
    assert sorted(row[:2] for row in collect_tuples(master_df)) == [
        (1, "Straße"),
        (2, "Straße"),
        (3, "São"),
        (4, "\tSão"),
    ]
    warehouse = Warehouse(spark, target)
    mapping = dict(
        collect_tuples(
            warehouse.read(building.SPELLINGS).select("raw_text", "standard")
        )
    )
    assert (len(mapping), mapping["STRASSE"], mapping["Unknown"]) == (6, "Straße", None)
    assert warehouse.read(building.ROWS_WITHOUT_ID).count() == 1


def test_revenue_close_persists_ledger_and_rejected_rows(spark, tmp_path, target):
    start, end = day("2024-01-30"), day("2024-02-01")
    activity = [
        (1, 1, start, end),
        (2, 1, start, end),
        (3, 1, start, None),
        (4, 1, start, day("2099-12-31")),
    ]
    prices = [(1, 1, start, 1, 1, 5), (1, 1, start, 2, 1, 100)]
    prices += [(customer_id, 1, start, 1, 1, 7) for customer_id in (9, 9, None)]
    source = write_source(tmp_path, activity=activity, period_prices=prices)
    close_df = finance.revenue_close(
        spark, source, target, closing=day("2024-03-05")
    ).orderBy("month_start_date")
    assert [row[2:] for row in collect_tuples(close_df)] == [
        (100, 66, 34),
        (0, 34, 0),
        (0, 0, 0),
    ]
    warehouse = Warehouse(spark, target)
    assert collect_multiset(
        warehouse.read(finance.LEDGER).select("customer_id", "earned_cents")
    ) == collect_multiset([(1, 66), (1, 34)])
    reasons = dict(
        collect_tuples(
            warehouse.read(finance.UNBOOKED_PERIODS).select("customer_id", "reason")
        )
    )
    assert reasons == {2: "no_price", 3: "null_date", 4: "outside_calendar"}
    unmatched_df = warehouse.read(finance.UNMATCHED_PRICES).select("reason", "copies")
    assert collect_multiset(unmatched_df) == collect_multiset(
        [("no_period", 2), ("null_key", 1)]
    )
