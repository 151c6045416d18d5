"""Test typed CSV parsing, export loading and CSV writing. All lines, including malformed ones, are synthetic."""

import random
from datetime import date
from pathlib import Path

import pytest

from tenura.functions.csv_records import parse_records
from tenura.functions.rows import create_local_df
from tenura.plans import analysis, checking, loading, reporting
from tenura.sources import csv_files
from tenura.sources.schemas import RAW_NAMESPACE, RAW_TABLES
from tenura.sources.warehouse import Warehouse
from tests.samples import format_csv_line, make_worked_example
from tests.support import collect_multiset, session_settings, stopping, collect_tuples


def split_csv_reference(line):
    """Split a CSV line into fields character by character. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1])
                if character == '"'
                else (state, fields[-1] + character)
            )
        elif character == ",":
            state, fields = "start", [*fields, ""]
        elif character == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + character
    return None if state == "quoted" else fields


def parse_typed_lines(spark, lines, columns):
    parsed_df = parse_records(
        create_local_df(spark, [(line,) for line in lines], "line_text string"), columns
    )
    return {
        line: reason or tuple(values)
        for line, *values, reason in collect_tuples(parsed_df)
    }


def test_parser_matches_reference_on_random_lines(spark):
    rng = random.Random(5)
    lines = {
        "".join(rng.choices('""",,a \\\r é', k=rng.randint(1, 9))) for _ in range(6000)
    }
    expected = {}
    for line in lines:
        fields = split_csv_reference(line)
        values = fields and tuple(field or None for field in fields)
        expected[line] = (
            "quoting"
            if fields is None
            else "field_count" if len(fields) != 2 else values
        )
    assert (
        parse_typed_lines(spark, lines, {"left": "string", "right": "string"})
        == expected
    )


def test_parses_ids_and_dates_strictly(spark):
    bad_ids = [
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "0x1",
        "-",
        "١",
        "9223372036854775808",
        "NULL",
        "1\r",
    ]
    bad_dates = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 ",
        "0000-01-01",
        "12024-01-01",
        "2024-13-01",
        "2024-01-05T00",
    ]
    expected = {
        '+007,"-9223372036854775808",0001-01-01,"9999-12-31"': (
            7,
            -(2**63),
            date.min,
            date.max,
        ),
        ',"",1582-10-10,2024-02-29': (
            None,
            None,
            date(1582, 10, 10),
            date(2024, 2, 29),
        ),
        **dict.fromkeys((f"1,{text},no date," for text in bad_ids), "bad_id"),
        **dict.fromkeys((f"1,2,,{text}" for text in bad_dates), "bad_date"),
    }
    assert parse_typed_lines(spark, expected, RAW_TABLES["activity"]) == expected


def test_parses_long_field_without_truncation(spark):
    text = 'a "quoted", part ' * 30_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert parse_typed_lines(spark, [line, line[:-1]], RAW_TABLES["customers"]) == {
        line: (1, text),
        line[:-1]: "quoting",
    }


def test_ingest_quarantines_only_malformed_lines_with_raw_text(spark, awkward, target):
    loading.csv_ingest(spark, awkward, target)
    bad_lines_df = loading.csv_bad_lines(spark, awkward)
    quarantine_df = (
        Warehouse(spark, target)
        .read(loading.EXPORT_RECORDS)
        .where("outcome = 'quarantined'")
    )
    assert collect_multiset(
        quarantine_df.select(*bad_lines_df.columns)
    ) == collect_multiset(bad_lines_df)
    assert list(
        Path(target).glob(
            "*/*/outcome=accepted/table_name=activity/export_date=2024-07-05/*.parquet"
        )
    )


def write_export(export_dir, tables, extra_lines=None):
    rng = random.Random(6)
    export_dir.mkdir(parents=True)
    for table, rows in tables.items():
        lines = [
            "﻿any,header",
            *(format_csv_line(rng, row) for row in rows),
            "",
            *(extra_lines or {}).get(table, []),
        ]
        (export_dir / f"{table}.csv").write_bytes(
            rng.choice(["\n", "\r\n"]).join(lines).encode()
        )


@pytest.fixture
def deliveries(tmp_path):
    """Write four exports: malformed customers, fully valid, malformed activity and missing activity data."""
    tables = make_worked_example()
    replacement_tables = {"customers": [(8, "FR")], "activity": [], "acq_orders": []}
    write_export(
        tmp_path / "in/2024-07-01",
        tables,
        {"customers": ["customer_id,customer_country"]},
    )
    write_export(tmp_path / "in/export_date=2024-07-08", tables)
    write_export(tmp_path / "in/2024-07-15", replacement_tables, {"activity": [" "]})
    write_export(tmp_path / "in/2024-07-22", {"customers": [], "acq_orders": []})
    (tmp_path / "in/2024-07-22/activity.csv").mkdir()
    (tmp_path / "in/2024-07-22/activity.csv/_SUCCESS").touch()
    return str(tmp_path / "in")


def test_failed_file_skips_rest_of_export_and_preserves_existing_tables(
    spark, deliveries, target
):
    report = collect_tuples(loading.load_raw_tables(spark, deliveries, target))
    assert [
        (status, row_count, source_date and source_date.day)
        for _, _, status, row_count, source_date in report
    ] == [
        *[("failed", None, None), ("skipped", None, None), ("skipped", None, None)],
        *[("loaded", 7, 8), ("loaded", 13, 8), ("loaded", 6, 8)],
        *[("loaded", 1, 15), ("failed", 13, 8), ("skipped", 6, 8)],
        *[("loaded", 0, 22), ("failed", 13, 8), ("skipped", 6, 8)],
    ]
    assert collect_multiset(
        Warehouse(spark, target).namespace(RAW_NAMESPACE).read("activity")
    ) == collect_multiset(make_worked_example()["activity"])


@pytest.mark.parametrize("task_bytes", [1000, 1_000_000])
def test_skips_one_header_per_chunk_regardless_of_partition_size(
    spark, tmp_path, task_bytes
):
    (tmp_path / "customers.csv").mkdir()
    for chunk, header in enumerate(["id,country", "", "0,looks like a record"]):
        lines = [
            header,
            *(f"{customer_id},chunk {chunk}" for customer_id in range(400)),
        ]
        (tmp_path / f"customers.csv/{chunk}.csv").write_text("\n".join(lines) + "\n")
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, spark_conf):
        records_df = csv_files.read_records(
            spark, csv_files.Export(date.min, str(tmp_path)), "customers"
        )
        actual = collect_multiset(records_df.select(*RAW_TABLES["customers"]))
    assert actual == collect_multiset(
        [
            (customer_id, f"chunk {chunk}")
            for chunk in range(3)
            for customer_id in range(400)
        ]
    )


def test_report_uses_latest_valid_export_after_failed_run(
    spark, deliveries, example, target
):
    with stopping(at_write=6):
        loading.csv_to_monthly_rates(spark, deliveries, target)
    report_df = loading.csv_to_monthly_rates(spark, deliveries, target)
    assert collect_tuples(report_df) == collect_tuples(
        reporting.monthly_rates(spark, example)
    )
    assert Warehouse(spark, target).read(checking.CHECK_RESULTS).count() == 11


def test_leaves_no_output_files_without_valid_export(spark, tmp_path, target):
    write_export(
        tmp_path / "in/2024-07-01",
        make_worked_example(),
        {"acq_orders": ['1,"unclosed']},
    )
    assert loading.csv_to_monthly_rates(spark, str(tmp_path / "in"), target).isEmpty()
    assert not [path for path in Path(target).rglob("*") if path.is_file()]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", " padded ", '"', '""', 'a "b", c', "back\\slash\\", '\\"']
    texts += ["two\nlines", "a\r\nb", "a\rb", "a\r"]
    texts += [
        "NULL",
        "#comment",
        "\ttab",
        "﻿mark",
        "nul\0",
        "霧 \U0001f3dd",
        "long " * 5000,
    ]
    df = create_local_df(spark, list(enumerate(texts)), "id bigint, text string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert collect_multiset(
        csv_files.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_multiset(df)


def test_each_audience_export_writes_to_new_directory(spark, example, target):
    for _ in range(2):
        audience_df = analysis.winback_audience_export(spark, example, target)
    assert collect_tuples(audience_df) == [(1, "UK", 1, 60, date(2024, 3, 14))]
    files = sorted(Path(target).glob("winback_audience/*/*.csv"))
    assert sorted({file.parent.name for file in files}) == ["000001", "000002"]
    assert all(
        file.read_text().startswith("customer_id,customer_country,") for file in files
    )
