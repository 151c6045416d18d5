"""Test helpers for writing input tables, comparing results and injecting job failures."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenura.plans.specifications import render_specification
from tenura.sources.files import Location
from tenura.sources.schemas import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path, table_name, rows):
    """Write tuples to a single Parquet file using the input table's schema."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table_name].items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_source(folder, **tables):
    """Write all input tables to a source directory and return its path. Unspecified tables are empty."""
    for table_name in INPUT_TABLES:
        write_table(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def sql(source, query):
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def collect_tuples(result):
    """Collect a Spark DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(result):
    """Collect rows into a Counter for comparisons that ignore order but count duplicates."""
    return Counter(result if isinstance(result, list) else collect_tuples(result))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring order. Doubles are compared within a tolerance."""
    actual_types, expected_types = (
        {field.name: field.type for field in table.schema}
        for table in (actual, expected)
    )
    assert actual_types == expected_types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (actual, expected)
    )
    for field in fields:
        assert actual[field.name].to_pylist() == nearly(
            expected[field.name].to_pylist()
        ), field.name


def nearly(values):
    """Return the values with floats wrapped in pytest.approx to tolerate rounding error."""
    return [
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
        for value in values
    ]


def assert_matches_specification(result_df, job_name, source):
    """Assert that the result matches the job's SQL specification run against the source."""
    assert_same_table(result_df.toArrow(), sql(source, render_specification(job_name)))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping(at_write, committed=False):
    """Inject and expect a failure at the n-th table write, before its commit or, if `committed`, just after."""
    original_publish = Location.publish_text
    write_counter = count(1)

    def publish_with_failure(location, text):
        write_number = next(write_counter)
        if write_number < at_write or (write_number == at_write and committed):
            original_publish(location, text)
        if write_number >= at_write:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(
        Location, "publish_text", publish_with_failure
    ), pytest.raises(Exception, match="for the test"):
        yield


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the shared Spark session's configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
