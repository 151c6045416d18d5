"""CSV I/O: load delivered exports into the raw tables and write results for downstream tools.

An export is a folder named by date that contains ``customers.csv``, ``activity.csv`` and ``acq_orders.csv``. Each is
either a single file or a folder of chunks with their own headers. Hive-style partition paths are also supported::

    deliveries/2024-08-09/activity.csv
    deliveries/export_date=2024-08-16/file_name=activity.csv/chunk-0001.csv
"""

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenura.functions.csv_records import parse_records
from tenura.sources.files import Location
from tenura.sources.schemas import RAW_TABLES
from tenura.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXPORT_FOLDER_GLOB = "{,export_date=}[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


class BadFileError(ValueError):
    """Raised when an export file is missing or contains an invalid line."""


class Export(NamedTuple):
    """A full export of the three source files."""

    export_date: date
    folder: str


class FileLoadResult(NamedTuple):
    """The load status of an export file ('loaded', 'failed' or 'skipped') and the resulting state of its table."""

    export_date: date
    table_name: str
    status: str
    table_rows: int | None
    loaded_from: date | None


def find_exports(spark: SparkSession, exports_path: str) -> list[Export]:
    """List the exports in a folder, oldest first."""
    location = Location(spark, exports_path)
    if not location.exists():
        raise FileNotFoundError(f"no folder {exports_path}")
    folders = location.find(_EXPORT_FOLDER_GLOB)
    return sorted(
        Export(date.fromisoformat(folder[-len("yyyy-MM-dd") :]), folder)
        for folder in folders
    )


def read_records(spark: SparkSession, export: Export, table: str) -> DataFrame:
    """Read an export file using its table's declared schema, mapping fields by position.

    Large files are split across tasks. The result has the typed columns, ``line_text`` and a ``reason`` for each
    invalid line. Each file's first line is always treated as its header, so a header in mid-file is an invalid line.
    """
    for path in (
        f"{export.folder}/{table}.csv",
        f"{export.folder}/file_name={table}.csv",
    ):
        if Location(spark, path).has_files():
            raw_lines = _drop_headers(
                spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            )
            lines = raw_lines.select(
                F.regexp_replace("value", r"\r\z", "").alias("line_text")
            )
            return parse_records(lines.where("line_text <> ''"), RAW_TABLES[table])
    raise BadFileError(f"{table}.csv of {export.export_date} is missing")


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line during the scan. Text sources have no line numbers, but each task reads in order."""

    def drop_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = 0
        for batch in batches:
            markers = np.concatenate(
                [[previous_marker], batch["file_start"].to_numpy()]
            )
            previous_marker = markers[-1]
            yield batch.select(["value"]).filter(
                (markers[1:] == 0) | (markers[1:] == markers[:-1])
            )

    # Mark each file's first split with a non-zero hash of its path, and all other splits with 0.
    file_start_expr = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS file_start"
    return lines.selectExpr("value", file_start_expr).mapInArrow(
        drop_first_lines, "value string"
    )


def load_file(export: Export, table: str, warehouse: Warehouse) -> None:
    """Overwrite a raw table from its export file in one pass, or raise ``BadFileError`` and leave it unchanged."""
    observation = Observation()
    records = read_records(warehouse.spark, export, table).observe(
        observation, F.count("reason").alias("bad_lines")
    )

    def validate_lines() -> None:
        if invalid_count := observation.get["bad_lines"]:
            raise BadFileError(
                f"{table}.csv of {export.export_date} has {invalid_count} bad lines"
            )

    warehouse.replace(
        table,
        records.select(*RAW_TABLES[table]),
        as_of=export.export_date,
        verify=validate_lines,
    )


def load_export(export: Export, warehouse: Warehouse) -> list[FileLoadResult]:
    """Load an export's three files in order, stopping at the first failure and skipping the rest."""
    statuses = dict.fromkeys(RAW_TABLES, "skipped")
    for table in RAW_TABLES:
        try:
            load_file(export, table, warehouse)
        except BadFileError as error:
            log.warning("%s is unchanged: %s", table, error)
            statuses[table] = "failed"
            break
        statuses[table] = "loaded"
    row_counts = {
        table: warehouse.read(table).count()
        for table in RAW_TABLES
        if warehouse.has(table)
    }
    return [
        FileLoadResult(
            export.export_date,
            table,
            status,
            row_counts.get(table),
            warehouse.as_of(table),
        )
        for table, status in statuses.items()
    ]


def load_export_all_or_nothing(export: Export, warehouse: Warehouse) -> bool:
    """Overwrite all three raw tables in one pass, or none if a file is missing or invalid. Return True on success."""
    try:
        with warehouse.together():
            for table in RAW_TABLES:
                load_file(export, table, warehouse)
    except BadFileError as error:
        log.warning("an export is passed over: %s", error)
        for table in RAW_TABLES:
            warehouse.reclaim(table)
        return False
    return True


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder, preserving string values exactly."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Unquoted empty fields become null, and quoted ones become empty strings."""
    # Spark reads strings equal to nullValue as null. It defaults to the empty string, so use the noncharacter U+FFFF.
    return spark.read.csv(
        folder,
        schema,
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        nullValue="￿",
        mode="FAILFAST",
    )
