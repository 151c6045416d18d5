"""Jobs that ingest CSV exports from folders of files or from the archive table of raw lines."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.rows import create_local_df
from tenura.operators import exports, trends
from tenura.plans.building import build_tables
from tenura.plans.checking import run_checks
from tenura.plans.defaults import AS_OF
from tenura.plans.registry import job
from tenura.plans.reporting import monthly_rates
from tenura.sources import csv_files
from tenura.sources.schemas import ACTIVITY_COLUMNS, RAW_NAMESPACE
from tenura.sources.scratch import materialize
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_RECORDS = "export_records"

_LOAD_REPORT_SCHEMA = "export_date date, table_name string, status string, table_rows bigint, loaded_from date"


@job
def load_raw_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each export in the folder ``source`` into the raw tables under ``target``, oldest first.

    Each file overwrites its table. A missing file or malformed line leaves the table unchanged and aborts the rest of
    that export. Returns the load status and resulting table state for each export and table.
    """
    raw_store = Warehouse(spark, target).namespace(RAW_NAMESPACE)
    results = [
        result
        for export in csv_files.find_exports(spark, source)
        for result in csv_files.load_export(export, raw_store)
    ]
    return create_local_df(spark, results, _LOAD_REPORT_SCHEMA)


def is_up_to_date(report: DataFrame) -> bool:
    """Return whether the latest export in a ``load_raw_tables`` report was fully loaded."""
    export_statuses = report.groupBy("export_date").agg(
        F.expr("bool_and(status = 'loaded') AS whole")
    )
    return bool(export_statuses.select(F.max_by("whole", "export_date")).first()[0])


@job
def csv_to_monthly_rates(
    spark: SparkSession, source: str, target: str | None = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Load an export from the folder ``source``, build and check the warehouse, and return the monthly report.

    Uses the latest complete export with no malformed lines. If there is none, the warehouse is unchanged and the
    result is empty. Failed checks are stored and logged but don't stop the run.
    """
    store = Warehouse(spark, target)
    raw_store = store.namespace(RAW_NAMESPACE)
    if not any(
        csv_files.load_export_all_or_nothing(export, raw_store)
        for export in reversed(csv_files.find_exports(spark, source))
    ):
        log.warning("no export in %s can be loaded", source)
        return create_local_df(spark, [], trends.REPORT_SCHEMA)
    build_tables(raw_store.root, store, as_of)
    run_checks(spark, raw_store.root, store.root)
    return monthly_rates(spark, raw_store.root, store.root)


@job
def csv_bad_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the archived lines that would fail a load, each with its reason: quoting, field count, ID or date."""
    return exports.get_invalid_lines(
        exports.parse_lines(read_table(spark, source, "export_lines"))
    )


@job
def csv_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store all archived exports as typed records, partitioned by table and export date, and return the valid ones.

    Malformed lines keep their raw text and go to the ``outcome=quarantined`` partition of the same table, so each line
    is parsed once and accepted and quarantined records are updated atomically.
    """
    parsed = exports.parse_lines(read_table(spark, source, "export_lines")).withColumns(
        {
            "outcome": F.expr("if(reason IS NULL, 'accepted', 'quarantined')"),
            "line_text": F.expr("if(reason IS NULL, NULL, line_text)"),
        }
    )
    store = Warehouse(spark, target)
    stored_df = store.replace(
        EXPORT_RECORDS, parsed, partition_by=["outcome", "table_name", "export_date"]
    )
    return exports.get_valid_records(stored_df.where("outcome = 'accepted'"))


@job
def export_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the subscription periods added, removed or restated between consecutive archived exports."""
    parsed = exports.parse_lines(
        read_table(spark, source, "export_lines"), ["activity"]
    )
    return exports.diff_exports(
        materialize(
            parsed.where("reason IS NULL").select("export_date", *ACTIVITY_COLUMNS)
        )
    )
