"""Parse, validate and diff exports from the archive, which stores one row per raw CSV line."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.csv_records import parse_mixed_records
from tenura.sources.schemas import (
    CATEGORY,
    COUNTRY,
    INPUT_TABLES,
    RAW_TABLES,
    SUBSCRIPTION_KEY,
)

RECORD_COLUMNS = (
    "line_id",
    "export_date",
    "table_name",
    "customer_id",
    COUNTRY,
    "subscription_id",
    "from_date",
    "to_date",
    CATEGORY,
)


def parse_lines(lines: DataFrame, tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Parse the given tables' non-empty, non-header CSV lines into typed fields, with a ``reason`` for invalid lines.

    The archive is scanned once. Columns missing from a file are null, and other files are ignored.
    """
    schemas = {f"{table}.csv": RAW_TABLES[table] for table in tables}
    records = lines.where(
        F.col("file_name").isin(*schemas) & F.expr("line_no <> 1 AND line_text <> ''")
    )
    parsed = parse_mixed_records(
        records,
        [(F.col("file_name") == name, schema) for name, schema in schemas.items()],
    )
    return parsed.withColumn("table_name", F.substring_index("file_name", ".", 1))


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed.where("reason IS NULL").select(*RECORD_COLUMNS)


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that would fail a load, with their rejection ``reason``."""
    return parsed.where("reason IS NOT NULL").select(
        *INPUT_TABLES["export_lines"], "reason"
    )


def diff_exports(records: DataFrame) -> DataFrame:
    """Diff the parsed activity records of consecutive exports to find added or removed periods and changed end dates.

    Each record is emitted as new for its own export and as old for the next one, so a single aggregation
    compares all consecutive exports.
    """
    period_key = [*SUBSCRIPTION_KEY, "from_date"]
    export_date_lookup = (
        records.select("export_date")
        .distinct()
        .selectExpr(
            "export_date",
            "if(row_number() OVER (ORDER BY export_date) > 1, export_date, NULL) AS as_new",
            "lead(export_date) OVER (ORDER BY export_date) AS as_old",
        )
    )
    # The broadcast side has one row per export date.
    tagged_records = records.join(
        F.broadcast(export_date_lookup), "export_date"
    ).selectExpr(
        "stack(2, as_new, true, as_old, false) AS (export_date, is_new)",
        *period_key,
        "to_date",
    )
    change_kind = (
        F.when(F.bool_and("is_new"), "added")
        .when(~F.bool_or("is_new"), "removed")
        .when(
            F.expr(
                "NOT max(if(is_new, NULL, to_date)) <=> max(if(is_new, to_date, NULL))"
            ),
            "end_changed",
        )
    )
    return (
        tagged_records.where("export_date IS NOT NULL")
        .groupBy("export_date", *period_key)
        .agg(
            change_kind.alias("change_kind"),
            F.expr("max(if(is_new, NULL, to_date)) AS old_to_date"),
            F.expr("max(if(is_new, to_date, NULL)) AS new_to_date"),
        )
        .where("change_kind IS NOT NULL")
    )
