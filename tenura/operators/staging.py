"""Staging layer: conform raw tables to their declared schemas without filtering or cleaning rows."""

from pyspark.sql import DataFrame

from tenura.sources.schemas import RAW_TABLES


def stage_table(raw: DataFrame, table_name: str) -> DataFrame:
    """Select and cast a raw table's declared columns. Duplicates and nulls are kept for the data quality checks."""
    return raw.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in RAW_TABLES[table_name].items()
        )
    )
