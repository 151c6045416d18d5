"""Data profiling and referential integrity checks for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.rows import union_all


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's row, null and exact distinct counts, top frequency, and min and max as strings."""
    frequencies = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )
    return frequencies.selectExpr(
        "coalesce(sum(frequency), 0) AS row_count",
        "coalesce(sum(frequency) FILTER (WHERE value IS NULL), 0) AS null_count",
        "count(value) AS distinct_count",
        "coalesce(max(frequency) FILTER (WHERE value IS NOT NULL), 0) AS top_count",
        "string(min(value)) AS min_value",
        "string(max(value)) AS max_value",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of each table. Each scan is pruned to one column, so the data is read only once in total."""
    return union_all(
        profile_column(df, column).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for name, df in tables.items()
        for column in df.columns
    )


def foreign_key_audit(
    customers: DataFrame, acq_orders: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return customer IDs missing from at least one table, flagging those missing from ``customers`` as orphans.

    The IDs are unioned and counted in a single aggregation, which avoids join skew from large accounts.
    """
    tables = {
        "customer_rows": customers,
        "order_rows": acq_orders,
        "activity_rows": activity,
    }
    ids = union_all(
        df.selectExpr("customer_id", f"true AS {name}") for name, df in tables.items()
    )
    return (
        ids.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*(F.count(name).alias(name) for name in tables))
        .where(F.least(*tables) == 0)
        .withColumn("is_orphan", F.expr("customer_rows = 0"))
    )
