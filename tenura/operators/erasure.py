"""Customer data erasure and audit counts of the deleted rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.key_sets import KeySet
from tenura.functions.rows import union_all
from tenura.operators.coverage import drop_null_customer_ids
from tenura.operators.customer_changes import get_latest_states

# Only a tombstone (the id and its delete event) is kept per erased customer, so only a later change can override it.
ERASURE_LIST_SCHEMA = "erased_id bigint, changed_at timestamp_ntz, change_id bigint"


def update_erasure_list(erasure_list: DataFrame, states: DataFrame) -> DataFrame:
    """Merge account states into the erasure list, keeping the ids whose latest state across both is a delete."""
    deletes = erasure_list.withColumnRenamed("erased_id", "customer_id").withColumn(
        "is_deleted", F.lit(True)
    )
    latest_deletes = get_latest_states(union_all([states, deletes])).where("is_deleted")
    return latest_deletes.selectExpr(
        "customer_id AS erased_id", "changed_at", "change_id"
    )


def get_erased_ids(erasure_list: DataFrame) -> KeySet:
    """Return the customer ids in the erasure list."""
    return KeySet.of(
        erasure_list.selectExpr("erased_id AS customer_id"), ["customer_id"]
    )


def build_erasure_ledger(
    tables: Mapping[str, DataFrame], erased_ids: KeySet
) -> DataFrame:
    """Report each table's row count before and after erasure, and the number of distinct erased ids it contains.

    Only the id column is read, and per-customer counts are computed only for erased customers.
    """

    def build_ledger_entry(table_name: str, df: DataFrame) -> DataFrame:
        counts = union_all(
            [
                df.selectExpr("count(*) AS total"),
                erased_ids.count_in(drop_null_customer_ids(df)),
            ]
        )
        return counts.select(
            F.lit(table_name).alias("table_name"),
            F.expr("coalesce(sum(total), 0) AS rows_before"),
            F.expr("coalesce(sum(total), 0) - coalesce(sum(copies), 0) AS rows_after"),
            F.expr("count(copies) AS customers_removed"),
        )

    return union_all(
        build_ledger_entry(table_name, df) for table_name, df in tables.items()
    )
