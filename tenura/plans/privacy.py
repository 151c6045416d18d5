"""Data erasure for customers who deleted their account."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.key_sets import KeySet
from tenura.operators import erasure
from tenura.operators.customer_changes import valid_changes
from tenura.plans.building import build_tables, publish_tables
from tenura.plans.defaults import AS_OF
from tenura.plans.maintenance import COVERAGE, record_erasures
from tenura.plans.registry import job
from tenura.session import run_concurrently
from tenura.sources.files import Location
from tenura.sources.schemas import (
    CUSTOMER_DIMENSION,
    MONTHLY_FACT,
    MONTHLY_PARTITION_EXPR,
    PERIOD_FACT,
    RAW_NAMESPACE,
    RAW_TABLES,
)
from tenura.sources.scratch import scratch_scope
from tenura.sources.tables import read_table
from tenura.sources.warehouse import Warehouse

ERASURE_LEDGER = "erasure_ledger"

_BUILT_CUSTOMER_TABLES = (PERIOD_FACT, CUSTOMER_DIMENSION, MONTHLY_FACT)


class UnfinishedErasure(RuntimeError):
    """Raised when erased customers are gone from the current tables but may remain in superseded ``folders``."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "delete these superseded folders, then run the erasure again:\n"
            + "\n".join(folders)
        )
        self.folders = folders


@job
def customer_erasure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Erase deleted customers from the stored raw, core and monthly tables, and record the removals in a ledger.

    Each table under ``target`` that contains a deleted customer is rewritten, and later merges exclude those customers.
    Missing tables are first copied or built from ``source`` in scratch space, so erased rows are never written to the
    target. ``source`` is not modified. The job never deletes the output of earlier runs, so while any superseded folder
    of these tables contains an erased row, it fails with the list of folders to delete.
    """
    warehouse = Warehouse(spark, target)
    targets = _locate_customer_tables(warehouse)
    with scratch_scope():
        origins = _stage_missing_tables(spark, source, targets)
        erased = record_erasures(
            warehouse, valid_changes(read_table(spark, source, "customer_feed"))
        )
        ledger = erasure.build_erasure_ledger(
            {table: origins[table].read(table) for table in targets}, erased
        )
        # Write the ledger, keyed by the set of erased IDs, before deleting rows so a restart reports the same counts.
        erasure_id = f"{erased.size}.{erased.keys.selectExpr('hex(bit_xor(xxhash64(customer_id)))').first()[0]}"
        warehouse.append(
            ERASURE_LEDGER, ledger.withColumn("erasure", F.lit(erasure_id)), erasure_id
        )
        run_concurrently(
            spark,
            *(
                partial(
                    _erase_from_table, table, origins[table], targets[table], erased
                )
                for table in targets
            ),
        )
        publish_tables(warehouse, _BUILT_CUSTOMER_TABLES)
        old_folders = (
            folder
            for table, destination in targets.items()
            for folder in destination.superseded(table)
        )
        if folders_to_delete := [
            folder
            for folder in old_folders
            if _may_contain_erased_rows(spark, folder, erased)
        ]:
            raise UnfinishedErasure(folders_to_delete)
    return (
        warehouse.read(ERASURE_LEDGER)
        .where(F.col("erasure") == erasure_id)
        .drop("erasure")
    )


def _locate_customer_tables(warehouse: Warehouse) -> dict[str, Warehouse]:
    """Map each table subject to erasure to its warehouse, including the monthly refresh's coverage table if present."""
    derived_tables = [*_BUILT_CUSTOMER_TABLES, *filter(warehouse.has, [COVERAGE])]
    return dict.fromkeys(
        RAW_TABLES, warehouse.namespace(RAW_NAMESPACE)
    ) | dict.fromkeys(derived_tables, warehouse)


def _stage_missing_tables(
    spark: SparkSession, source: str, targets: Mapping[str, Warehouse]
) -> dict[str, Warehouse]:
    """Stage any missing tables in scratch space and return the warehouse to read each table from."""
    existing = {
        table: warehouse for table, warehouse in targets.items() if warehouse.has(table)
    }
    if len(existing) == len(targets):
        return existing
    staging = Warehouse(spark)
    raw_dfs = {
        table: read_table(
            spark, targets[table].root if table in existing else source, table
        )
        for table in RAW_TABLES
    }
    run_concurrently(
        spark, *(partial(staging.replace, table, df) for table, df in raw_dfs.items())
    )
    build_tables(
        staging.root,
        staging,
        targets[CUSTOMER_DIMENSION].as_of(CUSTOMER_DIMENSION) or AS_OF,
    )
    return dict.fromkeys(targets, staging) | existing


def _erase_from_table(
    table: str, origin: Warehouse, home: Warehouse, erased: KeySet
) -> None:
    if origin is not home:
        partition_expr = MONTHLY_PARTITION_EXPR if table == MONTHLY_FACT else None
        home.replace(
            table,
            erased.reject(origin.read(table)),
            as_of=origin.as_of(table),
            layout=partition_expr,
        )
    elif not erased.select(home.read(table)).isEmpty():
        home.rewrite(table, erased.reject)


def _may_contain_erased_rows(spark: SparkSession, folder: str, erased: KeySet) -> bool:
    """Return whether a folder contains rows for erased customers or unreadable output from an interrupted write."""
    df = spark.read.schema("customer_id bigint").parquet(
        folder, recursiveFileLookup=True
    )
    return (
        Location(spark, f"{folder}/_temporary").exists()
        or not erased.select(df).isEmpty()
    )
