"""Jobs that maintain the warehouse catalog and data dictionary, and reclaim storage from superseded table versions."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.functions.rows import create_local_df, union_all
from tenura.plans.building import (
    BUILT_TABLES,
    STAGING_VIEWS,
    build_tables,
    build_warehouse,
    get_or_build_relations,
)
from tenura.plans.defaults import BUILD_DATES
from tenura.plans.registry import job
from tenura.sources.dictionary import COLUMN_DESCRIPTIONS
from tenura.sources.files import Location
from tenura.sources.schemas import RAW_NAMESPACE, RAW_TABLES
from tenura.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DATA_DICTIONARY = "data_dictionary"

_RECLAIM_REPORT_SCHEMA = "relation_name string, replaced_rows long, current_rows long, stored_rows long, freed_bytes long"


@job
def warehouse_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    builds: Sequence[date] = BUILD_DATES,
) -> DataFrame:
    """Build the warehouse for each as-of date, register the seven relations as views and store their data dictionary.

    The dictionary is generated by querying the registered views. If ``builds`` is empty, it describes the current
    warehouse.
    """
    store = Warehouse(spark, target)
    for as_of in builds:
        build_warehouse(spark, source, store.root, as_of=as_of)
    if not builds:
        get_or_build_relations(source, store)
    relations = {name: spark.table(name) for name in (*STAGING_VIEWS, *BUILT_TABLES)}
    return store.replace(DATA_DICTIONARY, _describe_columns(relations))


@job
def warehouse_reclaim(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    builds: Sequence[date] = BUILD_DATES,
    dry_run: bool = False,
) -> DataFrame:
    """Build for each as-of date, delete superseded versions, and report row counts and freed bytes per table.

    Only folders written by this run are deleted, and a dry run deletes nothing. Remaining superseded folders are
    logged and can be listed with ``superseded_folders``.
    """
    store = Warehouse(spark, target)
    replaced_counts = {}
    for as_of in builds:
        replaced_counts = {
            table: store.read(table).count()
            for table in filter(store.has, BUILT_TABLES)
        }
        build_tables(source, store, as_of)
    report = []
    for table in filter(store.has, BUILT_TABLES):
        freed_bytes = 0 if dry_run else store.reclaim(table)
        for folder in store.superseded(table):
            log.warning("%s is superseded, and was not removed", folder)
        current_df = store.read(table)
        reader = spark.read.schema(current_df.schema).options(
            recursiveFileLookup=True, pathGlobFilter="part-*.parquet"
        )
        stored_df = reader.parquet(f"{store.root}/{table}")
        report.append(
            (
                table,
                replaced_counts.get(table, 0),
                current_df.count(),
                stored_df.count(),
                freed_bytes,
            )
        )
    return create_local_df(spark, report, _RECLAIM_REPORT_SCHEMA)


def superseded_folders(spark: SparkSession, target: str) -> DataFrame:
    """List the superseded and orphaned folders of the raw and built tables, for a retention policy to delete."""
    table_roots = dict.fromkeys(
        RAW_TABLES, f"{target}/{RAW_NAMESPACE}"
    ) | dict.fromkeys(BUILT_TABLES, target)
    folders = (
        (table, folder)
        for table, root in table_roots.items()
        for folder in Warehouse(spark, root).superseded(table)
    )
    rows = [
        (table, folder, Location(spark, folder).size()) for table, folder in folders
    ]
    return create_local_df(
        spark, rows, "relation_name string, folder string, bytes long"
    )


def _describe_columns(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one data dictionary row per column, scanning each relation once."""

    def build_entry(
        relation: str, position: int, column: str, data_type: str
    ) -> Column:
        fields = {
            "relation_name": F.lit(relation),
            "column_name": F.lit(column),
            "position": F.lit(position).cast("long"),
            "data_type": F.lit(data_type),
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(column)),
            "description": F.lit(COLUMN_DESCRIPTIONS[column]),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return union_all(
        df.select(
            F.inline(
                F.array(
                    *(
                        build_entry(name, pos, *column)
                        for pos, column in enumerate(df.dtypes, 1)
                    )
                )
            )
        )
        for name, df in relations.items()
    )
