"""Batch and streaming readers for the input tables in a source folder."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tenura.sources.files import Location
from tenura.sources.schemas import RAW_TABLES, get_schema_ddl
from tenura.sources.warehouse import Warehouse


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<source>/<table>.parquet`` (a file or folder), falling back to the warehouse table of the same name."""
    path = f"{source}/{table}.parquet"
    if Location(spark, path).exists():
        return spark.read.schema(get_schema_ddl(table)).parquet(path)
    return Warehouse(spark, source).read(table)


def read_raw_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the customer, activity and acquisition order tables, keyed by table name."""
    return {table: read_table(spark, source, table) for table in RAW_TABLES}


def fingerprint_files(df: DataFrame) -> str:
    """Return a hash that changes whenever one of the DataFrame's input files is added, removed or rewritten."""
    files = [
        (path, Location(df.sparkSession, unquote(path)).modified())
        for path in sorted(df.inputFiles())
    ]
    return hashlib.sha256(repr(files).encode()).hexdigest()


def read_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<source>/<table>.parquet`` as a stream. Files added to the folder are picked up oldest first."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    # By default Spark skips files over a week older than the newest one, which would drop backfills.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source}/{table}.parquet"
    # The file source requires a folder or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{source}/{{{table}.parquet}}" if Location(spark, path).is_file() else path
    )
