"""Spark session setup and helpers for concurrent writes. The library itself works with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Target number of input rows for each build task to sort: about 100 MB in memory.
ROWS_PER_TASK = 1_000_000

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by reseller accounts, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled row often holds a whole customer and explodes into dozens of months, so small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Allow one open file per calendar year to avoid a sort when writing the largest tables.
    _MAX_FILE_WRITERS_KEY: "18",
    # Builds and batches repeat the same steps, and would evict each other's generated code at the default cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("tenura")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    Without them, Spark first sorts each task's rows by output partition, buffering or spilling the task's entire output.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, SETTINGS[_MAX_FILE_WRITERS_KEY])


@contextmanager
def tasks_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily tune partitioning so that larger tables produce more tasks rather than larger ones.

    Spark uses a fixed number of shuffle partitions and sizes tasks by compressed bytes. IDs and dates compress so well
    that the defaults give each task many millions of rows. Settings already set on the session are not overridden.
    """
    conf = tables[0].sparkSession.conf
    row_count = sum(table.count() for table in tables)
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")), ceil(row_count / ROWS_PER_TASK)
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                stack.callback(conf.unset, key)
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
