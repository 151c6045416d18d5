"""Runtime helpers for the corpus operators: ship code to the executors and distribute work across all cores."""

import io
import zipfile
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession

import tenura
from tenura.llm.texts import CHUNK_BYTES
from tenura.sources.files import Location
from tenura.sources.scratch import create_scratch_folder

Model = TypeVar("Model")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for full-text rows and ship this library to the session's Python workers.

    Spark sends up to 10,000 rows per batch, and both the JVM and Python retain buffers sized for the largest batch
    seen. Batches are therefore also capped by bytes, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(tenura.__file__).parent
    # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    location = Location(
        spark, f"{create_scratch_folder(spark, scoped=False)}/tenura-modules.zip"
    )
    location.publish_bytes(buffer.getvalue())
    sc.addPyFile(location.uri())
    _contexts_with_library.add(sc)


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast:
    """Broadcast a model and ship the code it needs. The model's size must be bounded by its parameters."""
    prepare_workers(spark)
    broadcast = spark.sparkContext.broadcast(model)
    release_memory()
    return broadcast


def release_memory() -> None:
    """Release unused Arrow and C allocator memory after fitting, since the process may be long-lived."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by key across all shuffle partitions.

    The count is explicit because AQE coalesces partitions by size, putting small but expensive rows in a single task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
