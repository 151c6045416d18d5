"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.rows import broadcast_if_small
from tenura.sources.files import ManagedFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Create an empty folder, deleted on application exit or, if ``scoped``, with the enclosing ``scratch_scope``."""
    folder = ManagedFolder(
        spark, f"{get_shared_folder(spark)}/tenura-{uuid.uuid4().hex}"
    )
    if scoped and (cleanup := _cleanup.get()):
        cleanup.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created inside the block, e.g. after each micro-batch."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using its own session unless ``spark`` is given.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table with a unique key for a join whose other side may be skewed.

    A small table is broadcast, so the hot key is never shuffled. A large one is shuffled directly from a scan, which
    lets adaptive query execution (AQE) split the skewed partition. AQE won't do so next to an aggregation on the key.
    """
    materialized_df = materialize(df)
    return broadcast_if_small(materialized_df, materialized_df.count())
