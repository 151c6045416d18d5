"""Write streams to warehouse tables with exactly-once semantics.

Spark's checkpoint records which files make up each micro-batch and replays the same batch after a restart. Each write
is tagged with its batch name, and a table applies each name only once, so replays are idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenura.sources.scratch import scratch_scope
from tenura.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings: the maximum files per micro-batch and the processing-time interval, such as '1 minute'.

    Without an interval, a run processes all available data and then stops.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and a handler that receives each micro-batch's DataFrame and name.

    Spark commits a stateful query's state only as the batch is computed, so ``apply_batch`` must consume every row,
    even when replaying a batch that was already written. The batch DataFrame belongs to the stream's own session,
    where adaptive query execution may be disabled, so flows move it to the warehouse's session before joining.

    ``when_caught_up`` runs between batches, whenever the stream has processed all the files it has discovered.
    """

    name: str
    rows: DataFrame
    apply_batch: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    when_caught_up: Callable[[], None] = lambda: None


def build_table_flow(
    store: Warehouse,
    table: str,
    stream_df: DataFrame,
    output_mode: str = "append",
    key: Sequence[str] = (),
) -> Flow:
    """Build a flow that appends a stream's output to a table, or upserts it if ``key`` is given."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in store.batches(table):
            batch_df.write.format("noop").mode("append").save()
        elif key:
            store.upsert(table, batch_df, key, batch_name)
        else:
            store.append(table, batch_df, batch_name)

    return Flow(table, stream_df, write_batch, output_mode)


def run_flows(
    store: Warehouse, flows: Sequence[Flow], pace: Pace = AVAILABLE_NOW
) -> None:
    """Run flows concurrently until all have terminated or one fails.

    Checkpoints are stored alongside the tables, so a later run resumes where this one stopped.
    """
    queries: list[StreamingQuery] = []
    locks = [Lock() for _ in flows]
    try:
        with _use_rocksdb_state_store(store.spark):
            queries.extend(
                _start_query(store, flow, lock, pace.every)
                for flow, lock in zip(flows, locks)
            )
        running = list(zip(queries, flows, locks))
        while running:
            running = [entry for entry in running if _poll_query(*entry, pace)]
    finally:
        for query in queries:
            query.stop()


def _poll_query(query: StreamingQuery, flow: Flow, lock: Lock, pace: Pace) -> bool:
    """Wait briefly for a query, call ``when_caught_up`` if it has no backlog, and return whether it is still running."""
    terminated = query.awaitTermination(1)
    with lock, scratch_scope():
        if pace.every:
            caught_up = (
                query.lastProgress
                and not query.status["isDataAvailable"]
                and query.isActive
            )
        else:
            caught_up = terminated
        if caught_up:
            flow.when_caught_up()
    return not terminated


def _start_query(
    store: Warehouse, flow: Flow, lock: Lock, trigger_interval: str | None
) -> StreamingQuery:
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lock, scratch_scope():
            flow.apply_batch(batch_df, f"batch-{batch_id}")

    return (
        flow.rows.writeStream.outputMode(flow.output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{flow.name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(apply_batch)
        .start()
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for queries started in the block, unless configured otherwise."""
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: "true",
    }
    missing_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_configs:
            spark.conf.unset(key)
