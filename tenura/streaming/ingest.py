"""Ingest the activity feed into a validated, deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.operators.quality import activity_rejection_reason
from tenura.sources.schemas import ACTIVITY_COLUMNS, get_schema_ddl
from tenura.sources.warehouse import Warehouse
from tenura.streaming.runner import Flow, build_table_flow

ACCEPTED = "ingested_activity"
QUARANTINE = "invalid_deliveries"


def flows(store: Warehouse, feed: DataFrame) -> list[Flow]:
    """Build flows that append deduplicated valid rows and quarantine invalid ones with a rejection reason.

    Duplicates can arrive years apart, so there is no watermark: the state store keeps one key per accepted row on disk.
    """
    validated = feed.withColumn("reason", activity_rejection_reason())
    return [
        build_table_flow(
            store,
            ACCEPTED,
            _deduplicate_stream(validated.where("reason IS NULL")),
            "update",
        ),
        build_table_flow(store, QUARANTINE, validated.where("reason IS NOT NULL")),
    ]


def result(store: Warehouse) -> DataFrame:
    """Return all rows accepted so far."""
    return store.read(ACCEPTED, get_schema_ddl("activity"))


def _deduplicate_stream(valid_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task; an aggregation combines them map-side.
    The timestamp only identifies the micro-batch: Spark keeps it constant within a batch, including on replay.
    """
    return (
        valid_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*ACTIVITY_COLUMNS)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
