"""Count subscription changes per country in sliding event-time windows.

A watermark can't detect late data here: one future-dated change would advance it and make Spark drop on-time rows.
Instead, each record's arrival time is compared with its own event time. Records are deduplicated against the stored
changes in the batch's date range, using Parquet statistics to skip the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.intervals import build_date_range_filter
from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.rows import join_null_safe, sum_columns
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.sources.schemas import ACTIVITY_COLUMNS, COUNTRY, get_schema_ddl
from tenura.sources.scratch import materialize
from tenura.sources.tables import fingerprint_files
from tenura.sources.warehouse import Warehouse
from tenura.streaming.quality_monitor import IS_LATE
from tenura.streaming.runner import Flow

CHANGES = "subscription_changes"
COUNTRIES = "customer_countries"
LATE_DELIVERIES = "late_deliveries"
WINDOW_COUNTS = "country_change_windows"
WINDOW_DAYS = 7

# Spark doesn't push timestamp_ntz predicates down to Parquet, so the date is stored alongside the timestamp.
_CHANGE_KEY = ("changed_on", "changed_at", *ACTIVITY_COLUMNS)
_WINDOW_KEY = ("window_start", COUNTRY)
_COUNTS_SCHEMA = f"window_start date, {COUNTRY} string, changes bigint"


def build_flows(store: Warehouse, feed: DataFrame, customers: DataFrame) -> list[Flow]:
    """Build a flow that appends each batch's window count deltas and then its deduplicated changes.

    Records that are late or have no event time are quarantined. The country lookup table is rebuilt only when the
    input files of ``customers`` change.
    """
    if (fingerprint := fingerprint_files(customers)) not in store.batches(COUNTRIES):
        store.replace(
            COUNTRIES, deduplicate_customer_labels(customers, COUNTRY), fingerprint
        )
    store.bucket(COUNTRIES, ["customer_id"])

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        store.append(
            LATE_DELIVERIES,
            batch_df.where(f"changed_at IS NULL OR {IS_LATE}"),
            batch_name,
        )
        on_time = batch_df.where(f"NOT {IS_LATE}").withColumn(
            "changed_on", F.to_date("changed_at")
        )
        incoming = materialize(on_time.select(*_CHANGE_KEY).distinct(), store.spark)
        existing = store.read(
            CHANGES,
            f"changed_on date, changed_at timestamp_ntz, {get_schema_ddl('activity')}",
        )
        new_changes = materialize(
            join_null_safe(
                incoming,
                existing.where(build_date_range_filter(incoming, "changed_on")),
                _CHANGE_KEY,
                "anti",
            )
        )
        store.append(
            WINDOW_COUNTS,
            _count_changes_by_window(
                new_changes, store.read(COUNTRIES, near=new_changes)
            ),
            batch_name,
        )
        store.append(CHANGES, new_changes, batch_name, order_by=["changed_on"])

    return [Flow(WINDOW_COUNTS, feed, apply_batch)]


def result(store: Warehouse) -> DataFrame:
    """Return the current change counts per window and country, including open windows."""
    return (
        store.read(WINDOW_COUNTS, _COUNTS_SCHEMA)
        .groupBy(*_WINDOW_KEY)
        .agg(*sum_columns(["changes"]))
    )


def _count_changes_by_window(changes: DataFrame, countries: DataFrame) -> DataFrame:
    """Count changes per window and country, pre-aggregating daily counts before both the join and the explode."""
    countries = filter_by_batch_keys(countries, changes, ["customer_id"])
    return (
        changes.groupBy("customer_id", F.col("changed_on").alias("day"))
        .agg(F.count("*").alias("changes"))
        .join(countries, "customer_id", "left")
        .groupBy(COUNTRY, "day")
        .agg(*sum_columns(["changes"]))
        .withColumn(
            "window_start",
            F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")),
        )
        .groupBy(*_WINDOW_KEY)
        .agg(*sum_columns(["changes"]))
    )
