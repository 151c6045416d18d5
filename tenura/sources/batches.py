"""Split a feed into batches by arrival time for incremental merges into stored tables."""

from collections.abc import Collection, Iterable, Iterator
from datetime import date, time
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.sources.scratch import materialize

_BATCH_NAME_PREFIX = "received-"


class Batch(NamedTuple):
    """Feed records received on one or more days of a month, ending on ``last_day``, with one batch name per day."""

    names: tuple[str, ...]
    last_day: date
    rows: DataFrame


def get_pending_batches(
    feed: DataFrame, applied_names: Collection[str]
) -> Iterator[Batch]:
    """Yield one batch per month, containing the days whose batch names are not in ``applied_names``.

    Each day's batch name includes a checksum of its records, so only days whose records changed are reprocessed.
    Merges are idempotent, so reprocessing a record is safe. Each batch is materialized so that the feed is scanned
    only once per batch.
    """
    checksum_expr = F.sum(
        F.xxhash64(F.to_json(F.struct(*feed.columns))).cast("decimal(20)")
    )
    daily_stats = (
        feed.groupBy(F.to_date("received_at"))
        .agg(F.count("*"), checksum_expr)
        .collect()
    )
    daily_batches = (
        (day, f"{_BATCH_NAME_PREFIX}{day}.{row_count}.{int(checksum) % 2**64:016x}")
        for day, row_count, checksum in sorted(daily_stats)
    )
    pending = ((day, name) for day, name in daily_batches if name not in applied_names)
    for _, month_entries in groupby(pending, lambda entry: entry[0].replace(day=1)):
        days, names = zip(*month_entries)
        range_filter = f"received_at BETWEEN TIMESTAMP_NTZ '{days[0]}' AND TIMESTAMP_NTZ '{days[-1]} {time.max}'"
        yield Batch(
            names,
            days[-1],
            materialize(
                feed.where(range_filter).where(F.to_date("received_at").isin(*days))
            ),
        )


def get_delivery_batch_names(applied_names: Iterable[str]) -> set[str]:
    """Return the applied batch names that correspond to feed deliveries."""
    return {name for name in applied_names if name.startswith(_BATCH_NAME_PREFIX)}
