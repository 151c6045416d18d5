"""Closed intervals and sparse series on an integer time axis."""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_RANGES = 24


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent ``lo``..``hi`` intervals into maximal runs.

    Returns the keys, ``lo``, ``hi``, the run's 1-based ``number``, and the neighbouring runs' bounds
    ``previous_hi`` and ``next_lo``. Only the longest interval per start is kept before windowing, so the window sees
    at most one row per key and axis point, regardless of the key's row count.
    """
    window = Window.partitionBy(*keys).orderBy("lo")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = (
        intervals.groupBy(*keys, "lo")
        .agg(F.max("hi").alias("hi"))
        .withColumns(
            {
                "previous_hi": F.max("hi").over(before),
                "final_hi": F.max("hi").over(full_window),
            }
        )
        .where("previous_hi IS NULL OR lo > previous_hi + 1")
    )
    return run_starts.select(
        *keys,
        "lo",
        F.coalesce(F.lead("previous_hi").over(window), "final_hi").alias("hi"),
        F.row_number().over(window).alias("number"),
        "previous_hi",
        F.lead("lo").over(window).alias("next_lo"),
    )


def explode_range(first: str | int, last: str | int) -> Column:
    """Generate one row per integer between two SQL expressions, inclusive. Null or reversed bounds produce no rows."""
    return F.expr(f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))")


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], axis: str, last: int | None = None
) -> DataFrame:
    """Zero-fill the gaps in a series of counts, from each key's first point through ``last``.

    ``counts`` must have one row per key and point, and all its other columns must be counts. Points after ``last``
    are dropped. If ``last`` is omitted, each series ends at its own last point.
    """
    measures = [name for name in counts.columns if name not in (*keys, axis)]
    fill_end = (
        f"coalesce(next_point - 1, {axis})"
        if last is None
        else f"least(next_point - 1, {last})"
    )
    return (
        counts.withColumn(
            "next_point", F.lead(axis).over(Window.partitionBy(*keys).orderBy(axis))
        )
        .withColumn("point", explode_range(axis, fill_end))
        .selectExpr(
            *keys,
            f"point AS {axis}",
            *(f"if(point = {axis}, {name}, 0) AS {name}" for name in measures),
        )
    )


def running_total(delta: Column | str, keys: Sequence[str], axis: str) -> Column:
    """Return the cumulative sum of ``delta`` for each key. Expects at most one row per key and axis point."""
    return F.sum(delta).over(Window.partitionBy(*keys).orderBy(axis))


def build_date_range_filter(
    df: DataFrame, date_col: str, before: int = 0, after: int = 0
) -> Column:
    """Build a Parquet pushdown filter covering the dates in ``df``, padded by ``before`` and ``after`` days.

    The dates are split at the largest gaps into a limited number of ranges, so the filter may match extra days but
    never misses a requested one.
    """
    days = sorted(row[0] for row in df.select(date_col).distinct().collect())
    gaps = [
        (earlier, later)
        for earlier, later in pairwise(days)
        if (later - earlier).days > before + after + 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1])
    bounds = [
        f"DATE '{bound}'"
        for bound in (*days[:1], *chain.from_iterable(gaps), *days[-1:])
    ]
    ranges = (
        f"{date_col} BETWEEN {first} - {before} AND {last} + {after}"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges) or "false")
