"""Sets of calendar days, stored as a map from year index to a bitset of that year's days.

Every month has 31 slots, so a word holds two months and a month can be extracted with one shift. Periods are exploded
to one row per year they overlap, never one per day, and a year takes 48 bytes regardless of the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.bitsets import union_of_spans
from tenura.functions.dates import CALENDAR_START, CALENDAR_YEARS, month_length

MONTH_SLOTS = 31
YEAR_SLOTS = 12 * MONTH_SLOTS


def collect_days(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Aggregate each key's ``start``..``end`` intervals into a set of ``days`` and the ``earliest_start`` of all rows.

    Days outside the calendar are excluded, and rows with null or reversed dates contribute no days.
    """
    first_year = f"int(greatest(lo, 0) div {YEAR_SLOTS})"
    last_year = f"int(least(hi div {YEAR_SLOTS}, {CALENDAR_YEARS - 1}))"
    overlaps_calendar = f"lo <= hi AND hi >= 0 AND lo < {CALENDAR_YEARS * YEAR_SLOTS}"
    slots = union_of_spans(
        f"lo - year * {YEAR_SLOTS}", f"hi - year * {YEAR_SLOTS}", YEAR_SLOTS
    )
    yearly_bitsets = (
        intervals.selectExpr(
            *keys,
            f"{start} AS earliest_start",
            f"{_day_slot_expr(start)} AS lo",
            f"{_day_slot_expr(end)} AS hi",
        )
        .selectExpr(
            "*",
            f"explode_outer(if({overlaps_calendar}, sequence({first_year}, {last_year}), NULL)) AS year",
        )
        .groupBy(*keys, "year")
        .agg(F.min("earliest_start").alias("earliest_start"), slots.alias("slots"))
    )
    return yearly_bitsets.groupBy(*keys).agg(
        F.min("earliest_start").alias("earliest_start"),
        F.expr(
            "map_from_entries(collect_list(if(year IS NULL, NULL, struct(year, slots)))) AS days"
        ),
    )


def days_in_month(days: str, month: str) -> Column:
    """Count the days in the set that fall in the given month index."""
    # An interval that crosses the end of a short month also sets its unused slots, which are shifted out here.
    return F.bit_count(
        F.call_function(
            "shiftleft", _shift_to_month(days, month), 64 - month_length(F.expr(month))
        )
    )


def overlaps_month(days: str, month: str) -> Column:
    """Return whether the set contains any day in the given month index."""
    return F.shiftleft(_shift_to_month(days, month), 64 - MONTH_SLOTS) != 0


def prune_before_month(days: str, month: int) -> Column:
    """Clear the words that lie entirely before the given month index, and drop any years left empty."""
    year, word_index = month // 12, month % 12 // 2
    keep_year = f"year > {year} OR (year = {year} AND array_max(slice(words, {word_index + 1}, {6 - word_index})) > 0)"
    pruned_words = f"if(year = {year}, concat(array_repeat(0L, {word_index}), slice(words, {word_index + 1}, {6 - word_index})), words)"
    return F.expr(
        f"transform_values(map_filter({days}, (year, words) -> {keep_year}), (year, words) -> {pruned_words})"
    )


def union(days: str, other: str) -> Column:
    """Return the union of two day sets. ``other`` may be null."""
    merged_year = "coalesce(zip_with(ours, theirs, (a, b) -> a | b), ours, theirs)"
    return F.expr(
        f"coalesce(map_zip_with({days}, {other}, (year, ours, theirs) -> {merged_year}), {days})"
    )


def differing_months(days: str, subset: str) -> Column:
    """Return the indexes of months where ``days`` may contain days missing from ``subset``, which can be null."""
    diff_bits = f"words[int(m div 2)] ^ coalesce({subset}[year][int(m div 2)], 0)"
    month_differs = f"shiftleft(shiftright({diff_bits}, m % 2 * {MONTH_SLOTS}), {64 - MONTH_SLOTS}) <> 0"
    month_indexes = (
        f"transform(filter(sequence(0, 11), m -> {month_differs}), m -> year * 12 + m)"
    )
    return F.expr(
        f"flatten(map_values(transform_values({days}, (year, words) -> {month_indexes})))"
    )


def _day_slot_expr(day: str) -> str:
    return f"((year({day}) - {CALENDAR_START.year}) * 12 + month({day}) - 1) * {MONTH_SLOTS} + day({day}) - 1"


def _shift_to_month(days: str, month: str) -> Column:
    """Return a word with the month's days in its lowest bits, or 0 if the month's year is not in the set."""
    word = f"get({days}[int(({month}) div 12)], int(({month}) % 12 div 2))"
    return F.expr(
        f"if({month} < 0, 0L, coalesce(shiftright({word}, ({month}) % 2 * {MONTH_SLOTS}), 0L))"
    )
