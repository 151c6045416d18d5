"""Drill-down filters shared by all reports, and the available filter values."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.ordering import OrderedGroups
from tenura.sources.schemas import CATEGORY, COUNTRY


@dataclass(frozen=True)
class Selection:
    """Filter criteria that a report applies to the monthly table.

    An empty list disables the filter and keeps nulls; a non-empty list requires an exact string match. Date ranges
    are inclusive and are not truncated to the month, so a range that starts mid-month excludes that month.
    """

    countries: Sequence[str] = ()
    categories: Sequence[str] = ()
    months: tuple[date, date] | None = None
    cohorts: tuple[date, date] | None = None


SELECT_ALL = Selection()


def apply_selection(monthly: DataFrame, selection: Selection) -> DataFrame:
    """Return the monthly rows that match all filters. Lifecycle flags still reflect the full history."""
    for column, allowed_values in (
        (COUNTRY, selection.countries),
        (CATEGORY, selection.categories),
    ):
        if allowed_values:
            monthly = monthly.where(F.col(column).isin(list(allowed_values)))
    for column, bounds in (
        ("month_start_date", selection.months),
        ("cohort_month", selection.cohorts),
    ):
        if bounds:
            monthly = monthly.where(F.col(column).between(*bounds))
    return monthly


def month_bounds(monthly: DataFrame) -> DataFrame:
    """Return the earliest and latest month in the monthly table, or no rows if it is empty."""
    bounds = monthly.selectExpr(
        "min(month_start_date) AS min_month", "max(month_start_date) AS max_month"
    )
    return bounds.dropna()


def filter_options(monthly: DataFrame) -> DataFrame:
    """Return the distinct countries and categories, numbered in code point order, plus the min and max month.

    Free-text values can have high cardinality, so row numbers are assigned per range instead of in a single task.
    """
    distinct_values = (
        monthly.selectExpr(f"{COUNTRY} AS country", f"{CATEGORY} AS category")
        .distinct()
        .unpivot([], ["country", "category"], "dimension", "value")
        .dropna()
        .distinct()
    )
    numbered_values = (
        OrderedGroups.of(distinct_values, ["dimension"], ["value"])
        .with_row_number("position")
        .rows
    )
    bounds = month_bounds(monthly).unpivot(
        [], ["min_month", "max_month"], "dimension", "month"
    )
    return numbered_values.unionByName(
        bounds.selectExpr("dimension", "string(month) AS value", "1L AS position")
    )
