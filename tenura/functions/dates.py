"""The reporting calendar, and integer axes over it.

Days, weeks, months and quarters are numbered from the start of the calendar, so that interval logic is plain
integer arithmetic. ``*_index`` numbers a date column and ``*_number`` a Python date. The calendar's length is also
the bound that many plans lean on: however many rows a customer has, it has at most 5,479 days and 180 months.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2029, 12, 31)
CALENDAR_YEARS = CALENDAR_END.year - CALENDAR_START.year + 1
CALENDAR_MONTHS = CALENDAR_YEARS * 12
FIRST_MONDAY = CALENDAR_START - timedelta(days=CALENDAR_START.weekday())

# Label format for each reporting grain, e.g. 2023-11, 2023-Q4 or 2023.
GRAIN_LABELS = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}


def day_index(day: Column | str) -> Column:
    """Return the number of days since the start of the calendar."""
    return F.datediff(day, F.lit(CALENDAR_START))


def day_index_to_date(index: Column | str) -> Column:
    """Convert a day index to a date."""
    return F.date_add(F.lit(CALENDAR_START), index)


def date_to_day_index(day: date) -> int:
    """Convert a Python date to a day index."""
    return (day - CALENDAR_START).days


def week_index(day: Column | str) -> Column:
    """Return the number of Monday-to-Sunday weeks since the week containing the start of the calendar."""
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY)) / 7).cast("int")


def week_start(index: str) -> Column:
    """Return the Monday of the week at the given index."""
    return F.date_add(F.lit(FIRST_MONDAY), F.col(index) * 7)


def date_to_week_index(day: date) -> int:
    """Convert a Python date to a week index."""
    return (day - FIRST_MONDAY).days // 7


def month_index(day: Column | str) -> Column:
    """Return the number of months since the start of the calendar, negative for earlier dates."""
    return F.year(day) * 12 + F.month(day) - (CALENDAR_START.year * 12 + 1)


def month_start(index: Column | str) -> Column:
    """Return the first day of the month at the given index."""
    return F.add_months(F.lit(CALENDAR_START), index)


def month_length(index: Column | str) -> Column:
    """Return the number of days in a month. Uses a constant array lookup because it runs once per output row."""
    lengths = ", ".join(str(month_end(month).day) for month in range(CALENDAR_MONTHS))
    return F.get(F.expr(f"array({lengths})"), index)


def date_to_month_index(day: date) -> int:
    """Convert a Python date to a month index."""
    return (day.year - CALENDAR_START.year) * 12 + day.month - 1


def month_end(index: int) -> date:
    """The last day of a month index, as a Python date."""
    years, month = divmod(index + 1, 12)
    return date(CALENDAR_START.year + years, month + 1, 1) - timedelta(days=1)


def quarter_index(day: Column | str) -> Column:
    """Return the number of quarters since the start of the calendar."""
    return F.year(day) * 4 + F.quarter(day) - (CALENDAR_START.year * 4 + 1)


def validate_calendar_date(day: date) -> date:
    """Return ``day``, or raise ``ValueError`` if it is outside the reporting calendar."""
    if not CALENDAR_START <= day <= CALENDAR_END:
        raise ValueError(
            f"{day} is outside the reporting calendar, {CALENDAR_START} to {CALENDAR_END}"
        )
    return day


def reporting_month(as_of: date) -> int:
    """Return the month index of ``as_of``. Monthly reports cover the whole month, including days after ``as_of``."""
    return date_to_month_index(validate_calendar_date(as_of))


def last_complete_month(as_of: date) -> int:
    """Return the index of the latest month that ends on or before ``as_of``."""
    return date_to_month_index(validate_calendar_date(as_of) + timedelta(days=1)) - 1


def cutoff_month(cutoff: date) -> int:
    """Return the month index of a model's cutoff date, which must be the last day of a month."""
    if month_end(reporting_month(cutoff)) != cutoff:
        raise ValueError(f"a cutoff is the last day of a month, not {cutoff}")
    return date_to_month_index(cutoff)


def validate_grain(grain: str) -> str:
    """Return ``grain``, or raise ``ValueError`` if it is unknown, since ``trunc`` would silently return nulls."""
    if grain not in GRAIN_LABELS:
        raise ValueError(
            f"grain must be one of {', '.join(GRAIN_LABELS)}, not {grain!r}"
        )
    return grain


def grain_label(day: Column | str, grain: str) -> Column:
    """Format ``day`` as a month, quarter or year label."""
    return F.date_format(day, GRAIN_LABELS[validate_grain(grain)])
