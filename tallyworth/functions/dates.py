"""Calendar arithmetic and strict date parsing, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworth.functions.columns import ColumnOrName, column

DAYS_PER_YEAR = 365
SECONDS_PER_DAY = 86400

# Workbook date format, e.g. 31-Dec-2020.
WORKBOOK_DATE_FORMAT = "dd-MMM-yyyy"
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_workbook_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd or dd-MMM-yyyy date (case-insensitive), returning null if invalid."""
    month = F.find_in_set(F.lower(text.substr(4, 3)), F.lit(_MONTH_NAMES)).cast(
        "string"
    )
    reordered = F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    has_month_name = text.rlike(r"\A\d\d-[A-Za-z]{3}-(?!0000)\d{4}\z")
    return F.when(has_month_name, reordered.try_cast("date")).otherwise(
        parse_iso_date(text)
    )


def month_index(day: ColumnOrName) -> Column:
    """Return the month index of a date, where January 1970 is 0."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), index)


def month_end(index: ColumnOrName) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(month_start(index))


def last_closed_month(day: ColumnOrName) -> Column:
    """Return the index of the latest month that ends on or before `day`."""
    return month_index(F.date_add(day, 1)) - 1


def inclusive_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the ascending integers from `start` through `end`, or null if `start` > `end`."""
    return F.when(column(start) <= column(end), F.sequence(start, end))


def tax_year(day: ColumnOrName) -> Column:
    """Return the July-to-June tax year of a date, as the calendar year in which it ends."""
    return F.year(F.add_months(day, 6))
