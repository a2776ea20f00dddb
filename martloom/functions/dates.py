"""Strict date parsing and month arithmetic on columns. Month indexes match those in ``martloom.periods``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid.

    A plain cast would also accept ``2024-2-3``, ``2024`` and a trailing time component.
    """
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def month_index(date: ColumnOrName) -> Column:
    """Return the month index of a date, counted from January of year 0."""
    date = as_column(date)
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(F.expr("DATE '0000-01-01'"), as_column(month))


def month_end(month: ColumnOrName) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(month_start(month))


def month_label(month: ColumnOrName = "month") -> Column:
    """Format a month index as ``yyyy-MM``."""
    return F.substring(month_start(month).cast("string"), 1, 7)


def month_partition(date: ColumnOrName) -> Column:
    """Return the monthly partition value: ``yyyy-MM``, or ``undated`` if the date is null."""
    return F.coalesce(
        F.substring(as_column(date).cast("string"), 1, 7), F.lit("undated")
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))
