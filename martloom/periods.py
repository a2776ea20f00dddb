"""Date and month helpers for job parameters.

A month is represented by its *month number*, ``year * 12 + month - 1``, so that month offsets are plain integer
arithmetic across year boundaries. ``martloom.functions.dates`` has the equivalent column expressions.
"""

from __future__ import annotations

import calendar
import re
from datetime import date


def parse_day(day: str | date) -> date:
    """Parse a date parameter. Raise ``ValueError`` unless it is a date or a valid ``yyyy-MM-dd`` string."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    error_message = f"{day!r} is not a calendar day written yyyy-MM-dd"
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(error_message) from error


def month_number(day: str | date) -> int:
    """Return the month number of ``day``."""
    parsed = parse_day(day)
    return parsed.year * 12 + parsed.month - 1


def first_day(month: int) -> date:
    """Return the first day of the month with the given month number."""
    return date(month // 12, month % 12 + 1, 1)


def last_day(month: int) -> date:
    """Return the last day of the month with the given month number."""
    month_start = first_day(month)
    return month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )


def month_name(month: int) -> str:
    """Format a month number as ``yyyy-MM``."""
    return first_day(month).isoformat()[:7]
