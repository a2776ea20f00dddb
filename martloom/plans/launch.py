"""Mart planning for a single request. ``martloom.plans.requests`` applies the same rules to a table of requests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from martloom.periods import last_day, month_number

# Number of months before the requested one that a backfill covers.
BACKFILL_MONTHS = 2
# Separator between the currency and the level in a loyalty mart's folder name.
LEVEL_INFIX = "_loyal_nr_"


@dataclass(frozen=True)
class MartKey:
    """Identifies a stored mart. The mart covers the whole month of ``day``; only loyalty marts have a level."""

    day: date
    currency: str
    level: int | None = None

    @property
    def month(self) -> int:
        """The month number that the mart covers."""
        return month_number(self.day)

    @property
    def folder(self) -> str:
        """The mart's folder name in the store."""
        return f"{self.day}_{self.currency}" + (
            "" if self.level is None else f"{LEVEL_INFIX}{self.level}"
        )


def previous_month_ends(day: date, count: int, first_month: int | None) -> list[date]:
    """Return up to ``count`` month-end dates before ``day``, oldest first, going back at most to ``first_month``."""
    if first_month is None:
        return []
    month = month_number(day)
    return [
        last_day(prior_month)
        for prior_month in range(max(month - count, first_month), month)
    ]


def plan_loyalty_chain(
    day: date, currency: str, level: int, first_month: int | None
) -> list[MartKey]:
    """Return a loyalty mart and its upstream marts, oldest first. The chain is limited to the available history."""
    mart_dates = [
        *previous_month_ends(day, validate_level(level) - 1, first_month),
        day,
    ]
    return [
        MartKey(mart_date, currency, chain_level)
        for chain_level, mart_date in enumerate(mart_dates, start=1)
    ]


def validate_level(level: int) -> int:
    """Return the loyalty level, or raise ``ValueError`` if it is not a positive number of months."""
    if level < 1:
        raise ValueError(
            f"the loyalty level is a number of months and must be at least 1, not {level}"
        )
    return level
