"""Strict mode for mart runs: fail on an invalid row instead of leaving it unpriced.

A row is *invalid* if it has no article id, or an unparseable price or rate string. Only months being built are checked.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds.purchases import filter_valid_dates
from martloom.feeds.quality import build_rejection_rules
from martloom.periods import month_name
from martloom.plans.launch import MartKey

FATAL_ERRORS = ("no_article", "bad_price", "bad_rates")


class InvalidRow(ValueError):
    """Raised by a strict run for the first invalid row, ordered by month and then ``row_num``."""

    def __init__(self, month: int, row_num: int, reasons: str) -> None:
        super().__init__(
            f"the mart of {month_name(month)} stops at row_num {row_num}: {reasons}"
        )
        self.month = month
        self.row_num = row_num
        self.reasons = reasons


def find_invalid_rows(feed: DataFrame, months: Collection[int]) -> DataFrame:
    """Return the invalid rows in ``months`` with their raw fields, ``month`` and all failure ``reasons``."""
    raw_rows = filter_valid_dates(feed, months).withColumn(
        "t_dat", F.col("t_dat").cast("string")
    )
    return raw_rows.withColumn("reasons", _failure_reasons()).filter("reasons != ''")


def drop_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return the raw rows that pass strict validation."""
    return feed.filter(_failure_reasons() == "")


@contextmanager
def until_broken(
    feed: DataFrame, keys: Sequence[MartKey], *, strict: bool
) -> Iterator[list[MartKey]]:
    """Yield the keys to build. If ``strict`` and a row is invalid, yield only earlier months and raise on exit."""
    first_invalid = None
    if strict:
        invalid_rows = find_invalid_rows(feed, {key.month for key in keys})
        (first_invalid,) = invalid_rows.agg(
            F.expr("min(struct(month, bigint(row_num), reasons))")
        ).first()
    yield [
        key
        for key in keys
        if first_invalid is None or key.month < first_invalid["month"]
    ]
    if first_invalid:
        raise InvalidRow(*first_invalid)


def _failure_reasons() -> Column:
    rules = build_rejection_rules()
    return F.concat_ws(
        ", ", *[F.when(rules[reason], reason) for reason in FATAL_ERRORS]
    )
