"""Parsing and validation of exchange-rate map strings such as ``{'usd': 1.15, 'pln': 5.01}``.

A string is first *normalized* (upper case, double quotes). It is valid if the result is exactly one
JSON object whose values are all finite numbers. Validation uses a regex because ``from_json`` is both
slower and more lenient: it ignores trailing text and accepts ``"NaN"`` and nulls.
All quantifiers are possessive to avoid backtracking and stack growth on long inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName, as_column

# Supported mart currencies, and the fallback used when any other currency is requested.
MART_CURRENCIES = ("USD", "EUR", "PLN", "BYN")
DEFAULT_CURRENCY = "USD"

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_KEY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/])*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:E[+-]?+\d++)?+"
_RATE_ENTRY_PATTERN = rf'"({_KEY_PATTERN})"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}'
_RATE_MAP_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_RATE_ENTRY_PATTERN}(?:,{_WHITESPACE_PATTERN}{_RATE_ENTRY_PATTERN})*+)?+\}}{_WHITESPACE_PATTERN}\z"

# Fast path for the format of nearly all inputs: cheap to match, with numbers too short to overflow.
_SIMPLE_RATE_ENTRY_PATTERN = r'"\w++": ?+(?!0\d)\d{1,9}+\.\d++'
_SIMPLE_RATE_MAP_PATTERN = (
    rf"\A\{{{_SIMPLE_RATE_ENTRY_PATTERN}(?:, ?+{_SIMPLE_RATE_ENTRY_PATTERN})*+\}}\z"
)


def resolve_mart_currency(requested: str | None) -> str:
    """Return the requested currency code in upper case if it is supported, otherwise USD."""
    currency = (requested or "").upper()
    return currency if currency in MART_CURRENCIES else DEFAULT_CURRENCY


def resolve_mart_currency_column(requested: ColumnOrName) -> Column:
    """Resolve a column of requested currencies using the same rules as ``resolve_mart_currency``."""
    currency = F.upper(requested)
    return F.when(currency.isin(*MART_CURRENCIES), currency).otherwise(DEFAULT_CURRENCY)


def normalize_rates(text: ColumnOrName = "current_exchange_rate") -> Column:
    """Normalize a rate map string to the format expected by the other functions in this module."""
    return F.replace(F.upper(text), F.lit("'"), F.lit('"'))


def is_valid_rate_map(rates: ColumnOrName) -> Column:
    """Return whether a normalized string is a valid rate map; never null."""
    rates = as_column(rates)
    has_infinity = F.arrays_overlap(
        _extract_rate_values(rates), F.array(F.lit(math.inf), F.lit(-math.inf))
    )
    return rates.isNotNull() & (
        rates.rlike(_SIMPLE_RATE_MAP_PATTERN)
        | (rates.rlike(_RATE_MAP_PATTERN) & ~has_infinity)
    )


def quoted_rate(
    rates: ColumnOrName, currency: str, default: float | None = None
) -> Column:
    """Return the last rate for ``currency`` in a valid rate map, or ``default`` if there is none.

    In a valid map, the quoted currency code can only match that key or the suffix of a key containing an
    escaped quote. A plain string search is therefore enough, at a third of the cost of a regex.
    """
    key = f'"{currency}"'
    search_text = F.concat(F.lit(f"{key}:NaN,"), F.replace(rates, F.lit(f"\\{key}")))
    rate_text = F.substring_index(F.substring_index(search_text, key, -1), ",", 1)
    return F.nanvl(
        F.btrim(rate_text, F.lit(":} \t\n\r")).try_cast("double"), F.lit(default)
    )


def parse_quotes(rates: ColumnOrName) -> Column:
    """Parse a valid rate map into an array of ``(to_currency, rate)``, keeping the last quote for each key."""
    keys = F.regexp_extract_all(rates, F.lit(_RATE_ENTRY_PATTERN), 1)
    currencies = F.transform(keys, lambda key: F.regexp_replace(key, r"\\(.)", "$1"))
    quotes = F.arrays_zip(
        currencies.alias("to_currency"), _extract_rate_values(rates).alias("rate")
    )

    def upsert_quote(acc: Column, quote: Column) -> Column:
        other_quotes = F.filter(
            acc, lambda existing: existing["to_currency"] != quote["to_currency"]
        )
        return F.array_append(other_quotes, quote)

    return F.aggregate(
        quotes,
        F.array().cast("array<struct<to_currency: string, rate: double>>"),
        upsert_quote,
    )


def _extract_rate_values(rates: ColumnOrName) -> Column:
    return F.regexp_extract_all(rates, F.lit(_RATE_ENTRY_PATTERN), 2).cast(
        "array<double>"
    )
