"""Strict parsing of numeric strings, and helpers for monetary amounts.

A valid numeric string consists of ASCII digits with an optional sign, decimal point, exponent and
surrounding spaces, and has a magnitude below 10^18. Spark's casts are more lenient: they accept ``NaN``,
``Infinity``, ``1d`` and hexadecimal floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,20)"

_NUMERAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_OVERFLOW_THRESHOLD = 1e18
_UNDERFLOW_THRESHOLD = 1e-21
_DOUBLE_EXACT_INT_LIMIT = float(2**53)
_EXACT_NEGATION_LIMIT = 10**14


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null monetary amount with 0."""
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def negate_money(amount: ColumnOrName) -> Column:
    """Negate a monetary amount. Spark's unary minus keeps only 34 digits, so larger amounts are negated as strings."""
    amount = as_column(amount)
    negated_via_string = F.regexp_replace(
        F.concat(F.lit("-"), amount.cast("string")), "--", ""
    ).cast(MONEY)
    return F.when(
        amount.between(-_EXACT_NEGATION_LIMIT, _EXACT_NEGATION_LIMIT), -amount
    ).otherwise(negated_via_string)


def try_parse_decimal(text: ColumnOrName) -> Column:
    """Parse a numeric string as ``MONEY``, rounding half up to 20 decimal places; null if invalid."""
    text = as_column(text)
    # Rescaling a value such as 1e-999999999 would build a billion-digit divisor.
    is_underflow = F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    return F.when(
        text.rlike(_NUMERAL_PATTERN), F.when(is_underflow, "0").otherwise(text)
    ).try_cast(MONEY)


def try_parse_double(text: ColumnOrName) -> Column:
    """Parse a numeric string as the nearest double; null if invalid."""
    text = as_column(text)
    value = text.try_cast("double")
    # A value just below the limit rounds up to it as a double, so check the boundary with a decimal cast.
    in_range = (F.abs(value) < _OVERFLOW_THRESHOLD) | text.try_cast(MONEY).isNotNull()
    return F.when(text.rlike(_NUMERAL_PATTERN) & in_range, value)


def try_parse_integer(text: ColumnOrName) -> Column:
    """Parse a numeric string as an integer, truncating toward zero; null if invalid."""
    # Truncate to 20 decimal places first, or a long run of nines would round up to the next integer.
    truncated = F.regexp_replace(text, r"(?<=\.\d{20})\d++(?= *\z)", "")
    return try_parse_decimal(truncated).cast("bigint")


def double_to_money(value: ColumnOrName) -> Column:
    """Convert a double to ``MONEY`` using its shortest round-trip decimal representation; null if out of range.

    A plain cast does this below 2^53. For larger values, Java versions before 19 emit extra digits, so
    this explicitly rounds to the coarsest power of ten that still yields the same double.
    """
    value = as_column(value)
    candidates = F.array(
        *[F.bround(value.cast("bigint"), -digits) for digits in (3, 2, 1, 0)]
    )
    # The lambda keeps this rare case out of codegen. Inlining it for four currencies produces a method
    # too large for the JVM to JIT-compile, which halves throughput for all rows.
    shortest = F.filter(candidates, lambda candidate: candidate == value)[0]
    is_large = F.abs(value).between(_DOUBLE_EXACT_INT_LIMIT, _OVERFLOW_THRESHOLD)
    return F.when(is_large, shortest.try_cast(MONEY)).otherwise(value.try_cast(MONEY))
