"""DuckDB equivalents of the column expressions, used by the reference queries in the ``sql`` modules."""

MONEY = "DECIMAL(38, 20)"
CURRENCIES = "(VALUES ('USD'), ('EUR'), ('PLN'), ('BYN')) currencies(dm_currency)"
OFFER_ELIGIBLE = "coalesce(club_member_status = 'ACTIVE' AND fashion_news_frequency = 'Regularly', false)"
PADDED_ARTICLE_ID = "CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END"
MONTH_LABEL = "left(month::VARCHAR, 7)"

_NUMERAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_WHITESPACE_PATTERN = r"[ \t\n\r]*"
_RATE_ENTRY_PATTERN = rf'"((?:[^"\\\x00-\x1f]|\\["\\/])*)"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:E[+-]?[0-9]+)?)'
_RATE_MAP_PATTERN = rf"{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_RATE_ENTRY_PATTERN}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{_RATE_ENTRY_PATTERN}{_WHITESPACE_PATTERN})*)?\}}{_WHITESPACE_PATTERN}"
_RATE_TEXT = "replace(upper(current_exchange_rate), '''', '\"')"

# A row's quotes as a list of (key, rate) in source order; null if its rate map is invalid.
QUOTES = rf"""
CASE WHEN regexp_full_match({_RATE_TEXT}, '{_RATE_MAP_PATTERN}')
      AND len(list_filter(regexp_extract_all({_RATE_TEXT}, '{_RATE_ENTRY_PATTERN}', 2),
                          lambda n: NOT coalesce(isfinite(try_cast(n AS DOUBLE)), false))) = 0
     THEN list_transform(regexp_extract_all({_RATE_TEXT}, '{_RATE_ENTRY_PATTERN}'), lambda e: {{
              'key': regexp_replace(regexp_extract(e, '{_RATE_ENTRY_PATTERN}', 1), '\\(.)', '\1', 'g'),
              'rate': try_cast(regexp_extract(e, '{_RATE_ENTRY_PATTERN}', 2) AS DOUBLE)}})
END"""

# DuckDB lowercases one character at a time, so replace the dotted capital I (U+0130) explicitly first.
CLEAN_TEXT = r"""regexp_replace(
    lower(replace(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), chr(304), 'i')),
    '[^a-z '']', '', 'g')"""


def day(expr: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date, yielding null if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def try_parse_decimal(expr: str) -> str:
    """Return SQL that parses a numeric string as ``MONEY``, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMERAL_PATTERN}') THEN try_cast(trim({expr}) AS {MONEY}) END"


def try_parse_double(expr: str) -> str:
    """Return SQL that parses a numeric string as a double, yielding null if invalid."""
    return f"CASE WHEN {try_parse_decimal(expr)} IS NOT NULL THEN try_cast(trim({expr}) AS DOUBLE) END"


def quoted_rate(currency: str) -> str:
    """Return SQL that looks up the last rate for ``currency`` in the ``quotes`` column."""
    return f"list_filter(quotes, lambda q: q.key = {currency})[-1].rate"


def converted_price(currency: str) -> str:
    """Return SQL that converts the ``paid`` column to ``currency``.

    Casting via a string gives the double's shortest round-trip representation.
    """
    product = f"paid * coalesce({quoted_rate(currency)}, 1)"
    return f"CASE WHEN quotes IS NOT NULL THEN try_cast(({product})::VARCHAR AS {MONEY}) END"
