"""Text cleaning and tokenization.

*Tokens* are produced by splitting cleaned text on spaces. Because whitespace is collapsed before
punctuation is removed, ``a - b`` has an empty token in the middle. *Words* are the non-empty tokens.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName, as_column

# Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Any whitespace run except a single plain space, which is by far the most common and needs no replacement.
_WHITESPACE_RUN_PATTERN = rf"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<! ))"
# Listing the letters lets Java match the character class with one bit test, twice as fast as the range a-z.
_DISALLOWED_CHAR_PATTERN = f"[^{string.ascii_lowercase} ']"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and collapse each run of whitespace to a single space."""
    return F.lower(F.regexp_replace(text, _WHITESPACE_RUN_PATTERN, " "))


def clean_text(text: ColumnOrName) -> Column:
    """Normalize text and remove all characters except ``a`` to ``z``, spaces and ASCII apostrophes."""
    return F.regexp_replace(normalize_text(text), _DISALLOWED_CHAR_PATTERN, "")


def tokenize(text: ColumnOrName = "text") -> Column:
    """Clean text and split it on spaces. Return at least one token, or null for null input."""
    return F.split(clean_text(text), " ")


def words(text: ColumnOrName = "text") -> Column:
    """Return the non-empty tokens of a text."""
    return F.array_remove(tokenize(text), "")


def sliding_windows(items: ColumnOrName, lookahead: int) -> Column:
    """Zip each element with the next ``lookahead`` elements into a null-padded struct of ``w0``, ``w1``, etc."""
    items = as_column(items)
    shifted = [
        F.slice(items, offset + 1, F.size(items)).alias(f"w{offset}")
        for offset in range(1, lookahead + 1)
    ]
    return F.arrays_zip(items.alias("w0"), *shifted)


def bigrams(tokens: ColumnOrName) -> Column:
    """Return each pair of adjacent tokens in an array, joined by a space."""
    tokens = as_column(tokens)
    num_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, num_pairs),
        F.slice(tokens, 2, num_pairs),
        lambda x, y: F.concat_ws(" ", x, y),
    )
