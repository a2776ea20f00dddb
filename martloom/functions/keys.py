"""Hashed surrogate keys for long IDs, which would otherwise dominate shuffle size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName


def hash_key(identifier: ColumnOrName) -> Column:
    """Return the first 128 bits of an ID's SHA-256 hash as a grouping or join key; null if the ID is null.

    The probability of any collision among a billion IDs is below 1e-20.
    """
    return F.unhex(F.substring(F.sha2(identifier, 256), 1, 32))
