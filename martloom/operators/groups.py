"""Add group aggregates to every row using a salted join.

A window would put a hot key in one task, and Spark splits a skewed join only in some sessions and plans. Instead, each
row is salted by a column that varies within its group, then joined to the aggregates on key and salt. The aggregation
records each group's salts in a bitmask and is replicated only to those, so small groups incur no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT_BUCKETS = 64


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggs: Column,
    having: str = "true",
) -> DataFrame:
    """Add the group aggregates ``aggs`` to each row, keeping groups that satisfy ``having``. ``df`` is read twice."""
    return join_group_stats(
        df, compute_group_stats(df, keys, salt_by, *aggs).filter(having), keys, salt_by
    )


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggs: Column
) -> DataFrame:
    """Aggregate ``df`` by non-null ``keys``. The result can be filtered or joined before ``join_group_stats``."""
    salt_bitmask = F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    return _with_salt(df, salt_by).groupBy(*keys).agg(salt_bitmask, *aggs)


def join_group_stats(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner-join ``df`` to its ``compute_group_stats`` output, dropping rows whose group was filtered out."""
    salts = F.expr(
        f"explode(filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> bit_get(_salts, salt) = 1))"
    )
    replicated = group_stats.withColumn("_salt", salts).drop("_salts").hint("merge")
    return _with_salt(df, salt_by).join(replicated, [*keys, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(F.lit("salt"), salt_by), F.lit(_SALT_BUCKETS)).cast("int"),
    )
