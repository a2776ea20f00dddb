"""Select a join strategy by measured table size, for plans where Spark cannot choose well by itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.groups import compute_group_stats, join_group_stats

# Maximum broadcast size, measured as the bytes of all fields cast to string plus a fixed overhead per row.
BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ROW = 32
_SALT_BUCKETS = 32


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether it is small enough to broadcast."""
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in table.columns])
    size_bytes = table.agg(F.sum(F.octet_length(row_text) + _BYTES_PER_ROW)).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def can_broadcast(table: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled and the table is small enough to broadcast."""
    broadcast_disabled = table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and fits_broadcast(table)


def join_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], spread: str
) -> DataFrame:
    """Left-join a materialized table on a skewed, non-null ``key``: broadcast if it fits, otherwise salted.

    ``spread`` is the column to salt by and should vary within each key. The salted join reads ``rows`` twice.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(key), "left")
    return join_group_stats(
        rows,
        compute_group_stats(rows, key, spread).join(table, list(key), "left"),
        key,
        spread,
    )


def join_stream_lookup(stream: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table to a stream, broadcasting it if it fits and salting every key otherwise.

    Spark neither re-plans a stateful stream nor splits its hot keys.
    """
    if fits_broadcast(table):
        return stream.join(F.broadcast(table), key, "left")
    salted = stream.withColumn(
        "_salt", F.pmod(F.hash(*stream.columns), F.lit(_SALT_BUCKETS))
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")
