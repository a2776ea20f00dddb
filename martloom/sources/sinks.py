"""Write results as CSV with headers or as Parquet tables.

Writers return a new DataFrame backed by the written files, so downstream steps read the output instead of
recomputing it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.sources import files

log = logging.getLogger(__name__)

MAX_REPORT_LINES = 100

# Escape quotes by doubling them and preserve whitespace, so that other tools read the same values as Spark.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An empty field is null regardless of nullValue. A sentinel that never occurs keeps "" from being read as null too.
_NULL_SENTINEL = uuid.uuid4().hex


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_csv``, failing on mismatched headers or malformed records."""
    options = {
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(paths)


def write_csv_partitions(
    rows: DataFrame, path: str, partition_by: str, *, together: Column | None = None
) -> None:
    """Write CSV with headers to a new folder, partitioned by ``partition_by``.

    ``together`` overrides the rebalance key, co-locating similar partitions for better shuffle compression.
    """
    keyed = rows.withColumn(
        "_together", F.col(partition_by) if together is None else together
    )
    rebalanced = keyed.hint("rebalance", "_together").drop("_together")
    rebalanced.write.partitionBy(partition_by).options(**_CSV_OPTIONS).csv(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with CSV files, one per task, each with a header.

    Raises ``FileExistsError`` if the folder has subfolders. Previous output is always flat, so such a folder
    holds other data, for example an entire mart store.
    """
    if files.has_subfolders(rows.sparkSession, path):
        raise FileExistsError(f"{path} holds other folders and will not be overwritten")
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a whole Parquet table."""
    return _write_parquet(rows, path, partition_by, "static")


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    together: Sequence[str] = (),
) -> DataFrame:
    """Dynamically overwrite the Parquet partitions present in ``rows``, and return the whole table.

    The rows are rebalanced first: small partitions become one file, large ones are split across tasks.
    ``together`` overrides the rebalance columns, co-locating similar partitions for better shuffle compression.
    """
    return _write_parquet(
        rows.hint("rebalance", *(together or partition_by)),
        path,
        partition_by,
        "dynamic",
    )


def replace_months(rows: DataFrame, path: str, months: Sequence[str]) -> DataFrame:
    """Overwrite exactly the given ``part_month`` partitions of a Parquet table, and return their rows.

    A partition with no new rows is truncated. No shuffle is needed, since feeds arrive roughly in time order.
    """
    spark = rows.sparkSession
    partition_folders = [f"{path}/part_month={month}" for month in months]
    old_files = {
        folder: next(files.iter_data_files(spark, folder), None)
        for folder in partition_folders
    }
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("part_month").parquet(path)
    for folder, old_file in old_files.items():
        if old_file and files.exists(spark, old_file.path):
            rows.drop("part_month").limit(0).write.mode("overwrite").parquet(folder)
    return _read_parquet(rows, path).filter(F.col("part_month").isin(list(months)))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return spark.read.schema(schema).parquet(*[path] * files.exists(spark, path))


def report(summary: DataFrame, title: str, path: str | None = None) -> list[Row]:
    """Log and return the first rows of a summary. If ``path`` is given, also write the full summary as CSV."""
    preview_rows = (write_csv(summary, path) if path else summary).take(
        MAX_REPORT_LINES
    )
    log.info(
        "%s:%s",
        title,
        "".join(f"\n  {row.asDict()}" for row in preview_rows) or " none",
    )
    return preview_rows


def _write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy(*partition_by).parquet(path)
    return _read_parquet(rows, path)


def _read_parquet(written_df: DataFrame, path: str) -> DataFrame:
    return (
        written_df.sparkSession.read.schema(written_df.schema)
        .parquet(path)
        .selectExpr(*written_df.columns)
    )
