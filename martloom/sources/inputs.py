"""Resolve and read a job's input tables.

``inputs`` is either a folder that contains the tables by name (``articles.parquet``,
``articles.csv`` or ``articles/``), or a mapping from table name to one of these:

* a path or glob of Parquet files or of CSV files with headers,
* a path or glob of zip files, for ``text_archives``,
* ``table:<name>`` for a table in the session catalog,
* a DataFrame.

Regardless of the source, the result has exactly the columns declared in ``martloom.sources.schemas``.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from martloom.sources import files
from martloom.sources.schemas import (
    INPUT_COLUMNS,
    MONTH_PARTITION,
    TYPED_FIELDS,
    to_ddl_schema,
)

Inputs = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

_CATALOG_PREFIX = "table:"
# Spark's default name for a CSV column with a blank header, such as an exported row index.
_BLANK_HEADER = "_c{}"
_SUFFIX_PATTERN = re.compile(
    r"\.(parquet|zip|csv)(\.(gz|bz2|zst|lz4|snappy|deflate))?/?\Z", re.IGNORECASE
)
_PARQUET_SIGNATURE = b"PAR1"
# Typical size of a Parquet row group, the smallest unit that one task can read.
_SPLIT_BYTES = 128 * 2**20
_SPLITS_PER_BATCH = 4


def read_table(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    *,
    spread: bool = False,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the input table ``name`` with its declared schema, or with the given ``columns`` and their types.

    Set ``spread`` for jobs with expensive per-row work. A table with too few input splits to use most cores is
    then repartitioned to the default parallelism. Larger tables are not repartitioned.
    """
    columns = columns or INPUT_COLUMNS[name]
    return conform_to_schema(
        _read_source(spark, _resolve_source(spark, inputs, name), columns, spread),
        name,
        columns,
    )


def read_feed(
    spark: SparkSession, inputs: Inputs, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a purchase feed like ``read_table``, keeping ``part_month``, if present, for partition pruning."""
    columns = INPUT_COLUMNS[name]
    df = _read_source(spark, _resolve_source(spark, inputs, name), columns, spread)
    return conform_to_schema(
        df,
        name,
        columns
        | ({MONTH_PARTITION: "string"} if MONTH_PARTITION in df.columns else {}),
    )


def read_stream(spark: SparkSession, landing_path: str, name: str) -> DataFrame:
    """Stream the input table ``name`` from Parquet files that arrive anywhere under ``landing_path``."""
    reader = build_stream_reader(spark, INPUT_COLUMNS[name], math.inf)
    return reader.option("recursiveFileLookup", True).parquet(landing_path)


def build_stream_reader(
    spark: SparkSession, columns: Mapping[str, str], batch_bytes: float
) -> DataStreamReader:
    """Build a stream reader that caps micro-batches at a few splits per core, limiting reprocessing on failure."""
    max_bytes = min(
        batch_bytes,
        _SPLITS_PER_BATCH * _SPLIT_BYTES * spark.sparkContext.defaultParallelism,
    )
    return spark.readStream.schema(to_ddl_schema(columns)).option(
        "maxBytesPerTrigger", max(math.ceil(max_bytes), 1)
    )


def find_parquet_path(spark: SparkSession, inputs: Inputs, name: str) -> str | None:
    """Return the path of an input table given as Parquet files, or ``None`` for any other source."""
    source = _resolve_source(spark, inputs, name)
    is_path = isinstance(source, str) and not source.startswith(_CATALOG_PREFIX)
    return (
        source if is_path and _detect_file_format(spark, source) == "parquet" else None
    )


def resolve_column_types(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> dict[str, str]:
    """Return the declared column types, overridden by the Parquet table's stored types for ``TYPED_FIELDS``."""
    typed_fields = [name for name in TYPED_FIELDS if name in columns]
    if not typed_fields or next(files.iter_data_files(spark, path), None) is None:
        return dict(columns)
    return {
        **columns,
        **{
            name: dtype
            for name, dtype in spark.read.parquet(path).dtypes
            if name in typed_fields
        },
    }


def conform_to_schema(
    df: DataFrame, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Select the given columns and cast them to their types. Values that cannot be cast become null."""
    if "row_num" not in df.columns:
        df = df.withColumnRenamed(_BLANK_HEADER.format(0), "row_num")
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"the table {name} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"try_cast({column} AS {dtype}) AS {column}"
            for column, dtype in columns.items()
        ]
    )


def _read_source(
    spark: SparkSession,
    source: str | DataFrame,
    columns: Mapping[str, str],
    spread: bool,
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if source.startswith(_CATALOG_PREFIX):
        return spark.table(source.removeprefix(_CATALOG_PREFIX))

    file_format = _detect_file_format(spark, source)
    parallelism = spark.sparkContext.defaultParallelism
    spread = spread and not _has_enough_splits(
        spark, source, math.ceil(parallelism / 2)
    )
    if file_format == "parquet":
        df = spark.read.schema(
            to_ddl_schema(resolve_column_types(spark, source, columns))
        ).parquet(source)
        # Hashing the row index distributes rows as evenly as round-robin partitioning, but avoids its sort.
        return df.repartition(parallelism, "_metadata.row_index") if spread else df
    if file_format == "csv":
        df = _read_csv(spark, source)
    else:
        zip_files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.[zZ][iI][pP]")
            .load(source)
        )
        df = zip_files.selectExpr(
            "xxhash64(path) AS archive_id", "content AS zip_bytes"
        )
    return df.repartition(parallelism) if spread else df


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV using the column names from one file's header, since exports have extra columns and no fixed order.

    All other headers are validated against it. The job fails if a required column is in a different position.
    """
    csv_options = {"header": True, "escape": '"'}
    column_names = spark.read.options(**csv_options).csv(path).columns
    raw_header = [
        "" if name == _BLANK_HEADER.format(index) else name
        for index, name in enumerate(column_names)
    ]
    schema = StructType([StructField(name, StringType()) for name in raw_header])
    return (
        spark.read.schema(schema)
        .options(**csv_options, enforceSchema=False)
        .csv(path)
        .toDF(*column_names)
    )


def _resolve_source(spark: SparkSession, inputs: Inputs, name: str) -> str | DataFrame:
    if isinstance(inputs, Mapping):
        if name not in inputs:
            raise ValueError(f"the inputs do not say where the table {name} is")
        source = inputs[name]
        return source if isinstance(source, DataFrame) else os.fspath(source)
    stem = f"{os.fspath(inputs).rstrip('/')}/{name}"
    for path in (f"{stem}.parquet", f"{stem}.csv", stem):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"found neither {stem}.parquet, {stem}.csv nor {stem}")


def _detect_file_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the path's extension, or else from the first file with a known extension or magic bytes.

    Unrecognized files default to CSV. A source with no data is treated as an empty Parquet table.
    """
    if suffix := _SUFFIX_PATTERN.search(path):
        return suffix.group(1).lower()
    fallback_format = "parquet"
    for file in files.iter_data_files(spark, path):
        if suffix := _SUFFIX_PATTERN.search(file.path):
            return suffix.group(1).lower()
        if file.size:
            if (
                files.read_first_bytes(spark, file.path, len(_PARQUET_SIGNATURE))
                == _PARQUET_SIGNATURE
            ):
                return "parquet"
            fallback_format = "csv"
    return fallback_format


def _has_enough_splits(spark: SparkSession, path: str, min_splits: int) -> bool:
    split_counts = (
        math.ceil(file.size / _SPLIT_BYTES)
        for file in files.iter_data_files(spark, path)
    )
    return any(total >= min_splits for total in itertools.accumulate(split_counts))
