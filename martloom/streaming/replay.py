"""Replay a stored input table as a resumable stream that also picks up newly added files.

Spark never splits a file across micro-batches, so a single-file table would produce only one batch. The table's first
file is therefore repartitioned once into the job's ``opening`` folder. All other files are streamed in place and
tracked by Spark's checkpoint. This applies regardless of table or cluster size.

A ledger records the source files seen so far. A stream cannot retract rows, so the replay fails if any of those files
has been modified or deleted. A non-Parquet table is copied to ``opening`` in full and must not change between runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.sources import files
from martloom.sources.inputs import (
    Inputs,
    conform_to_schema,
    find_parquet_path,
    read_table,
    resolve_column_types,
    build_stream_reader,
)
from martloom.sources.schemas import INPUT_COLUMNS, to_ddl_schema

REPLAY_BATCHES = 3
LEDGER_FOLDER = "delivered"


def replay_as_stream(
    spark: SparkSession, inputs: Inputs, table_name: str, output: str
) -> DataFrame:
    """Return an input table as a stream of several micro-batches, storing the replay state under ``output``."""
    path = find_parquet_path(spark, inputs, table_name)
    initial_data_path = f"{output}/opening"
    if path is None:
        source_df = read_table(spark, inputs, table_name)
        _update_ledger(
            source_df.selectExpr(
                "concat_ws(' ', count(*), 'rows', sum(decimal(hash(*)))) AS entry"
            ),
            output,
        )
        return _stream_in_batches(source_df, initial_data_path)

    file_listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    _update_ledger(
        file_listing.selectExpr(
            "concat_ws(' ', path, length, unix_millis(modificationTime)) AS entry"
        ),
        output,
    )
    columns = resolve_column_types(spark, path, INPUT_COLUMNS[table_name])
    source_file = F.col("_metadata.file_path")
    source_df = (
        spark.read.schema(to_ddl_schema(columns))
        .parquet(path)
        .withColumn("origin", source_file)
    )
    initial_df = (
        spark.read.schema(source_df.schema).parquet(initial_data_path)
        if files.exists(spark, initial_data_path)
        else source_df
    )
    (first_file,) = initial_df.select("origin").first() or [""]

    # Spark can only stream a single file if its path is a glob pattern.
    path_glob = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    source_stream = build_stream_reader(
        spark, columns, files.total_size(spark, path) / REPLAY_BATCHES
    ).parquet(path_glob)
    streams = _stream_in_batches(
        source_df.filter(F.col("origin") == first_file), initial_data_path
    ), source_stream.filter(source_file != first_file)
    return DataFrame.union(
        *[
            conform_to_schema(stream, table_name, INPUT_COLUMNS[table_name])
            for stream in streams
        ]
    )


def _update_ledger(entries: DataFrame, output: str) -> None:
    """Append new entries to the ledger. Raise ``FileExistsError`` if a recorded entry is missing from ``entries``."""
    spark = entries.sparkSession
    ledger_path = f"{output}/{LEDGER_FOLDER}"
    if files.exists(spark, ledger_path):
        recorded_entries = spark.read.schema(entries.schema).parquet(ledger_path)
        if missing_entry := recorded_entries.subtract(entries).first():
            raise FileExistsError(
                f"{output} holds a stream from another source: this one lacks {missing_entry['entry']}"
            )
        entries = entries.subtract(recorded_entries)
    entries.write.mode("append").parquet(ledger_path)


def _stream_in_batches(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    if not files.exists(spark, folder):
        with files.staging_folder(spark, folder.rpartition("/")[0]) as staging_path:
            df.repartition(
                REPLAY_BATCHES * spark.sparkContext.defaultParallelism
            ).write.parquet(f"{staging_path}/parts")
            files.move(spark, f"{staging_path}/parts", folder)
    files_per_batch = math.ceil(
        sum(1 for _ in files.iter_data_files(spark, folder)) / REPLAY_BATCHES
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", max(files_per_batch, 1))
        .parquet(folder)
    )
