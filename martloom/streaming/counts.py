"""Streaming word and bigram counts.

Each micro-batch is counted independently and stored as increments under its batch id, without reading earlier
counts. Writes are idempotent: a retried batch overwrites its own increments.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martloom.sources.inputs import Inputs
from martloom.sources.sinks import write_table
from martloom.sources.upsert_table import CounterTable
from martloom.sources.workspace import resolve_output_folder
from martloom.streaming.runs import process_available_data, start_foreach_batch
from martloom.text.archives import count_archives
from martloom.text.counting import (
    BIGRAMS,
    WORDS,
    NgramUnit,
    count_units_and_texts,
    sum_counts,
)


def word_counts_table(spark: SparkSession, output: str) -> CounterTable:
    """Return the word count table maintained by the archive stream."""
    return CounterTable(
        spark, f"{output}/counts", "word string, count bigint", key=["word"]
    )


def bigram_counts_table(spark: SparkSession, output: str) -> CounterTable:
    """Return the bigram count table maintained by the file stream."""
    return CounterTable(
        spark,
        f"{output}/counts",
        "bigram string, count bigint, files bigint",
        key=["bigram"],
    )


def total_count_table(
    spark: SparkSession, output: str, unit: NgramUnit
) -> CounterTable:
    """Return the single-row table that holds a stream's total count."""
    return CounterTable(
        spark, f"{output}/{unit.total_folder}", f"{unit.total_column} bigint", key=[]
    )


def start_archive_word_count(
    archives: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates word counts from incoming archives and quarantines unreadable archives."""
    spark = archives.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts, unreadable_archives = count_archives(batch_df, WORDS)
        write_table(unreadable_archives, f"{output}/quarantine/batch={batch_id}")
        increments = word_counts_table(spark, output).upsert(counts, batch_id)
        total_count_table(spark, output, WORDS).upsert(
            sum_counts(increments, WORDS), batch_id
        )

    return start_foreach_batch(archives, output, process_batch, interval)


def stream_archive_word_count(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Update the word counts from all available archives and return the stored counts."""
    output = resolve_output_folder(spark, output, "stream_archive_word_count")
    process_available_data(
        spark,
        inputs,
        "text_archives",
        output,
        partial(start_archive_word_count, output=output),
        inbox,
    )
    return word_counts_table(spark, output).read()


def start_file_bigram_count(
    corpus: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates each bigram's count and document frequency from incoming files."""
    spark = corpus.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = count_units_and_texts(batch_df, BIGRAMS).withColumnRenamed(
            "texts", "files"
        )
        increments = bigram_counts_table(spark, output).upsert(counts, batch_id)
        total_count_table(spark, output, BIGRAMS).upsert(
            sum_counts(increments, BIGRAMS), batch_id
        )

    return start_foreach_batch(corpus, output, process_batch, interval)


def stream_file_bigram_count(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Update the bigram counts from all available corpus files and return the stored counts."""
    output = resolve_output_folder(spark, output, "stream_file_bigram_count")
    process_available_data(
        spark,
        inputs,
        "corpus_files",
        output,
        partial(start_file_bigram_count, output=output),
        inbox,
    )
    return bigram_counts_table(spark, output).read()
