"""Word and n-gram counts that never cross document boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import tokenize
from martloom.operators.shuffles import estimate_task_count
from martloom.sources.inputs import Inputs, read_table
from martloom.text.counting import WORDS, count_units_and_texts, explode_ngrams
from martloom.text.tallies import count_values

# Each task aggregates about as many n-grams as there are words in this much text, so that they fit in memory.
TEXT_BYTES_PER_TASK = 12 * 2**20


def document_word_count(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the total count and document frequency of each token."""
    documents_df = read_table(spark, inputs, "documents", spread=True)
    return count_units_and_texts(documents_df, WORDS).withColumnRenamed(
        "texts", "document_count"
    )


def count_ngrams(texts_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count every ``ngram`` of each size ``n`` in one pass, after estimating the task count from the text size."""
    ngrams_df = explode_ngrams(
        texts_df.select(tokenize().alias("tokens")), sizes, "ngram"
    ).filter("ngram IS NOT NULL")
    # Tokens contain no spaces, so the size can be derived from the n-gram instead of being shuffled with it.
    size_expr = "octet_length(ngram) - octet_length(replace(ngram, ' ')) + 1 AS n"
    num_tasks = estimate_task_count(
        texts_df,
        F.octet_length("text").cast("bigint") * len(set(sizes)),
        TEXT_BYTES_PER_TASK,
    )
    return count_values(ngrams_df, "ngram", num_tasks).selectExpr(
        size_expr, "ngram", "count"
    )


def document_ngram_count(
    spark: SparkSession, inputs: Inputs, *, sizes: Sequence[int] = (2, 3)
) -> DataFrame:
    """Count the n-grams of the given sizes in the documents."""
    return count_ngrams(read_table(spark, inputs, "documents", spread=True), sizes)
