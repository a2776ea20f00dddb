"""Approximate statistics for corpora whose bigram table is too large to store. Only sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import bigrams, sliding_windows, words
from martloom.operators.sketches import SKETCH_BITS, find_frequent_values
from martloom.sources.inputs import Inputs
from martloom.text.reports import read_corpus

_COUNTERS_PER_FREQUENT_BIGRAM = 10


def estimate_vocabulary_sizes(corpus_df: DataFrame) -> DataFrame:
    """Return the exact word count and approximate distinct words and pairs, per folder and overall (null folder)."""
    folder_sketches_df = (
        corpus_df.select("folder", words().alias("words"))
        .select(
            "folder",
            F.inline_outer(sliding_windows("words", 1)).alias("word", "next_word"),
        )
        .groupBy("folder")
        .agg(
            F.count("word").alias("word_count"),
            F.hll_sketch_agg("word", SKETCH_BITS).alias("words"),
            F.hll_sketch_agg(F.expr("concat(word, ' ', next_word)"), SKETCH_BITS).alias(
                "pairs"
            ),
        )
    )
    # Ensure the grand total row exists even for an empty corpus.
    zero_row_df = corpus_df.sparkSession.range(1).selectExpr("0L AS word_count")
    return (
        folder_sketches_df.withColumn("folder", F.expr("explode(array(folder, NULL))"))
        .unionByName(zero_row_df, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.sum("word_count").alias("word_count"),
            F.hll_sketch_estimate(F.hll_union_agg("words")).alias("distinct_words"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("distinct_pairs"),
        )
    )


def approx_vocabulary_size(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct words and word pairs per folder and for the whole corpus."""
    return estimate_vocabulary_sizes(read_corpus(spark, inputs))


def find_frequent_bigrams(texts_df: DataFrame, one_in: int) -> DataFrame:
    """Find bigrams with a relative frequency of at least ``1 / one_in``, accurate to a tenth of that threshold."""
    pairs_df = texts_df.select(words().alias("words")).select(
        bigrams("words").alias("pairs")
    )
    num_counters = one_in * _COUNTERS_PER_FREQUENT_BIGRAM
    return find_frequent_values(pairs_df, one_in, num_counters).withColumnRenamed(
        "value", "bigram"
    )


def approx_frequent_bigrams(
    spark: SparkSession, inputs: Inputs, *, one_in: int = 1000
) -> DataFrame:
    """Find the most frequent word pairs in a single pass with a fixed number of counters per task."""
    return find_frequent_bigrams(read_corpus(spark, inputs), one_in)
