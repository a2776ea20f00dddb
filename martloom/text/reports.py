"""Reports on a corpus of files organized in folders. Each file is processed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.functions.text import tokenize
from martloom.operators.joins import join_lookup
from martloom.operators.ordered import with_running_totals
from martloom.operators.ranking import top_per_group
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.workspace import materialize, materialize_lookup
from martloom.text.counting import (
    BIGRAMS,
    WORDS,
    NgramUnit,
    count_units,
    sort_by_frequency,
    sum_counts,
    word_pairs,
)


def read_corpus(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the corpus files, partitioned across all cores."""
    return read_table(spark, inputs, "corpus_files", spread=True)


def get_top_units(counts_df: DataFrame, unit: NgramUnit, places: int) -> DataFrame:
    """Return the most frequent n-grams with their rank (``place``) and ``share`` of all occurrences."""
    counts_df = materialize(counts_df)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), unit.column))
    share = F.col("count") / sum_counts(counts_df, unit).scalar()
    top_df = sort_by_frequency(counts_df, unit).limit(places)
    return top_df.select(
        rank.alias("place"), unit.column, "count", share.alias("share")
    )


def top_words(
    spark: SparkSession, inputs: Inputs, *, places: int = 20, drop_empty: bool = False
) -> DataFrame:
    """Return the most frequent tokens in the corpus and their share of all tokens."""
    return get_top_units(
        count_units(read_corpus(spark, inputs), WORDS, drop_empty=drop_empty),
        WORDS,
        places,
    )


def top_bigrams(
    spark: SparkSession, inputs: Inputs, *, places: int = 20, drop_empty: bool = False
) -> DataFrame:
    """Return the most frequent bigrams in the corpus and their share of all bigrams."""
    return get_top_units(
        count_units(read_corpus(spark, inputs), BIGRAMS, drop_empty=drop_empty),
        BIGRAMS,
        places,
    )


def top_bigrams_by_folder(
    spark: SparkSession, inputs: Inputs, *, places: int = 20
) -> DataFrame:
    """Return the most frequent bigrams in each folder."""
    counts_df = count_units(read_corpus(spark, inputs), BIGRAMS, "folder")
    top_df = top_per_group(counts_df, ["folder"], [F.desc("count"), "bigram"], places)
    return top_df.select("folder", "place", "bigram", "count")


def compute_folder_totals(corpus_df: DataFrame) -> DataFrame:
    """Count files, tokens, distinct words and bigrams, per folder and overall (null folder)."""
    # Count each file once: at its first token, or at the null row emitted for a null text.
    word_counts_df = (
        corpus_df.select(
            "folder", F.posexplode_outer(tokenize()).alias("position", "word")
        )
        .groupBy("folder", "word")
        .agg(
            F.expr("count_if(position IS NULL OR position = 0) AS files"),
            F.expr("count(word) AS total_words"),
            F.expr("count_if(position > 0) AS total_bigrams"),
        )
    )
    sum_exprs = [F.sum(column).alias(column) for column in word_counts_df.columns[2:]]
    rollup_df = word_counts_df.groupingSets(
        [["folder", "word"], ["word"]], "folder", "word"
    ).agg(*sum_exprs)
    # Ensure the grand total row exists even for an empty corpus.
    zero_row_df = corpus_df.sparkSession.range(1).selectExpr("0L AS files")
    return (
        rollup_df.unionByName(zero_row_df, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.expr("sum(files) AS files"),
            F.expr("sum(total_words) AS total_words"),
            F.expr("sum(total_words) FILTER (WHERE word = '') AS empty_words"),
            F.expr("count_if(word != '') AS distinct_words"),
            F.expr("sum(total_bigrams) AS total_bigrams"),
        )
        .fillna(0)
    )


def folder_text_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the files, tokens, distinct words and bigrams per folder and for the whole corpus."""
    return compute_folder_totals(read_corpus(spark, inputs))


def compute_pair_stats(texts_df: DataFrame, least: int) -> DataFrame:
    """Compute ``count``, ``next_probability`` and ``lift`` for word pairs that occur at least ``least`` times.

    Less frequent pairs contribute to all totals but are filtered out before the joins.
    """
    counts_df = materialize(
        word_pairs(texts_df).groupBy("first_word", "second_word").count()
    )
    unpivoted_df = counts_df.selectExpr(
        "stack(2, first_word, count, 0L, second_word, 0L, count) AS (word, starts, ends)"
    )
    marginals_df = unpivoted_df.groupBy("word").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    marginals_df = materialize_lookup(marginals_df)
    total = marginals_df.agg(F.sum("starts")).scalar()
    starts_df = marginals_df.selectExpr("word AS first_word", "starts")
    ends_df = marginals_df.selectExpr("word AS second_word", "ends")
    pairs_df = join_lookup(
        counts_df.filter(F.col("count") >= least),
        starts_df,
        ["first_word"],
        "second_word",
    )
    return (
        join_lookup(pairs_df, ends_df, ["second_word"], "first_word")
        .withColumn("next_probability", F.expr("count / starts"))
        .withColumn(
            "lift", F.expr("double(count)") * total / F.expr("double(starts) * ends")
        )
        .drop("starts", "ends")
    )


def bigram_collocations(
    spark: SparkSession, inputs: Inputs, *, least: int = 5
) -> DataFrame:
    """Score word pairs by how much more often they co-occur than expected by chance."""
    pairs_df = compute_pair_stats(read_corpus(spark, inputs), least)
    return pairs_df.select(
        "first_word", "second_word", "count", "next_probability", "lift"
    )


def rank_vocabulary(texts_df: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the cumulative share of occurrences at each rank."""
    counts_df = materialize(count_units(texts_df, WORDS, drop_empty=True)).withColumn(
        "rarity", -F.col("count")
    )
    weights = {"word_rank": F.lit(1), "running_count": F.col("count")}
    ranked_df = with_running_totals(counts_df, [], ["rarity", "word"], weights)
    return ranked_df.selectExpr(
        "word", "count", *weights, "running_count / running_count_total AS coverage"
    )


def vocabulary_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the corpus vocabulary and report the cumulative text coverage at each rank."""
    return rank_vocabulary(read_corpus(spark, inputs))
