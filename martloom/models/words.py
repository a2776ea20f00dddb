"""Next-word prediction and word embeddings trained on the bigrams of a corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.neighbours import find_nearest_neighbours
from martloom.sources.inputs import Inputs
from martloom.sources.sinks import report, write_table
from martloom.sources.workspace import materialize, resolve_output_folder
from martloom.text.counting import word_pairs
from martloom.text.reports import compute_pair_stats, read_corpus


def predict_next_words(corpus: DataFrame, hold_out_every: int) -> DataFrame:
    """Predict each word's most frequent successor in the training files, and count hits in the held-out files.

    A file is held out if its id is a multiple of ``hold_out_every``. A word that starts no training bigram
    falls back to the most frequent successor overall.
    """
    split = corpus.withColumn("held_out", F.col("file_id") % hold_out_every == 0)
    bigram_counts = materialize(
        word_pairs(split, "held_out")
        .groupBy("first_word", "second_word")
        .agg(
            F.expr("count_if(NOT held_out) AS train"),
            F.expr("count_if(held_out) AS test"),
        )
    )
    successor_counts = (
        bigram_counts.where("train > 0")
        .groupBy("second_word")
        .agg(F.sum("train").alias("train"))
    )
    fallback_word = F.lit(
        successor_counts.agg(
            F.expr("min(struct(-train, second_word)).second_word")
        ).first()[0]
    )

    top_successor = F.expr(
        "min(struct(-train, second_word, test)) FILTER (WHERE train > 0)"
    )
    fallback_hits = F.sum(
        F.when(F.col("second_word") == fallback_word, F.col("test")).otherwise(0)
    )
    return bigram_counts.groupBy(F.col("first_word").alias("word")).agg(
        F.coalesce(top_successor["second_word"], fallback_word).alias("predicted_word"),
        F.sum("train").alias("train_pairs"),
        F.sum("test").alias("test_pairs"),
        F.coalesce(top_successor["test"], fallback_hits).alias("hits"),
    )


def next_word_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    hold_out_every: int = 10,
) -> DataFrame:
    """Train and save the next-word model, and report its accuracy on held-out files."""
    output = resolve_output_folder(spark, output, "next_word_model")
    model = write_table(
        predict_next_words(read_corpus(spark, inputs), hold_out_every),
        f"{output}/model",
    )
    accuracy = model.selectExpr(
        "sum(test_pairs) AS test_pairs",
        "sum(hits) AS hits",
        "try_divide(sum(hits), sum(test_pairs)) AS accuracy",
    )
    report(accuracy, "next words of held-out files", f"{output}/quality")
    return model


def build_word_vectors(corpus: DataFrame, dimensions: int) -> DataFrame:
    """Build a unit ``vector`` for every ``word`` that occurs in a bigram.

    A word's features are its left and right context words, each weighted by smoothed pointwise mutual
    information (PMI) and log frequency. Signed feature hashing projects these sparse features to short
    dense vectors that approximately preserve cosine similarity, so no vocabulary or weight matrix has to
    fit on one machine.
    """

    @F.pandas_udf("array<float>")
    def to_unit_vector(indices: pd.Series, weights: pd.Series) -> pd.Series:
        matrix = np.zeros((len(indices), dimensions))
        matrix[
            np.arange(len(indices)).repeat(indices.map(len)), np.concatenate(indices)
        ] = np.concatenate(weights)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return pd.Series(
            list((matrix / np.where(norms > 0, norms, 1)).astype(np.float32))
        )

    contexts_sql = (
        "stack(2, first_word, xxhash64('before', second_word), second_word, xxhash64('after', first_word))"
        " AS (word, context)"
    )
    hashed_features = (
        compute_pair_stats(corpus, 1)
        .selectExpr("log1p(lift) * log1p(count) AS weight", contexts_sql)
        .groupBy("word", F.pmod("context", F.lit(dimensions)).alias("slot"))
        .agg(F.expr("sum(IF(context < 0, -weight, weight)) AS weight"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("slot", "weight")).alias("profile"))
    )
    return hashed_features.select(
        "word", to_unit_vector("profile.slot", "profile.weight").alias("vector")
    )


def similar_words(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    places: int = 5,
    dimensions: int = 256,
    recall: float = 0.95,
) -> DataFrame:
    """Build and save word vectors, and return each word's nearest neighbours with their cosine similarity.

    ``recall`` is the target recall of the approximate search. The measured recall is reported.
    """
    output = resolve_output_folder(spark, output, "similar_words")
    vectors = write_table(
        build_word_vectors(read_corpus(spark, inputs), dimensions), f"{output}/vectors"
    )
    neighbours, measured_recall = find_nearest_neighbours(
        vectors.withColumnRenamed("word", "id"), places, recall=recall
    )
    report(
        spark.range(1).select(F.lit(measured_recall).alias("recall")),
        "nearest words found",
        f"{output}/quality",
    )
    return neighbours.toDF("word", "place", "similar_word", "similarity")
