"""Word and bigram counts over files treated as one continuous text, ordered by ``file_id``.

The full text is never materialized. Inner tokens are counted in the task that reads the file. That leaves one
boundary token (``seam``) between consecutive files that contain a space, merged from the end of the first,
any intervening files without a space, and the start of the second. Only the ends of each file are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import tokenize
from martloom.operators.ordered import with_running_totals
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.workspace import materialize, resolve_output_folder
from martloom.text.counting import (
    BIGRAMS,
    WORDS,
    NgramUnit,
    merge_counts,
    count_with_side_outputs,
    write_counts,
)


def compute_inner_counts_and_ends(
    corpus: DataFrame, unit: NgramUnit
) -> tuple[DataFrame, DataFrame]:
    """Count the n-grams strictly inside the files and extract the tokens at both ends of each file, in one pass."""
    file_ends = F.struct(
        "file_id",
        F.expr("int(size(tokens) > 1) AS has_space"),
        F.expr("get(tokens, 0) AS head"),
        F.expr("get(tokens, size(tokens) - 1) AS tail"),
        F.expr("IF(size(tokens) > 2, tokens[1], NULL) AS after"),
        F.expr("IF(size(tokens) > 2, tokens[size(tokens) - 2], NULL) AS before"),
    )
    inner_tokens = F.expr("slice(tokens, 2, greatest(size(tokens) - 2, 0)) AS tokens")
    return count_with_side_outputs(
        corpus.select("file_id", tokenize().alias("tokens")).select(
            file_ends.alias("aside"), inner_tokens
        ),
        unit,
    )


def merge_boundary_tokens(file_ends: DataFrame) -> DataFrame:
    """Merge the fragments at each boundary into a ``word``, with the inner tokens ``before`` and ``after`` it.

    ``seam`` is the 0-based boundary index. Neighbours are null at the corpus ends and between adjacent boundary tokens.
    """
    # Skip files that contribute no characters, so the number of fragments per boundary is bounded by the word length.
    file_ends = materialize(file_ends).filter("has_space = 1 OR head != ''")
    indexed_ends = with_running_totals(
        file_ends, [], ["file_id"], {"opened": F.col("has_space")}
    )
    head_sql = "struct(opened - has_space AS seam, head AS piece, string(NULL) AS before, after)"
    tail_sql = "struct(opened AS seam, tail AS piece, before, string(NULL) AS after)"
    fragments = indexed_ends.selectExpr(
        "file_id", f"inline(slice(array({head_sql}, {tail_sql}), 1, 1 + has_space))"
    )
    initial_fragment = file_ends.sparkSession.range(1).selectExpr(
        "0L AS seam", "'' AS piece"
    )
    return (
        fragments.unionByName(initial_fragment, allowMissingColumns=True)
        .groupBy("seam")
        .agg(
            F.expr(
                "concat_ws('', sort_array(collect_list(struct(file_id, piece))).piece)"
            ).alias("word"),
            F.max("before").alias("before"),
            F.max("after").alias("after"),
        )
    )


def count_across_files(corpus: DataFrame, unit: NgramUnit) -> DataFrame:
    """Count every word or bigram in the corpus, including those that span file boundaries."""
    inner_counts, file_ends = compute_inner_counts_and_ends(corpus, unit)
    boundary_ngrams = (
        merge_boundary_tokens(file_ends).select("word")
        if unit == WORDS
        else _boundary_bigrams(materialize(merge_boundary_tokens(file_ends)))
    )
    return merge_counts(
        unit, inner_counts, boundary_ngrams.dropna().withColumn("count", F.lit(1))
    )


def corpus_word_count(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count tokens in the concatenated corpus, and write the counts and total."""
    return _count_and_write(
        spark, inputs, resolve_output_folder(spark, output, "corpus_word_count"), WORDS
    )


def corpus_bigram_count(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count bigrams in the concatenated corpus, and write the counts and total."""
    return _count_and_write(
        spark,
        inputs,
        resolve_output_folder(spark, output, "corpus_bigram_count"),
        BIGRAMS,
    )


def _boundary_bigrams(boundary_tokens: DataFrame) -> DataFrame:
    next_tokens = boundary_tokens.selectExpr("seam - 1 AS seam", "word AS next_word")
    bigrams_sql = "array(concat(before, ' ', word), concat(word, ' ', coalesce(after, next_word)))"
    return boundary_tokens.join(next_tokens, "seam", "left").selectExpr(
        f"explode({bigrams_sql}) AS bigram"
    )


def _count_and_write(
    spark: SparkSession, inputs: Inputs, output: str, unit: NgramUnit
) -> DataFrame:
    corpus = read_table(spark, inputs, "corpus_files", spread=True)
    return write_counts(materialize(count_across_files(corpus, unit)), unit, output)
