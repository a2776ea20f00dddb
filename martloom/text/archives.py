"""Text processing jobs for zip archives.

An archive's ``.txt`` members are concatenated without a separator, so words and bigrams can span
member boundaries. They never span archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import normalize_text, tokenize
from martloom.operators.joins import join_lookup
from martloom.operators.ranking import top_per_group
from martloom.sources.archives import extract_members, extract_passages
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import report, write_csv, write_table
from martloom.sources.workspace import materialize_lookup, resolve_output_folder
from martloom.text.counting import (
    BIGRAMS,
    WORDS,
    NgramUnit,
    merge_counts,
    count_with_side_outputs,
    explode_ngrams,
    sort_by_frequency,
    write_counts,
)

REPORTED_UNITS = 20


def count_passages(passages: DataFrame, unit: NgramUnit) -> tuple[DataFrame, DataFrame]:
    """Return n-gram counts for readable archives, and the ``archive_id`` and ``reason`` of unreadable ones.

    Each archive is opened once. Its first passage, usually the only one, is counted in the task that extracts it.
    Counting is far slower than extraction, so the remaining passages of a large archive are emitted as a side output
    and shuffled across all tasks to avoid skew.
    """
    is_side_output = F.expr("reason IS NOT NULL OR passage_no > 0")
    tagged_passages = passages.withColumn(
        "aside", F.when(is_side_output, F.struct(*passages.columns))
    )
    counts, side_outputs = count_with_side_outputs(
        _with_tokens(tagged_passages, unit, ~is_side_output), unit
    )
    remaining_passages = side_outputs.filter("reason IS NULL")
    if remaining_passages.count():
        ngrams = explode_ngrams(
            _with_tokens(remaining_passages, unit).select("tokens"),
            [unit.size],
            unit.column,
        ).dropna()
        counts = materialize_lookup(
            merge_counts(unit, counts, ngrams.withColumn("count", F.lit(1)))
        )
    return counts, side_outputs.filter("reason IS NOT NULL").select(
        "archive_id", "reason"
    )


def count_archives(archives: DataFrame, unit: NgramUnit) -> tuple[DataFrame, DataFrame]:
    """Extract passages from the archives and count their n-grams with ``count_passages``."""
    return count_passages(extract_passages(archives), unit)


def archive_word_count(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count tokens in the archives, and write the counts, total, top 20 words and skipped archives."""
    return _count_and_write(
        spark, inputs, resolve_output_folder(spark, output, "archive_word_count"), WORDS
    )


def archive_bigram_count(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count bigrams in the archives, and write the counts, total, top 20 bigrams and skipped archives."""
    return _count_and_write(
        spark,
        inputs,
        resolve_output_folder(spark, output, "archive_bigram_count"),
        BIGRAMS,
    )


def archive_keywords(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    places: int = REPORTED_UNITS,
    most_frequent_path: str | None = None,
) -> DataFrame:
    """Write and return each archive's top TF-IDF keywords and the most frequent words overall (null ``archive_id``).

    A word's ``score`` is its count in the archive times ``log(N / archives)``, where N is the number of readable
    archives. The overall ranking is written separately, by default to ``<output>/most_frequent``.
    """
    output = resolve_output_folder(spark, output, "archive_keywords")
    passages = _with_tokens(
        extract_passages(read_table(spark, inputs, "text_archives", spread=True)), WORDS
    )
    words = passages.select(
        "archive_id", "reason", F.explode_outer("tokens").alias("word")
    )
    counts = materialize_lookup(words.groupBy("archive_id", "reason", "word").count())
    skipped_archives = counts.filter("reason IS NOT NULL").select(
        "archive_id", "reason"
    )
    report(skipped_archives, "skipped archives", f"{output}/skipped_archives")

    term_frequencies = counts.filter("reason IS NULL").drop("reason")
    num_archives = term_frequencies.select("archive_id").distinct().count()
    word_stats = materialize_lookup(
        term_frequencies.groupBy("word").agg(
            F.sum("count").alias("count"), F.count("*").alias("archives")
        )
    )
    tfidf = join_lookup(
        term_frequencies.filter("word != ''"),
        word_stats.drop("count"),
        ["word"],
        "archive_id",
    )
    tfidf = tfidf.withColumn(
        "score", F.col("count") * F.log(num_archives / F.col("archives"))
    )
    columns = ["place", "word", "count", "archives"]
    keywords = top_per_group(
        tfidf, ["archive_id"], [F.round("score", 6).desc(), "word"], places
    )
    keywords = write_csv(
        keywords.select("archive_id", *columns, "score"), f"{output}/keywords"
    )
    top_words = top_per_group(word_stats, [], [F.desc("count"), "word"], places).select(
        *columns
    )
    top_words = write_csv(top_words, most_frequent_path or f"{output}/most_frequent")
    return keywords.unionByName(top_words, allowMissingColumns=True)


def archive_text_extract(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Extract the archives into a table of normalised text, with unreadable archives in a separate partition."""
    output = resolve_output_folder(spark, output, "archive_text_extract")
    members = extract_members(
        read_table(spark, inputs, "text_archives", spread=True)
    ).select(
        "archive_id",
        F.expr("coalesce(member_no, 0) AS member_no"),
        F.expr("IF(reason IS NULL, 'ok', 'unreadable') AS status"),
        "member_name",
        normalize_text("text").alias("text"),
        "reason",
    )
    table = write_table(members, f"{output}/texts", ["status"])
    unreadable_archives = table.filter("status = 'unreadable'").select(
        "archive_id", "reason"
    )
    report(unreadable_archives, "unreadable archives", f"{output}/quarantine")
    return table.drop("reason")


def _count_and_write(
    spark: SparkSession, inputs: Inputs, output: str, unit: NgramUnit
) -> DataFrame:
    counts, skipped_archives = count_archives(
        read_table(spark, inputs, "text_archives", spread=True), unit
    )
    top_ngrams = sort_by_frequency(counts, unit).limit(REPORTED_UNITS)
    return write_counts(
        counts,
        unit,
        output,
        most_frequent=top_ngrams,
        skipped_archives=skipped_archives,
    )


def _with_tokens(
    passages: DataFrame, unit: NgramUnit, condition: Column | bool = True
) -> DataFrame:
    """Tokenize passages matching ``condition``, keeping the overlap token for bigrams but dropping it for words."""
    tokenized_df = passages.withColumn("tokens", F.when(F.lit(condition), tokenize()))
    tokens_without_overlap = F.expr(
        "IF(passage_no > 0, slice(tokens, 2, size(tokens)), tokens)"
    )
    return (
        tokenized_df.withColumn("tokens", tokens_without_overlap)
        if unit == WORDS
        else tokenized_df
    )
