"""Count tokens and n-grams within text boundaries, and write the counts with their total."""

from __future__ import annotations

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.text import bigrams, tokenize, sliding_windows, words
from martloom.session import run_in_parallel
from martloom.sources.sinks import report, write_csv
from martloom.sources.workspace import materialize


@dataclass(frozen=True)
class NgramUnit:
    """An n-gram size in tokens, with the output column and folder names for its counts and total."""

    size: int
    column: str
    total_column: str
    total_folder: str


WORDS = NgramUnit(1, "word", "total_words", "total_words")
BIGRAMS = NgramUnit(2, "bigram", "total", "total_bigrams")


def explode_ngrams(
    tokenized_df: DataFrame, sizes: Collection[int], output_column: str
) -> DataFrame:
    """Explode the ``tokens`` array into one row per n-gram of the given sizes, stored in ``output_column``.

    N-grams that extend past the end of the array are null, so every input row yields at least one row. Tokens are
    concatenated after the explode, which uses codegen and is five times faster than a lambda over the array.
    """
    if not sizes or min(sizes) < 1:
        raise ValueError(f"n-gram sizes must be at least 1, not {list(sizes)}")
    other_columns = [column for column in tokenized_df.columns if column != "tokens"]
    windows_df = tokenized_df.select(
        *other_columns, F.inline_outer(sliding_windows("tokens", max(sizes) - 1))
    )
    ngram_exprs = [
        " || ' ' || ".join(f"w{offset}" for offset in range(size))
        for size in sorted(set(sizes))
    ]
    return windows_df.selectExpr(
        *other_columns,
        f"stack({len(ngram_exprs)}, {', '.join(ngram_exprs)}) AS {output_column}",
    )


def count_with_side_outputs(
    tokenized_df: DataFrame, unit: NgramUnit
) -> tuple[DataFrame, DataFrame]:
    """Return the n-gram counts of ``tokens`` and the fields of each non-null ``aside``, in a single pass.

    Producing two outputs would normally require scanning the input twice or persisting it. Instead, ``aside`` is
    serialized to JSON, which cannot collide with a cleaned token, and goes through the same aggregation in place
    of the row's trailing null n-grams.
    """
    overruns_expr = (
        f"least(coalesce(array_size(tokens), 0) + 1, {unit.size}) AS overruns"
    )
    packed_df = tokenized_df.selectExpr(
        f"IF(aside IS NULL, NULL, struct(aside, {overruns_expr})) AS packed", "tokens"
    )
    serialized_df = packed_df.selectExpr(
        "to_json(packed) AS packed", "array_append(tokens, NULL) AS tokens"
    )
    group_key = F.coalesce(unit.column, "packed").alias(unit.column)
    counts_df = materialize(
        explode_ngrams(serialized_df, [unit.size], unit.column)
        .groupBy(group_key)
        .count()
    )

    is_side_output = F.col(unit.column).startswith("{")
    side_output_df = counts_df.filter(is_side_output).withColumn(
        "packed", F.from_json(unit.column, packed_df.schema["packed"].dataType)
    )
    return counts_df.filter(~is_side_output), side_output_df.selectExpr(
        "inline(array_repeat(packed.aside, int(count / packed.overruns)))"
    )


def merge_counts(unit: NgramUnit, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two count DataFrames by summing the counts per n-gram."""
    return (
        left_df.unionByName(right_df)
        .groupBy(unit.column)
        .agg(F.sum("count").alias("count"))
    )


def explode_occurrences(
    texts_df: DataFrame, unit: NgramUnit, *keep_columns: str, drop_empty: bool = False
) -> DataFrame:
    """Return one row per n-gram occurrence in ``text``, with ``keep_columns``. N-grams never span texts."""
    tokenized_df = texts_df.select(
        *keep_columns, (words() if drop_empty else tokenize()).alias("tokens")
    )
    return explode_ngrams(tokenized_df, [unit.size], unit.column).filter(
        F.isnotnull(unit.column)
    )


def count_units(
    texts_df: DataFrame, unit: NgramUnit, *group_columns: str, drop_empty: bool = False
) -> DataFrame:
    """Count each word or bigram, grouped by ``group_columns``."""
    return (
        explode_occurrences(texts_df, unit, *group_columns, drop_empty=drop_empty)
        .groupBy(*group_columns, unit.column)
        .count()
    )


def count_units_and_texts(texts_df: DataFrame, unit: NgramUnit) -> DataFrame:
    """Return the ``count`` and document frequency (``texts``) of each word or bigram.

    N-grams are deduplicated within each row, which avoids shuffling text ids.
    """
    return (
        texts_df.select(tokenize().alias("units"))
        .select(bigrams("units").alias("units") if unit == BIGRAMS else "units")
        .selectExpr(
            "size(units) AS size",
            f"posexplode(concat(units, array_distinct(units))) AS (pos, {unit.column})",
        )
        .groupBy(unit.column)
        .agg(
            F.expr("count_if(pos < size) AS count"),
            F.expr("count_if(pos >= size) AS texts"),
        )
    )


def word_pairs(texts_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per pair of adjacent words, as ``first_word`` and ``second_word``. Empty tokens are skipped."""
    pairs_df = texts_df.select(*keep_columns, words().alias("words")).select(
        *keep_columns, F.inline(sliding_windows("words", 1))
    )
    return pairs_df.toDF(*keep_columns, "first_word", "second_word").filter(
        "second_word IS NOT NULL"
    )


def sort_by_frequency(counts_df: DataFrame, unit: NgramUnit) -> DataFrame:
    """Sort by descending count. The tie-breaker also avoids partition skew from the many n-grams that occur once."""
    return counts_df.orderBy(F.desc("count"), unit.column)


def sum_counts(counts_df: DataFrame, unit: NgramUnit) -> DataFrame:
    """Return the sum of all counts as a single row."""
    return counts_df.agg(F.expr("coalesce(sum(count), 0)").alias(unit.total_column))


def write_counts(
    counts_df: DataFrame, unit: NgramUnit, output: str, **reports: DataFrame
) -> DataFrame:
    """Write the counts in descending order, their total and any ``reports`` in parallel, as CSV with headers.

    ``counts_df`` is read several times.
    """
    summaries = {unit.total_folder: sum_counts(counts_df, unit), **reports}
    writes = [
        partial(report, df, name.replace("_", " "), f"{output}/{name}")
        for name, df in summaries.items()
    ]
    writes.append(
        partial(write_csv, sort_by_frequency(counts_df, unit), f"{output}/counts")
    )
    run_in_parallel(counts_df.sparkSession, operator.call, writes)
    return counts_df
