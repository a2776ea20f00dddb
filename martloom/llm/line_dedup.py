"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, notices and licences."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import (
    quoted_col,
    sanitized_text_col,
    temp_column_name,
    with_derived_columns,
    join_results,
)
from martloom.operators.groups import compute_group_stats, join_group_stats
from martloom.sources.workspace import materialize_lookup


def drop_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents and add ``n_lines`` and ``n_dropped`` columns.

    Texts are split on ``\\n``. Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_length`` after trimming are always kept. Retained lines keep their order and original text.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines are all dropped. Rows
    with the same id count as one document, and rows with a null id count as one per distinct text. No rows are dropped.
    Existing columns with the output names are overwritten.

    Counting shuffles 128-bit line hashes instead of the lines. Texts are shuffled at most once, to join them with the
    positions of the lines to drop.
    """
    text = sanitized_text_col(text_column)
    join_keys = {"id": quoted_col(id_column), "version": F.xxhash64(text)}
    lines_df = documents.select(
        *[expr.alias(name) for name, expr in join_keys.items()], text.alias("text")
    )
    lines_df = lines_df.select(
        *join_keys, F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    lines_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(string.whitespace))
    ).filter(F.length("line") >= min_length)
    lines_df = materialize_lookup(
        lines_df.withColumn("line", F.unhex(F.md5(_ascii_lower(F.col("line")))))
    )

    document_key = F.struct("id", F.when(F.col("id").isNull(), F.col("version")))
    doc_counts_df = compute_group_stats(
        lines_df, ["line"], "id", F.count_distinct(document_key).alias("documents")
    )
    common_lines_df = join_group_stats(
        lines_df,
        doc_counts_df.filter(F.col("documents") >= min_documents),
        ["line"],
        "id",
    )
    result_column = temp_column_name()
    positions_df = common_lines_df.groupBy(*join_keys).agg(
        F.collect_set("place").alias("places")
    )

    def build_output_columns(all_lines: Column) -> dict[str, Column]:
        dropped_positions = F.coalesce(F.col(result_column)["places"], F.array())
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_positions
        )
        return {
            text_column: F.array_join(
                F.transform(retained_positions, lambda pos: all_lines[pos]), "\n"
            ),
            "n_lines": F.size(all_lines).cast("bigint"),
            "n_dropped": F.size(dropped_positions).cast("bigint"),
        }

    return with_derived_columns(
        join_results(documents, positions_df, result_column, **join_keys),
        F.split(text, "\n"),
        build_output_columns,
    ).drop(result_column)


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate`` but also lowercases accented letters, so it is only used on ASCII lines.
    """
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )
