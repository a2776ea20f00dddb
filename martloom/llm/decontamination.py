"""Detect and remove documents that contain exact or approximate matches of benchmark items or their excerpts."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import (
    quoted_col,
    sanitized_text_col,
    temp_column_name,
    join_results,
)
from martloom.llm.leak_search import ItemIndex, Tolerance
from martloom.sources.workspace import materialize_lookup

log = logging.getLogger(__name__)

# Bytes of benchmark text to index and send to the tasks per pass. The index can be up to 100 times this size.
INDEX_BYTES = 2**20

_BYTES_PER_ITEM = 50
_PASSAGE_SCHEMA = "excerpt boolean, edits bigint, first_word bigint, end_word bigint"


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    tolerance: Tolerance = Tolerance(),
    index_bytes: int = INDEX_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Search each document's full text for benchmark items and add ``leaks`` and ``contaminated`` columns.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak holds the ``item_id``, whether only an
    ``excerpt`` matched, and the ``edits``, ``first_word`` and exclusive ``end_word`` of the closest passage. Matching
    ignores case and punctuation. Hashing only generates candidates; every leak is verified by exact edit distance.

    Null and empty texts are never flagged, and items that are null or too short never match. Ties go to the earliest
    passage. Duplicate documents are preserved, duplicate items are deduplicated, and null ids are treated as regular
    ids. Existing columns with the output names are overwritten.

    The search does not shuffle document text. A benchmark larger than ``index_bytes`` is split into shards, each of
    which takes one pass over the documents.
    """
    result_column = temp_column_name()
    joined_df = _with_leaks(
        documents,
        benchmark,
        result_column,
        tolerance,
        index_bytes,
        quoted_col(id_column),
        sanitized_text_col(text_column),
    )
    flags = {
        "contaminated": F.col(result_column).isNotNull(),
        "leaks": F.coalesce(F.col(result_column)["leaks"], F.array()),
    }
    return joined_df.withColumns(flags).drop(result_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    tolerance: Tolerance = Tolerance(),
    index_bytes: int = INDEX_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    result_column = temp_column_name()
    joined_df = _with_leaks(
        documents,
        benchmark,
        result_column,
        tolerance,
        index_bytes,
        quoted_col(id_column),
        sanitized_text_col(text_column),
    )
    return joined_df.filter(F.col(result_column).isNull()).drop(result_column)


def _with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    result_column: str,
    tolerance: Tolerance,
    index_bytes: int,
    doc_id: Column,
    text: Column,
) -> DataFrame:
    join_keys = {"id": doc_id, "version": F.xxhash64(text)}
    texts_df = documents.select(
        *[expr.alias(field) for field, expr in join_keys.items()], text.alias("text")
    )
    items_df = benchmark.select(
        "item_id", sanitized_text_col("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    leaks_df = reduce(
        DataFrame.union,
        (
            _search(texts_df, items_df.filter(shard == shard_id), tolerance)
            for shard_id in range(num_shards)
        ),
    )
    sorted_leaks = F.array_sort(
        F.collect_set(F.struct("item_id", "excerpt", "edits", "first_word", "end_word"))
    ).alias("leaks")
    return join_results(
        documents,
        leaks_df.groupBy(*join_keys).agg(sorted_leaks),
        result_column,
        **join_keys,
    )


def _search(
    texts_df: DataFrame, items_df: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Search all texts for the items of one benchmark shard in a single pass."""
    items_table = items_df.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    index = ItemIndex.build(items_table["text"].combine_chunks(), tolerance)
    if index.recall < tolerance.recall:
        log.warning(
            "passages with all allowed edits are found with a recall of only %.3f",
            index.recall,
        )
    id_type = texts_df.schema["id"].dataType.simpleString()
    item_id_type = items_df.schema["item_id"].dataType.simpleString()
    schema = f"id {id_type}, version bigint, item_id {item_id_type}, {_PASSAGE_SCHEMA}"
    search_fn = partial(
        _search_batches, index=index, item_ids=items_table["item_id"].combine_chunks()
    )
    return materialize_lookup(texts_df.mapInArrow(search_fn, schema))


def _search_batches(
    batches: Iterable[pa.RecordBatch], index: ItemIndex, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = index.search(batch["text"])
        row_indices, item_indices, is_excerpt, edits, first_word, end_word = (
            np.array(matches, np.int64).reshape(-1, 6).T
        )
        key_columns = {
            field: batch[field].take(row_indices) for field in ("id", "version")
        }
        passage_columns = {
            "excerpt": is_excerpt > 0,
            "edits": edits,
            "first_word": first_word,
            "end_word": end_word,
        }
        yield pa.record_batch(
            {**key_columns, "item_id": item_ids.take(item_indices), **passage_columns}
        )
