"""Schemas and reader for the standard corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.sources.inputs import Inputs, read_table

CORPUS_COLUMNS: dict[str, dict[str, str]] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def read_corpus_table(
    spark: SparkSession, inputs: Inputs, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a corpus table from any source that ``read_table`` supports.

    Corpus rows are large, and the JVM and Python each hold several copies of a batch. To limit memory use, this lowers
    the maximum Arrow batch size in bytes from Spark's default, unless the session has already set it.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
    return read_table(spark, inputs, name, spread=spread, columns=CORPUS_COLUMNS[name])
