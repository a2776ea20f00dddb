"""Read zip archives of text files as DataFrames.

Each task extracts the archives in its own partition. Extraction is all-or-nothing: an archive that is null,
truncated, or has a corrupt or non-UTF-8 text member yields a single error row with the ``reason``. Only
members named ``*.txt`` are read, so nested zips are not extracted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from martloom.sources import unzip

# Serialize the module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(unzip)

PASSAGE_CHARACTERS = 2**20


def extract_members(archives: DataFrame) -> DataFrame:
    """Return one row per text member: ``archive_id, reason, member_no, member_name, text``."""
    return _unpack(
        archives, unzip.member_rows, member_no=pa.int32(), member_name=pa.string()
    )


def extract_passages(
    archives: DataFrame, length: int = PASSAGE_CHARACTERS
) -> DataFrame:
    """Return the concatenated text of each archive's members: ``archive_id, reason, passage_no, text``.

    A large archive is chunked into multiple rows, each overlapping the previous one by a token.
    """
    return _unpack(
        archives, partial(unzip.passage_rows, length=length), passage_no=pa.int32()
    )


def _unpack(
    archives: DataFrame, to_rows: Callable, **extra_columns: pa.DataType
) -> DataFrame:
    schema = pa.schema(
        {
            "archive_id": pa.int64(),
            "reason": pa.string(),
            **extra_columns,
            "text": pa.string(),
        }
    )
    unpack_partition = partial(unzip.unpack, to_rows=to_rows, schema=schema)
    return archives.select("archive_id", "zip_bytes").mapInArrow(
        unpack_partition, from_arrow_schema(schema)
    )
