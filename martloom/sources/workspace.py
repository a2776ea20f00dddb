"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. If none is configured, only a
local session falls back to a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return the job's output path, defaulting to a unique path under the shared folder."""
    if output is None:
        return f"{get_shared_folder(spark)}/martloom/{job_name}-{uuid.uuid4().hex}"
    output_path = str(output).rstrip("/")
    if not output_path:
        raise ValueError(f"{output!r} cannot hold the output of {job_name}")
    return output_path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join as a temporary Parquet table.

    A checkpoint inherits its plan's size estimate, whereas a table reports its actual size. Spark can
    then broadcast it if it is below ``spark.sql.autoBroadcastJoinThreshold``, before shuffling the other
    side, and falls back to a shuffle join otherwise. The table is kept for the lifetime of the application.
    """
    spark = rows.sparkSession
    path = (
        files.create_temp_folder(spark, f"{get_shared_folder(spark)}/martloom")
        + "/rows"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
