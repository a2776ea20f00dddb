"""Spark session setup with the settings the jobs are tuned for, and a helper to run actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # A long-running stream would otherwise leave a checkpoint behind for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no classes to their session, so an isolated class loader would only slow down codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark caches 100 generated classes by default. A multi-job run needs more and would keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Applied only when not already set by the cluster or the caller.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

_MAX_THREADS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    name: str = "martloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool. Threads inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
