"""Start streaming queries and run them over all available data in an inbox or a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martloom.sources import files
from martloom.sources.inputs import Inputs, read_stream
from martloom.streaming.replay import LEDGER_FOLDER, replay_as_stream

# Number of state partitions for a new stream; it cannot be changed later. Falls back to the session's shuffle
# partitions if explicitly configured, and otherwise to a default suited to a small cluster.
PARTITIONS_SETTING = "spark.martloom.streaming.partitions"

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_DEFAULT_PARTITIONS = "32"
_CHECKPOINT_FOLDER = "checkpoint"
# State is never evicted and would outgrow the heap, so keep it in RocksDB and upload only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

StartQueryFn = Callable[[DataFrame], StreamingQuery]


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent per batch id.

    The query stops after processing all available data, unless a trigger ``interval`` such as ``"5 minutes"`` is set.
    """
    spark = stream.sparkSession
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    shuffle_partitions = spark.conf.get(_SHUFFLE_SETTING, _DEFAULT_PARTITIONS)
    settings[_SHUFFLE_SETTING] = spark.conf.get(PARTITIONS_SETTING, shuffle_partitions)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _session_settings(spark, settings):
        return writer.option(
            "checkpointLocation", f"{output}/{_CHECKPOINT_FOLDER}"
        ).start()


def process_available_data(
    spark: SparkSession,
    inputs: Inputs,
    table_name: str,
    output: str,
    start_query: StartQueryFn,
    inbox: str | None,
) -> None:
    """Run a streaming query over new files in ``inbox``, or over new data in ``table_name`` if no inbox is given."""
    was_replayed = files.exists(spark, f"{output}/{LEDGER_FOLDER}")
    if files.exists(spark, f"{output}/{_CHECKPOINT_FOLDER}") and was_replayed == bool(
        inbox
    ):
        raise FileExistsError(
            f"{output} holds a stream from another source; going on would count rows twice"
        )
    start_query(
        read_stream(spark, inbox, table_name)
        if inbox
        else replay_as_stream(spark, inputs, table_name, output)
    ).awaitTermination()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
