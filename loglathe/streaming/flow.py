"""Helpers for running checkpointed streaming queries.

Spark logs a batch's offsets before running it and commits the batch only after the sink succeeds.
A query restarted with the same ``progress`` directory therefore replays at most its last batch, with
the same label, which is what gives every sink in this package exactly-once semantics.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loglathe.plans.reuse import persisted
from loglathe.plans.settings import session_settings
from loglathe.sinks.files import FORMAT_OPTIONS, PARQUET_SETTINGS
from loglathe.storage.paths import SharedPath

# Defaults for streaming queries. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Keep state on executor disks instead of the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No query here waits for a watermark to emit rows, so state eviction can wait for the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Without this, a Python source restarted after a crash would only replay its last batch and stop.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
    **PARQUET_SETTINGS,
}
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Pace:
    """Trigger and per-batch input limits for a streaming query.

    By default the query processes all available data and stops. With ``follow`` it triggers a batch at
    the interval given by ``every`` until stopped. ``max_files``, if set, overrides ``max_bytes``.
    """

    follow: bool = False
    every: str = "30 seconds"
    max_bytes: int | None = 256 << 30
    max_files: int | None = None


AVAILABLE_NOW = Pace()
LOW_LATENCY = Pace(follow=True, every="0 seconds", max_bytes=None)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Its ``label`` is stable across retries and unique across queries."""

    rows: DataFrame
    number: int
    label: str


def read_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType | str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream existing and new Parquet files under ``source_path``, recursively."""
    # By default Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    elif pace.max_bytes:
        reader = reader.option("maxBytesPerTrigger", pace.max_bytes)
    if (path := SharedPath(spark, source_path)).is_file():
        # Spark can stream from a single file only if its path is a glob pattern.
        directory, _, name = path.uri.rpartition("/")
        source_path = f"{directory}/{{{name}}}"
    return reader.parquet(source_path)


def _checkpoint_path(spark: SparkSession, progress: str) -> SharedPath:
    return SharedPath(spark, progress) / "checkpoint"


def has_state(spark: SparkSession, progress: str) -> bool:
    """Return whether a started query is stateful. Spark creates the state directory while planning the first batch."""
    return (_checkpoint_path(spark, progress) / "state").exists()


@contextmanager
def running(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> Iterator[StreamingQuery]:
    """Start a query from the checkpoint under ``progress``, and stop it when the context exits."""
    trigger_options = (
        {"processingTime": pace.every} if pace.follow else {"availableNow": True}
    )
    settings = {
        name: spark.conf.get(name, default) for name, default in STREAM_DEFAULTS.items()
    }
    with session_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", _checkpoint_path(spark, progress).uri)
            .trigger(**trigger_options)
            .start()
        )
        try:
            yield query
        finally:
            query.stop()


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress: str,
    pace: Pace,
    stepwise: bool,
) -> StreamingQuery:
    """Run a streaming query to completion.

    With the available-now trigger, Spark requests a Python source's latest offset only once. A
    rate-limited (``stepwise``) source is instead polled until it has no more data.
    """
    should_poll = stepwise and not pace.follow
    with running(
        spark, writer, progress, LOW_LATENCY if should_poll else pace
    ) as query:
        if should_poll:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    return query


def write_stream_to_files(
    stream: DataFrame,
    output_path: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    stepwise: bool = False,
) -> StreamingQuery:
    """Append a stream to files, and return the query once it has terminated.

    Spark's file sink logs the files of each committed batch, and Spark's readers ignore all other files.
    """
    writer = stream.writeStream.format(file_format).options(
        path=output_path, **FORMAT_OPTIONS.get(file_format, {})
    )
    return _run_query(
        stream.sparkSession, writer.partitionBy(*partition_by), progress, pace, stepwise
    )


def build_batch_writer(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    progress: str,
    output_mode: str = "append",
    lazy: bool = False,
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that computes and caches each batch, and calls ``handler`` if it is non-empty.

    With ``lazy``, every batch is passed on unevaluated and may be empty. ``handler`` must then
    cache anything it reads more than once, and consume the whole batch if the query is stateful.
    """
    spark = stream.sparkSession
    # Spark disables AQE for stateful streams, but the handler runs ordinary batch jobs.
    aqe_settings = {AQE_ENABLED_KEY: spark.conf.get(AQE_ENABLED_KEY)}

    @cache
    def get_query_id() -> str:
        return json.loads((_checkpoint_path(spark, progress) / "metadata").read_text())[
            "id"
        ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates the whole batch, which stateful operators require even if the handler skips it.
        with nullcontext() if lazy else persisted(batch_df), session_settings(
            batch_df.sparkSession, aqe_settings
        ):
            if lazy or batch_df.count():
                handler(
                    MicroBatch(batch_df, batch_id, f"{get_query_id()}-{batch_id:010d}")
                )

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    progress: str,
    pace: Pace = AVAILABLE_NOW,
    output_mode: str = "append",
    stepwise: bool = False,
    lazy: bool = False,
) -> None:
    """Process each micro-batch with ``handler``, which must be idempotent because the last batch may be replayed."""
    _run_query(
        stream.sparkSession,
        build_batch_writer(stream, handler, progress, output_mode, lazy),
        progress,
        pace,
        stepwise,
    )
