"""Event delivery: fan-out to multiple sinks, rule-based routing and failover to a backup table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from loglathe.functions.events import with_headers
from loglathe.plans.reuse import persisted
from loglathe.streaming.flow import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    for_each_batch,
    has_state,
)
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

# JVM storage and connection errors that may be transient. Any other error is treated as a bug in the job.
OUTAGE_EXCEPTIONS = {
    "java.io.IOException",
    "java.sql.SQLNonTransientConnectionException",
    "java.sql.SQLRecoverableException",
    "java.sql.SQLTransientException",
}

Sink = Callable[[DataFrame, str], object]
"""An idempotent writer: stores rows under a batch label and skips labels it has already written."""


def fan_in(**event_streams: DataFrame) -> DataFrame:
    """Union event streams, recording each event's stream name in its 'origin' header."""
    tagged_dfs = (
        df.withColumn("headers", with_headers(origin=lit(name)))
        for name, df in event_streams.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def fan_out(
    stream: DataFrame,
    sinks: Sequence[Sink],
    progress_dir: str,
    trigger: Pace = AVAILABLE_NOW,
    cache: bool = True,
) -> None:
    """Write each batch to all sinks, reading it only once. A restart completes a partially written batch.

    Disable ``cache`` for a plain file scan that feeds a single sink making a single pass over it.
    """
    storage_level = StorageLevel.MEMORY_AND_DISK_DESER if cache else StorageLevel.NONE

    def has_rows(rows: DataFrame) -> bool:
        if has_state(stream.sparkSession, progress_dir):
            # Stateful operators must process the whole batch even if every sink skips it.
            return rows.count() > 0
        # Unlike isEmpty, this stops at the first row found. The first sink computes the remaining partitions.
        return bool(rows.select().take(1))

    def write_to_sinks(batch: MicroBatch) -> None:
        with persisted(batch.rows, storage_level):
            if has_rows(batch.rows):
                for sink in sinks:
                    sink(batch.rows, batch.label)

    for_each_batch(stream, write_to_sinks, progress_dir, trigger, lazy=True)


def split_into_tables(
    stream: DataFrame,
    split_fn: Callable[[DataFrame], Sequence[DataFrame]],
    tables: Sequence[BatchTable],
    progress_dir: str,
    trigger: Pace = AVAILABLE_NOW,
) -> None:
    """Split each batch with ``split_fn`` and append each result to its table. The tables are created up front."""
    for table, split_df in zip(tables, split_fn(stream), strict=True):
        table.create(split_df.schema)

    def append_to_tables(batch: MicroBatch) -> None:
        for table, split_df in zip(tables, split_fn(batch.rows)):
            table.append(split_df, batch.label)

    for_each_batch(stream, append_to_tables, progress_dir, trigger)


def route_by_first_match(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """Return the destination of the first matching rule, or ``default`` if none matches."""
    return coalesce(
        *(when(condition, destination) for destination, condition in rules),
        lit(default)
    )


def is_outage(error: Exception) -> bool:
    """Return whether an exception, or any of its JVM causes, is an I/O or connection error."""
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        exception_class = cause.getClass()
        while exception_class is not None:
            if exception_class.getName() in OUTAGE_EXCEPTIONS:
                return True
            exception_class = exception_class.getSuperclass()
        cause = cause.getCause()
    return isinstance(error, OSError)


class FailoverSink:
    """A sink that buffers batches in a versioned backup table while the primary sink is unavailable.

    The primary receives an extra ``was_parked`` column. Buffered batches are replayed as soon as it accepts
    a batch again, or on ``resend``, and are removed from the backup only after a successful write.
    """

    def __init__(self, spark: SparkSession, primary: Sink, backup_path: str):
        self._primary = primary
        self._backup = VersionedTable(spark, backup_path)

    def __call__(self, rows: DataFrame, label: str) -> None:
        if label in self.waiting() or self._offer(rows, label, was_parked=False):
            self.resend()
        else:
            base = self._backup.current()
            staged = self._backup.stage(base, rows)
            self._backup.publish(
                staged,
                base.parts,
                parked={**base.notes.get("parked", {}), label: staged.parts},
            )

    def waiting(self) -> list[str]:
        """Return the labels of the buffered batches, oldest first."""
        return list(self._backup.current().notes.get("parked", {}))

    def resend(self) -> bool:
        """Replay buffered batches to the primary, oldest first, and return whether all of them succeeded."""
        for label in self.waiting():
            base = self._backup.current()
            pending_batches = dict(base.notes["parked"])
            if not self._offer(
                self._backup.read(base.with_parts(pending_batches.pop(label))),
                label,
                was_parked=True,
            ):
                return False
            remaining_parts = [
                part for parts in pending_batches.values() for part in parts
            ]
            self._backup.publish(
                replace(base, number=base.number + 1, parts=remaining_parts),
                parked=pending_batches,
            )
        return True

    def _offer(self, rows: DataFrame, label: str, was_parked: bool) -> bool:
        try:
            self._primary(rows.withColumn("was_parked", lit(was_parked)), label)
        except Exception as error:
            if not is_outage(error):
                raise
            log.warning("the primary sink did not take batch %s: %s", label, error)
            return False
        return True
