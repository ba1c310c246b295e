"""Read from and append to a message log."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loglathe.functions import ColumnLike
from loglathe.operators.joins import lookup
from loglathe.operators.local import create_local_df
from loglathe.operators.ordered import with_window_measures, previous_value, row_number
from loglathe.plans.reuse import materialized
from loglathe.schemas import SCHEMAS
from loglathe.streaming.flow import AVAILABLE_NOW, Pace, read_stream
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable

PARTITION_COLUMNS = ["topic", "partition_id"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "msg_offset"]
REQUIRED_COLUMNS = ["message_id", *POSITION_COLUMNS, "produced_at"]
OFFSETS_SCHEMA = "partition_id long, msg_offset long"
# Maximum number of partitions that get their own start offset in the pushdown filter.
PUSHED_STARTS = 24


def partition_folder(topic: ColumnLike = "topic") -> Column:
    """Return a partition's directory name, such as ``syslog-17``."""
    return concat_ws("-", topic, "partition_id")


def partition_by_key(num_partitions: int) -> Column:
    """Assign partitions by key hash to preserve per-key ordering. Messages with a null key are hashed by ID."""
    key_hash = when(col("msg_key").isNull(), xxhash64("message_id")).otherwise(
        xxhash64("msg_key")
    )
    return pmod(key_hash, lit(num_partitions))


def _require_non_null(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add runtime checks that fail on a null in any of ``columns``, e.g. when a file has a different schema."""
    return messages.withColumns(
        {
            name: coalesce(name, raise_error(f"not a message: a row has no {name}"))
            for name in columns
        }
    )


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream messages from one topic, or all topics by default. Rows missing a required value fail the stream."""
    messages = read_stream(spark, source, SCHEMAS["topic_messages"], pace)
    if topic is not None:
        messages = messages.filter((col("topic") == topic) | col("topic").isNull())
    return _require_non_null(messages, REQUIRED_COLUMNS)


def _build_pushdown_filter(
    ranges: DataFrame, after: str, through: str | None
) -> Column:
    """Build a bounded-size predicate for data skipping that matches at least every message in ``ranges``.

    Partitions with the lowest start offsets get their own predicates, so a stalled one does not weaken the shared bound.
    """
    offset = col("msg_offset")
    # Wrap in a struct so that null, which means the start of the partition, sorts lowest.
    start_offsets = ranges.groupBy(*PARTITION_COLUMNS).agg(
        F.min(struct(after))[after].alias("start")
    )
    predicates = []
    for rank, (topic, partition_id, start) in enumerate(
        start_offsets.orderBy("start", *PARTITION_COLUMNS).take(PUSHED_STARTS + 1)
    ):
        after_start = lit(True) if start is None else offset > start
        in_partition = (col("topic") == topic) & (col("partition_id") == partition_id)
        predicates.append(
            in_partition & after_start if rank < PUSHED_STARTS else after_start
        )
    after_start = reduce(or_, predicates, lit(False))
    return (
        after_start
        if through is None
        else after_start & (offset <= ranges.agg(F.max(through)).first()[0])
    )


def read_ranges(
    messages: DataFrame, ranges: DataFrame, after: str, through: str | None = None
) -> DataFrame:
    """Join each offset range to its partition's messages, from ``after`` (exclusive) to ``through`` (inclusive).

    A null ``after`` reads from the start of the partition; without ``through`` there is no upper bound.
    The bounds are pushed down to the scan so that it can skip data outside the ranges.
    """
    offset = col("msg_offset")
    pruned_df = messages.filter(_build_pushdown_filter(ranges, after, through))
    matched_df = lookup(pruned_df, ranges, PARTITION_COLUMNS, "inner").filter(
        col(after).isNull() | (offset > col(after))
    )
    return matched_df if through is None else matched_df.filter(offset <= col(through))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in a partition, which may indicate lost writes."""
    with_previous_df = with_window_measures(
        messages.select(*POSITION_COLUMNS),
        PARTITION_COLUMNS,
        ["msg_offset"],
        before=previous_value("msg_offset"),
    )
    gap_start = col("before") + 1
    gap_end = col("msg_offset") - 1
    return with_previous_df.filter(gap_start <= gap_end).select(
        *PARTITION_COLUMNS,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
    )


class _OffsetState:
    """Tracks the highest offset per partition and the ordered list of loads processed so far."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def loads(self) -> list[str]:
        return self._table.current().notes.get("loads", [])

    def read(self, name: str = "msg_offset") -> DataFrame:
        offsets = (
            self._table.read()
            if self.loads()
            else create_local_df(self._table.spark, [], OFFSETS_SCHEMA)
        )
        return offsets.withColumnRenamed("msg_offset", name)

    def cover(self, load: str, messages: DataFrame) -> None:
        combined_df = messages.select("partition_id", "msg_offset").union(self.read())
        max_offsets = combined_df.groupBy("partition_id").agg(
            F.max("msg_offset").alias("msg_offset")
        )
        self._table.overwrite(max_offsets, loads=[*self.loads(), load])


class Topic:
    """A topic stored as one directory per partition, with exactly-once appends per load."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self._spark = spark
        self._path = f"{path}/{name}"
        self._name = name
        self._messages = BatchTable(spark, self._path, partition_by="folder")
        self._ends = _OffsetState(spark, f"{self._path}/_end_offsets")

    def read(self) -> DataFrame:
        return self._messages.read()

    def publish(self, load: str, messages: DataFrame, order_by: Sequence[str]) -> None:
        """Append messages, assigning each partition's next ``msg_offset`` (1-based) in ``order_by`` order.

        ``messages`` must have every message column except ``topic`` and ``msg_offset``. Publishing the same
        ``load`` name again is a no-op.
        """
        message_schema = StructType.fromDDL(SCHEMAS["topic_messages"])
        input_columns = [
            name for name in message_schema.names if name not in ("topic", "msg_offset")
        ]
        if missing_columns := [
            name for name in input_columns if name not in messages.columns
        ]:
            raise ValueError(f"the messages lack the columns {missing_columns}")
        self._settle_loads()
        if self._messages.holds(load):
            return
        validated_df = materialized(
            _require_non_null(
                messages, [name for name in REQUIRED_COLUMNS if name in input_columns]
            )
        )
        numbered_df = with_window_measures(
            validated_df, ["partition_id"], order_by, msg_offset=row_number()
        )
        with_offsets_df = lookup(
            numbered_df,
            self._ends.read("_end"),
            ["partition_id"],
            sample_of=validated_df,
        ).withColumns(
            {
                "topic": lit(self._name),
                "msg_offset": col("msg_offset") + coalesce("_end", lit(0)),
            }
        )
        output_df = with_offsets_df.to(message_schema).withColumn(
            "folder", partition_folder()
        )
        self._messages.append(
            output_df.sortWithinPartitions("folder", "msg_offset"), load
        )
        self._settle_loads()

    def consume(self, group: str, output: BatchTable) -> None:
        """Copy a group's uncommitted loads to ``output``, committing offsets after each load is written.

        Loads that the group has already committed are not read again.
        """
        commits = self._commits(group)
        output.create(SCHEMAS["topic_messages"])
        for load in self._ends.loads()[len(commits.loads()) :]:
            label = f"{self._name}-{load}"
            output.append(self._messages.read(load).drop("folder"), label)
            commits.cover(load, output.read(label))

    def lag(self, group: str) -> DataFrame:
        """Return each partition's ``end_offset`` with the group's ``committed_offset`` and ``lag``."""
        offsets = self._ends.read("end_offset").join(
            self._commits(group).read("committed_offset"), "partition_id", "left"
        )
        return offsets.withColumn(
            "lag", col("end_offset") - coalesce("committed_offset", lit(0))
        )

    def _commits(self, group: str) -> _OffsetState:
        return _OffsetState(self._spark, f"{self._path}/_commits/{group}")

    def _settle_loads(self) -> None:
        """Finish any interrupted load and update the stored end offsets.

        Only loads not yet reflected in the end offsets are read, so publishing does not slow down as the log grows.
        """
        for load in sorted(set(self._messages.labels()) - set(self._ends.loads())):
            self._messages.finish(load)
            self._ends.cover(load, self._messages.read(load))
