"""Tumbling-window aggregation over a message log, with finalized windows and late-data tracking.

Spark's watermark is global, advances only between batches and silently drops late rows. Here each
partition tracks its own event-time ``clock``, the maximum ``produced_at`` up to each offset, so
results do not depend on batch boundaries.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from loglathe.functions.text import total_bytes
from loglathe.functions.times import floor_time
from loglathe.operators.joins import lookup
from loglathe.operators.ordered import with_window_measures, running_max
from loglathe.plans.reuse import checkpointed
from loglathe.schemas import SCHEMAS
from loglathe.streaming.flow import AVAILABLE_NOW, MicroBatch, Pace, for_each_batch
from loglathe.tables.batches import BatchTable
from loglathe.tables.keyed import KeyedTable
from loglathe.topics.log import PARTITION_COLUMNS, stream_topic

WINDOW = [*PARTITION_COLUMNS, "window_start"]
WINDOW_METRICS_SCHEMA = "topic string, partition_id long, window_start timestamp, messages long, value_bytes long"


def _window_tables(
    spark: SparkSession, output: str
) -> tuple[KeyedTable, BatchTable, BatchTable]:
    open_table = KeyedTable(
        spark,
        f"{output}/open",
        f"{WINDOW_METRICS_SCHEMA}, clock timestamp",
        PARTITION_COLUMNS,
    )
    return (
        open_table,
        BatchTable(spark, f"{output}/closed"),
        BatchTable(spark, f"{output}/late"),
    )


def keep_closed_windows(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    delay_minutes: int = 10,
    window_minutes: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Count messages per partition and window, closing a window once event time is ``delay_minutes`` past its end.

    Each partition's messages must arrive in offset order. Writes three tables under ``output``: ``open``
    windows, immutable ``closed`` windows, and the full records of ``late`` messages.
    """
    window_duration = timedelta(minutes=window_minutes)
    is_closed = col("clock") >= col("window_start") + (
        window_duration + timedelta(minutes=delay_minutes)
    )
    open_table, closed_table, late_table = _window_tables(spark, output)
    closed_table.create(WINDOW_METRICS_SCHEMA)
    late_table.create(f"{SCHEMAS['topic_messages']}, window_start timestamp")

    def process_batch(batch: MicroBatch) -> None:
        state_df = open_table.read_buckets(batch.rows)
        previous_clocks_df = state_df.groupBy(*PARTITION_COLUMNS).agg(
            F.max("clock").alias("clock_before")
        )
        windowed_df = lookup(
            batch.rows, previous_clocks_df, PARTITION_COLUMNS
        ).withColumn("window_start", floor_time("produced_at", window_duration))
        max_event_time = running_max(greatest("produced_at", "clock_before"))
        messages_df = checkpointed(
            with_window_measures(
                windowed_df,
                PARTITION_COLUMNS,
                ["msg_offset"],
                sample_of=batch.rows,
                clock=max_event_time,
            )
        )
        late_table.append(
            messages_df.filter(is_closed).drop("clock", "clock_before"), batch.label
        )

        batch_metrics_df = (
            messages_df.filter(~is_closed)
            .groupBy(*WINDOW)
            .agg(count("*"), total_bytes("msg_value"), F.max("clock"))
        )
        metrics_df = (
            state_df.union(batch_metrics_df)
            .groupBy(*WINDOW)
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("value_bytes").alias("value_bytes"),
                F.max(F.max("clock"))
                .over(Window.partitionBy(*PARTITION_COLUMNS))
                .alias("clock"),
            )
        )
        closed_table.append(metrics_df.filter(is_closed).drop("clock"), batch.label)
        open_table.replace(state_df, metrics_df.filter(~is_closed), batch.label)

    for_each_batch(
        stream_topic(spark, source, pace=pace), process_batch, progress, pace
    )


def read_window_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return metrics for every window seen by ``keep_closed_windows``, with ``late_messages`` and a ``closed`` flag."""
    open_df, closed_df, late_df = (
        table.read() for table in _window_tables(spark, output)
    )
    dfs = [open_df, closed_df, late_df.select(*WINDOW, lit(1).alias("late_messages"))]
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("messages", "value_bytes", "late_messages")
    )
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined_df.groupBy(*WINDOW).agg(
        *totals, (count("clock") == 0).alias("closed")
    )
