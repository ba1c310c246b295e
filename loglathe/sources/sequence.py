"""A source of sequentially numbered events, for verifying that a pipeline neither drops nor duplicates any."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglathe.functions.events import event
from loglathe.plans.settings import get_parallelism
from loglathe.streaming.flow import write_stream_to_files


def generate_sequence_events(
    spark: SparkSession, count: int, events_per_batch: int
) -> DataFrame:
    """Return a stream of ``count`` events whose zero-based ``event_no`` is also their body."""
    options = {
        "rowsPerBatch": events_per_batch,
        "numPartitions": get_parallelism(spark),
    }
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(**options)
        .load()
        .filter(col("value") < count)
    )
    return rate_df.select(
        col("value").alias("event_no"), *event(col("value").cast("string"))
    )


def land_sequence(
    spark: SparkSession,
    output: str,
    progress: str,
    count: int,
    events_per_batch: int,
    stop_at: int | None = None,
) -> None:
    """Append events 0 to count - 1 to a table, resuming from the last checkpoint.

    If ``stop_at`` is set, the run ends after the batch that reaches that many events. ``count`` must
    not change between runs that share a ``progress`` directory.
    """
    end_offset = 0
    while end_offset < max(count if stop_at is None else min(stop_at, count), 1):
        query = write_stream_to_files(
            generate_sequence_events(spark, count, events_per_batch), output, progress
        )
        end_offset = json.loads(query.lastProgress.json)["sources"][0]["endOffset"][
            "offset"
        ]
