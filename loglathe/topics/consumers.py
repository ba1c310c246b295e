"""Consumer group reports built from the message log and each group's read history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from loglathe.operators.joins import lookup
from loglathe.operators.ordered import with_window_measures, previous_value
from loglathe.plans.reuse import materialize_stats
from loglathe.topics.log import PARTITION_COLUMNS, POSITION_COLUMNS, read_ranges


def get_group_progress(reads: DataFrame) -> DataFrame:
    """Return each group's ``committed_offset`` (null if none) and ``reached_offset`` per partition it has read."""
    return materialize_stats(
        reads.groupBy("group_name", *PARTITION_COLUMNS).agg(
            F.max(when(col("did_commit"), col("msg_offset"))).alias("committed_offset"),
            F.max("msg_offset").alias("reached_offset"),
        )
    )


def _is_uncommitted() -> Column:
    return col("committed_offset").isNull() | (
        col("msg_offset") > col("committed_offset")
    )


def build_lag_report(messages: DataFrame, reads: DataFrame) -> DataFrame:
    """Report each group's lag in every partition of its topics, including partitions it has never read.

    Offsets have gaps, so ``backlog`` is a message count rather than an offset difference.
    """
    progress = get_group_progress(reads)
    subscriptions = progress.select("topic", "group_name").distinct()
    subscribed_df = lookup(
        messages.select(*POSITION_COLUMNS, "produced_at"),
        subscriptions,
        ["topic"],
        "inner",
    )
    is_pending = _is_uncommitted()
    return (
        lookup(subscribed_df, progress, ["group_name", *PARTITION_COLUMNS])
        .groupBy("group_name", *PARTITION_COLUMNS)
        .agg(
            F.max("msg_offset").alias("end_offset"),
            F.max("committed_offset").alias("committed_offset"),
            count_if(is_pending).alias("backlog"),
            F.min(when(is_pending, col("produced_at"))).alias("oldest_waiting_at"),
        )
    )


def get_uncommitted_messages(messages: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the messages each group has reached but not committed, which a restart would redeliver."""
    uncommitted_df = read_ranges(
        messages,
        get_group_progress(reads),
        after="committed_offset",
        through="reached_offset",
    )
    return uncommitted_df.select("group_name", *messages.columns)


def backlog_of(messages: DataFrame, reads: DataFrame, group: str) -> DataFrame:
    """Return the messages after a group's committed offsets, across all topics."""
    progress = get_group_progress(reads.filter(col("group_name") == group))
    return (
        lookup(messages, progress, PARTITION_COLUMNS)
        .filter(_is_uncommitted())
        .select(*messages.columns)
    )


def audit_delivery(messages: DataFrame, reads: DataFrame) -> DataFrame:
    """Find offsets not delivered exactly once to a group, up to the highest offset it read in each partition.

    ``finding`` is 'lost' (in the log but never read), 'repeated', or 'unknown' (read but not in the log).
    """
    keys = ["group_name", *POSITION_COLUMNS]
    logged_df = lookup(
        messages.select(*POSITION_COLUMNS, "message_id"),
        get_group_progress(reads),
        PARTITION_COLUMNS,
        "inner",
    )
    expected_df = logged_df.filter(col("msg_offset") <= col("reached_offset")).select(
        *keys, "message_id"
    )
    combined_df = expected_df.unionByName(
        reads.select(*keys, lit(True).alias("was_read")), allowMissingColumns=True
    )
    read_counts = combined_df.groupBy(*keys).agg(
        count("was_read").alias("read_count"), F.max("message_id").alias("message_id")
    )
    finding = (
        when(col("message_id").isNull(), "unknown")
        .when(col("read_count") == 0, "lost")
        .when(col("read_count") > 1, "repeated")
    )
    return read_counts.withColumn("finding", finding).filter(col("finding").isNotNull())


def find_consumer_handovers(reads: DataFrame) -> DataFrame:
    """Find partition reassignments within a group, and how far the new consumer rewound.

    The new consumer resumes after the last commit, so it rereads whatever the previous consumer had read
    but not committed. ``rewound`` is that distance in offsets.
    """
    keys = ["group_name", *PARTITION_COLUMNS]
    order_by = ["read_at", "read_id"]
    with_previous_df = with_window_measures(
        reads, keys, order_by, before=previous_value(struct("consumer", "msg_offset"))
    )
    consumer_changed = col("before").isNotNull() & ~col("before.consumer").eqNullSafe(
        col("consumer")
    )
    return with_previous_df.filter(consumer_changed).select(
        *keys,
        "read_id",
        col("before.consumer").alias("from_consumer"),
        col("consumer").alias("to_consumer"),
        greatest(col("before.msg_offset") - col("msg_offset") + 1, lit(0)).alias(
            "rewound"
        ),
    )


def compute_delivery_latency(
    messages: DataFrame,
    reads: DataFrame,
    quantiles: Mapping[str, float],
    relative_error: float = 0.0002,
) -> DataFrame:
    """Compute produce-to-read latency in microseconds per group and topic.

    ``read_count`` and ``max_us`` are exact. Each named quantile comes from a mergeable sketch and is an
    observed latency whose rank is off by at most ``relative_error`` times the number of reads.
    """
    read_times = reads.select("group_name", *POSITION_COLUMNS, "read_at")
    matched_df = lookup(
        read_times,
        messages.select(*POSITION_COLUMNS, "produced_at"),
        POSITION_COLUMNS,
        "inner",
    )
    latency_us = unix_micros("read_at") - unix_micros("produced_at")
    approx_quantiles = percentile_approx(
        latency_us, list(quantiles.values()), round(1 / relative_error)
    )
    return matched_df.groupBy("group_name", "topic").agg(
        count("*").alias("read_count"),
        F.max(latency_us).alias("max_us"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
    )
