"""Offset lookup and retention for message log segments.

A segment is named after the last offset of the previous segment. It contains the offsets from its
``base_offset`` (exclusive) to the next segment's base offset (inclusive).
"""

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    struct,
)

from loglathe.operators.joins import lookup
from loglathe.operators.ordered import asof_join, with_window_measures, previous_value
from loglathe.plans.reuse import materialized, materialize_stats
from loglathe.tables.changes import split_files_by_match
from loglathe.tables.versioned import VersionedTable
from loglathe.topics.consumers import get_group_progress
from loglathe.topics.log import PARTITION_COLUMNS, POSITION_COLUMNS, partition_folder

SEGMENT_NAME_DIGITS = 20


def _max_offset_per_partition(df: DataFrame, offset_column: str) -> DataFrame:
    return df.groupBy(*PARTITION_COLUMNS).agg(F.max(offset_column).alias(offset_column))


class SegmentedLog(NamedTuple):
    messages: DataFrame
    segments: DataFrame

    def publish_to(
        self,
        table: VersionedTable,
        seen: DataFrame | None = None,
        keep: Collection[str] = (),
    ) -> None:
        """Commit messages and segments in one version so they stay consistent, retaining the parts in ``keep``.

        The version also records each partition's highest offset in ``seen``, including expired messages.
        """
        staged = table.attach(
            table.stage(table.current(), self.messages), "segments", self.segments
        )
        end_offsets = _max_offset_per_partition(
            self.messages if seen is None else seen, "msg_offset"
        )
        table.publish(table.attach(staged, "ends", end_offsets), keep)

    def beyond(self, table: VersionedTable) -> "SegmentedLog":
        """Return the messages and segments above the published log's high-water marks for their partition."""

        def filter_new_rows(
            df: DataFrame, offset_column: str, attachment: str
        ) -> DataFrame:
            stored_df = table.read(table.current().attachments[attachment])
            end_offsets = materialize_stats(
                _max_offset_per_partition(stored_df, offset_column).withColumnRenamed(
                    offset_column, "_end"
                )
            )
            is_new = col("_end").isNull() | (col(offset_column) > col("_end"))
            return (
                lookup(df, end_offsets, PARTITION_COLUMNS)
                .filter(is_new)
                .select(*df.columns)
            )

        return SegmentedLog(
            filter_new_rows(self.messages, "msg_offset", "ends"),
            filter_new_rows(self.segments, "base_offset", "segments"),
        )

    @classmethod
    def read_from(cls, table: VersionedTable) -> "SegmentedLog":
        version = table.current()
        return cls(table.read(version), table.read(version.attachments["segments"]))


def segment_file() -> Column:
    """Return the path of a row's segment file, such as ``orders-3/00000000000000004096.log``."""
    padded_offset = lpad(col("base_offset").cast("string"), SEGMENT_NAME_DIGITS, "0")
    return concat(partition_folder(), lit("/"), padded_offset, lit(".log"))


def locate_offsets(positions: DataFrame, segments: DataFrame) -> DataFrame:
    """Look up the ``base_offset``, ``relative_offset`` and ``segment_file`` of each distinct offset, if it has a segment."""
    offsets = positions.select(*POSITION_COLUMNS)
    base_offsets = segments.select(*PARTITION_COLUMNS, "base_offset")
    located_df = asof_join(
        offsets.distinct(),
        base_offsets,
        PARTITION_COLUMNS,
        "msg_offset",
        "base_offset",
        sample_of=offsets,
    )
    relative_offset = col("msg_offset") - col("base_offset")
    return located_df.withColumns(
        {"relative_offset": relative_offset, "segment_file": segment_file()}
    )


def expire_segments(
    log: SegmentedLog, reads: DataFrame, closed_before: datetime
) -> SegmentedLog:
    """Return the log without the fully consumed segments that closed before ``closed_before``.

    A segment closes when the next one opens, so the active segment is always retained. A segment is fully
    consumed once every group reading its partition has committed its last offset.
    """
    flagged_segments = _flag_expired_segments(log.segments, reads, closed_before)
    return _build_retained_log(
        log.messages, flagged_segments, _get_expired_ranges(flagged_segments)
    )


def expire_stored_segments(
    table: VersionedTable,
    new_log: SegmentedLog,
    reads: DataFrame,
    closed_before: datetime,
) -> None:
    """Append ``new_log`` to a published log and apply retention. Files with no expired messages are not rewritten."""
    base = table.current()
    flagged_segments = _flag_expired_segments(
        table.read(base.attachments["segments"]).unionByName(new_log.segments),
        reads,
        closed_before,
    )
    expired_ranges = _get_expired_ranges(flagged_segments)
    affected, unchanged_parts, _ = split_files_by_match(
        table,
        base,
        lambda df: lookup(df, expired_ranges, PARTITION_COLUMNS, "inner").filter(
            _in_expired_range()
        ),
    )
    retained_log = _build_retained_log(
        table.read(affected).unionByName(new_log.messages),
        flagged_segments,
        expired_ranges,
    )
    seen_offsets = table.read(base.attachments["ends"]).unionByName(
        new_log.messages.select(*POSITION_COLUMNS)
    )
    retained_log.publish_to(table, seen_offsets, keep=unchanged_parts)


def _flag_expired_segments(
    segments: DataFrame, reads: DataFrame, closed_before: datetime
) -> DataFrame:
    """Add each segment's ``last_offset`` and an ``expired`` flag."""
    with_sort_key_df = segments.withColumn("_age", bitwise_not("base_offset"))
    with_next_df = with_window_measures(
        with_sort_key_df,
        PARTITION_COLUMNS,
        ["_age"],
        successor=previous_value(struct("base_offset", "opened_at")),
    )
    # Wrap in a struct so that null sorts lowest: a group with no commits blocks expiry for the whole partition.
    min_commits = (
        get_group_progress(reads)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min(struct("committed_offset")).alias("slowest"))
    )
    is_consumed = col("slowest").isNull() | (
        col("slowest.committed_offset") >= col("successor.base_offset")
    )
    is_expired = (col("successor.opened_at") < closed_before) & is_consumed
    expiry_columns = [
        col("successor.base_offset").alias("last_offset"),
        is_expired.eqNullSafe(True).alias("expired"),
    ]
    return materialized(
        lookup(with_next_df, min_commits, PARTITION_COLUMNS).select(
            *segments.columns, *expiry_columns
        )
    )


def _get_expired_ranges(flagged_segments: DataFrame) -> DataFrame:
    """Return the offset range spanning each partition's expired segments, flagged if it contains a retained one."""
    low = F.min("base_offset")
    high = F.max("last_offset")
    expired_length = F.sum(col("last_offset") - col("base_offset"))
    by_partition = flagged_segments.filter("expired").groupBy(*PARTITION_COLUMNS)
    return materialize_stats(
        by_partition.agg(
            low.alias("_low"),
            high.alias("_high"),
            (expired_length < high - low).alias("_broken"),
        )
    )


def _in_expired_range() -> Column:
    return (
        (col("msg_offset") > col("_low")) & (col("msg_offset") <= col("_high"))
    ).eqNullSafe(True)


def _build_retained_log(
    messages: DataFrame, flagged_segments: DataFrame, expired_ranges: DataFrame
) -> SegmentedLog:
    retained_segments = flagged_segments.filter(~col("expired")).drop(
        "last_offset", "expired"
    )
    return SegmentedLog(
        _drop_expired_messages(messages, flagged_segments, expired_ranges),
        retained_segments,
    )


def _drop_expired_messages(
    messages: DataFrame, flagged_segments: DataFrame, expired_ranges: DataFrame
) -> DataFrame:
    """Drop the messages in ``expired`` segments.

    A partition's expired segments almost always form one contiguous offset range, which a filter removes
    without shuffling the log. Only non-contiguous ranges need an as-of join to find each message's segment.
    """
    with_ranges_df = lookup(messages, expired_ranges, PARTITION_COLUMNS)
    in_range = _in_expired_range()
    outside_range_df = with_ranges_df.filter(~in_range).select(*messages.columns)
    if expired_ranges.filter("_broken").isEmpty():
        return outside_range_df
    expiry_flags = flagged_segments.select(*PARTITION_COLUMNS, "base_offset", "expired")
    located_df = asof_join(
        with_ranges_df.filter(in_range & col("_broken")),
        expiry_flags,
        PARTITION_COLUMNS,
        "msg_offset",
        "base_offset",
    )
    return outside_range_df.unionByName(
        located_df.filter(~col("expired")).select(*messages.columns)
    )


def build_retention_report(before: SegmentedLog, after: SegmentedLog) -> DataFrame:
    """Report what a retention run deleted and retained in each partition that had messages."""
    combined_df = (
        before.messages.select(*PARTITION_COLUMNS, lit(1).alias("had"))
        .unionByName(
            after.messages.select(*PARTITION_COLUMNS, col("msg_offset").alias("kept")),
            allowMissingColumns=True,
        )
        .unionByName(
            before.segments.select(*PARTITION_COLUMNS, lit(1).alias("segment")),
            allowMissingColumns=True,
        )
        .unionByName(
            after.segments.select(*PARTITION_COLUMNS, lit(-1).alias("segment")),
            allowMissingColumns=True,
        )
    )
    report = combined_df.groupBy(*PARTITION_COLUMNS).agg(
        coalesce(F.sum("segment"), lit(0)).alias("segments_deleted"),
        (count("had") - count("kept")).alias("messages_deleted"),
        count("kept").alias("messages_kept"),
        F.min("kept").alias("first_offset"),
    )
    return report.filter(col("messages_deleted") + col("messages_kept") > 0)
