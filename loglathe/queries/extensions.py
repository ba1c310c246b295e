"""Queries that demonstrate the extension points: UDFs, custom aggregations and custom connectors."""

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from loglathe.functions.access_log import search_phrase_decoder
from loglathe.functions.text import total_bytes
from loglathe.operators.local import create_local_df
from loglathe.operators.user_functions import (
    Combiner,
    combine_by_key,
    generate_rows,
    map_partitions,
    map_values,
)
from loglathe.plans.layout import spread
from loglathe.queries import sql
from loglathe.schemas import read_table
from loglathe.sinks.inspection import write_noop
from loglathe.sources.record_files import read_records, write_records
from loglathe.storage.workspace import new_scratch_path

MESSAGES_PER_PARTITION = 500_000
MIN_PARTITIONS = 4
NAME_VALUE_PAIR = re.compile(r"(?<![^ \t\r\n])([A-Za-z_]+)=([^ \t\r\n]*)")


def user_function_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the search phrase in each user log message with a Python UDF."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == "user_log"
    )
    phrase = map_values("msg_value", search_phrase_decoder, "string")
    return messages.select("partition_id", "msg_offset", phrase.alias("phrase"))


# Bytes are represented as hex pairs, each followed by a space.
USER_FUNCTION_MAP_SQL = rf"""
    WITH raw AS (
        SELECT partition_id, msg_offset, regexp_extract_all(
            regexp_replace(hex(msg_value), '(..)', '\1 ', 'g'), '(?:3F|26) 71 3D ((?:.. )*?)(?:26 |20 |$)', 1
        )[1] AS pairs
        FROM topic_messages WHERE topic = 'user_log'
    ), unescaped AS (
        SELECT partition_id, msg_offset, unhex(array_to_string(list_transform(
            regexp_extract_all(pairs, '25 (?:(?:3[0-9]|[46][1-6]) ){{2}}|.. '),
            lambda unit: CASE WHEN length(unit) = 9 THEN decode(unhex(unit[4:5] || unit[7:8]))
                              WHEN unit = '2B ' THEN '20' ELSE unit[1:2] END
        ), '')) AS bytes FROM raw
    )
    SELECT partition_id, msg_offset, {sql.utf8("bytes")} AS phrase FROM unescaped
"""


def name_value_pairs(line: str | None) -> Iterator[tuple[int, str, str]]:
    """Yield the 1-based position, name and value of each ``name=value`` pair in a line."""
    for position, (name, value) in enumerate(
        NAME_VALUE_PAIR.findall(line or ""), start=1
    ):
        yield position, name, value


def user_generator_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name=value pairs from each log line with a Python generator."""
    lines = read_table(spark, data_dir, "syslog_lines").select("line_id", "line")
    lines = spread(lines.filter(col("line").contains("=")).distinct())
    pairs = generate_rows(
        lines,
        "line",
        name_value_pairs,
        "pair_no int, pair_name string, pair_value string",
    )
    return pairs.drop("line")


USER_GENERATOR_PAIRS_SQL = rf"""
    WITH listed AS (
        SELECT line_id, list_filter(regexp_split_to_array(line, '[ \t\r\n]'),
                                    lambda piece: regexp_matches(piece, '^[A-Za-z_]+=')) AS pairs
        FROM {sql.DISTINCT_LINES}
    )
    SELECT line_id, pair_no::INTEGER AS pair_no, split_part(pair, '=', 1) AS pair_name,
           substr(pair, strpos(pair, '=') + 1) AS pair_value
    FROM (SELECT line_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS pair_no FROM listed)
"""


def _digest_partition(slice_no: int, messages: Iterator[dict]) -> Iterator[dict]:
    """Compute a running SHA-256 digest over a partition's values, which a row-level UDF or aggregate cannot do."""
    digest, count = hashlib.sha256(), 0
    for count, message in enumerate(messages, start=1):
        digest.update(message["msg_value"] or b"")
    if count:
        yield {
            "slice_no": slice_no,
            "messages": count,
            "values_sha256": digest.hexdigest(),
        }


def slice_function_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each partition of the log with a Python function, so two copies can be compared by digest."""
    messages = read_table(spark, data_dir, "topic_messages")
    num_partitions = messages.count() // MESSAGES_PER_PARTITION + MIN_PARTITIONS
    partitioned_df = messages.repartitionById(
        num_partitions, pmod("msg_offset", lit(num_partitions)).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "topic", "partition_id", "msg_offset"
    ).select("msg_value")
    return map_partitions(
        sorted_df,
        _digest_partition,
        "slice_no int, messages long, values_sha256 string",
    )


SLICE_FUNCTION_AUDIT_SQL = f"""
    SELECT ((msg_offset % slices + slices) % slices)::INTEGER AS slice_no, count(*) AS messages, sha256(unhex(
               string_agg(coalesce(hex(msg_value), ''), '' ORDER BY topic, partition_id, msg_offset))) AS values_sha256
    FROM topic_messages, (SELECT count(*) // {MESSAGES_PER_PARTITION} + {MIN_PARTITIONS} AS slices FROM topic_messages)
    GROUP BY slice_no
"""

UsageAccumulator = tuple[int, int, int | None, tuple[int, ...]]
"""The count, sum and least of some readings, and their two greatest distinct values."""


def _merge_usage(one: UsageAccumulator, other: UsageAccumulator) -> UsageAccumulator:
    if not one[0] or not other[0]:
        return one if one[0] else other
    top_two = tuple(sorted({*one[3], *other[3]}, reverse=True)[:2])
    return one[0] + other[0], one[1] + other[1], min(one[2], other[2]), top_two


def _finalize_usage(usage: UsageAccumulator) -> tuple:
    count, total, minimum, top_two = usage
    if not count:
        return 0, None, None, None
    return (
        count,
        total / count,
        top_two[0] - minimum,
        top_two[1] if len(top_two) > 1 else None,
    )


DISK_USAGE_COMBINER = Combiner(
    start=lambda: (0, 0, None, ()),
    add=lambda usage, reading: _merge_usage(usage, (1, reading, reading, (reading,))),
    merge=_merge_usage,
    finish=_finalize_usage,
    result_schema="readings long, mean_mb double, range_mb long, second_peak_mb long",
)


def user_defined_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disk usage per host with a Python ``Combiner``, adding a grand total row with a null host."""
    heartbeats = read_table(spark, data_dir, "heartbeats")
    return combine_by_key(
        heartbeats, ["host_id"], "used_mb", DISK_USAGE_COMBINER, with_overall=True
    )


USER_DEFINED_COMBINER_SQL = """
    SELECT host_id, count(used_mb) AS readings, avg(used_mb) AS mean_mb, max(used_mb) - min(used_mb) AS range_mb,
           max(DISTINCT used_mb, 2)[2] AS second_peak_mb
    FROM heartbeats GROUP BY ROLLUP (host_id)
"""


def custom_connector_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the command log to a custom sink and read it back with the matching source."""
    output_dir = new_scratch_path(spark, "records")
    write_records(read_table(spark, data_dir, "kv_commands"), output_dir)
    return read_records(spark, output_dir)


CUSTOM_CONNECTOR_ROUND_TRIP_SQL = (
    f"SELECT * REPLACE ({sql.to_utc('issued_at')} AS issued_at) FROM kv_commands"
)


def discard_sink_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics observed while writing all log lines to a no-op sink."""
    metrics = write_noop(
        read_table(spark, data_dir, "syslog_lines"),
        row_count=F.count("*"),
        null_hosts=count_if(col("host_id").isNull()),
        null_lines=count_if(col("line").isNull()),
        empty_lines=count_if(col("line") == ""),
        line_bytes=total_bytes("line"),
    )
    return create_local_df(
        spark, [list(metrics.values())], ", ".join(f"{name} long" for name in metrics)
    )


DISCARD_SINK_COUNTERS_SQL = f"""
    SELECT count(*) AS row_count, count(*) - count(host_id) AS null_hosts, count(*) - count(line) AS null_lines,
           count(*) FILTER (line = '') AS empty_lines, {sql.LINE_BYTES} AS line_bytes
    FROM syslog_lines
"""
