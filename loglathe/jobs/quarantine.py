"""Parse request lines with a regex rule, and replay quarantined messages once the rule is fixed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when

from loglathe.functions.access_log import REQUEST_FIELDS
from loglathe.functions.text import decode_utf8
from loglathe.operators.local import create_local_df
from loglathe.schemas import SCHEMAS
from loglathe.streaming.flow import AVAILABLE_NOW, MicroBatch, Pace, for_each_batch
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable
from loglathe.topics.log import POSITION_COLUMNS, stream_topic

# A rule is a regex matching a full line, with capture groups for client, user, method, path, status and bytes.
STRICT_PATTERN = r"([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]{1,18}|-)"
SPACED_PATH_PATTERN = r"([^ ]+) ([^ ]+) ([^ ]+) (.+) ([0-9]{3}) ([0-9]{1,18}|-)"


def _anchor_pattern(rule: str) -> str:
    return rf"(?s)\A(?:{rule})\z"


def _matches_pattern(rule: str) -> Column:
    return decode_utf8("msg_value").rlike(_anchor_pattern(rule)).eqNullSafe(True)


def _parse_requests(messages_df: DataFrame, rule: str) -> DataFrame:
    fields = (
        regexp_extract(decode_utf8("msg_value"), _anchor_pattern(rule), group)
        .try_cast(data_type)
        .alias(name)
        for group, (name, data_type) in enumerate(
            (REQUEST_FIELDS | {"status": "int"}).items(), start=1
        )
    )
    return messages_df.filter(_matches_pattern(rule)).select(
        *POSITION_COLUMNS, "produced_at", *fields
    )


def load_requests(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    progress: str,
    topic: str = "user_log",
    rule: str = STRICT_PATTERN,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Parse a topic's request lines into a table, and quarantine all other messages with their raw bytes intact."""
    requests_table = BatchTable(spark, table)
    quarantine_table = VersionedTable(spark, quarantine)
    reason = when(col("msg_value").isNull(), "no value").otherwise(
        "does not match the rule"
    )
    messages_df = stream_topic(spark, source, topic, pace)
    requests_table.create(
        _parse_requests(messages_df, rule).withColumn("recovered", lit(False)).schema
    )
    if not quarantine_table.current().number:
        quarantine_table.overwrite(
            create_local_df(spark, [], f"{SCHEMAS['topic_messages']}, reason string"),
            replays=0,
        )

    def process_batch(batch: MicroBatch) -> None:
        requests_table.append(
            _parse_requests(batch.rows, rule).withColumn("recovered", lit(False)),
            batch.label,
        )
        if quarantine_table.current().notes.get("label") != batch.label:
            quarantine_table.append(
                batch.rows.filter(~_matches_pattern(rule)).withColumn("reason", reason),
                label=batch.label,
            )

    for_each_batch(messages_df, process_batch, progress, pace)


def replay_quarantine(
    spark: SparkSession, table: str, quarantine: str, rule: str
) -> int:
    """Move quarantined messages that match the updated rule into the table, and return the number moved.

    Messages are removed from quarantine only after they are committed to the table. An interrupted replay is completed first.
    """
    requests_table = BatchTable(spark, table)
    quarantine_table = VersionedTable(spark, quarantine)
    moved_count = 0
    while True:
        base_version = quarantine_table.current()
        label = f"replay-{base_version.notes['replays']}"
        messages_df = quarantine_table.read(base_version)
        recovered_df = _parse_requests(messages_df, rule).withColumn(
            "recovered", lit(True)
        )
        if not requests_table.holds(label) and recovered_df.isEmpty():
            return moved_count
        requests_table.append(recovered_df, label)
        committed_df = requests_table.read(label)
        remaining_df = messages_df.join(
            committed_df, POSITION_COLUMNS, "left_anti"
        ).select(*messages_df.columns)
        quarantine_table.publish(
            quarantine_table.stage(base_version, remaining_df),
            replays=base_version.notes["replays"] + 1,
        )
        moved_count += committed_df.count()
