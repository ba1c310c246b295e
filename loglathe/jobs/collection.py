"""Two-tier log collection, decoupled by a staging table so either tier can run while the other is down."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loglathe.functions.events import EVENT_SCHEMA, event, get_header, with_headers
from loglathe.operators.joins import lookup
from loglathe.plans.inspection import fits_broadcast
from loglathe.plans.reuse import persisted
from loglathe.plans.settings import session_settings
from loglathe.schemas import SCHEMAS, read_with_table_schema
from loglathe.streaming.dedup import deduplicate_stream
from loglathe.streaming.delivery import fan_in
from loglathe.streaming.flow import (
    AQE_ENABLED_KEY,
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    for_each_batch,
    write_stream_to_files,
    read_stream,
)
from loglathe.tables.batches import BatchTable


def gather_events(
    spark: SparkSession,
    syslog: str,
    http: str,
    spool: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Tier one: merge syslog lines, HTTP posts and spooled files into a single event table."""

    def read_events(
        source: str, table_name: str, id_col: str, body_col: str
    ) -> DataFrame:
        source_df = read_stream(spark, source, SCHEMAS[table_name], pace)
        return source_df.select(*event(body_col, source_id=id_col, host_id="host_id"))

    merged_df = fan_in(
        syslog=read_events(syslog, "syslog_lines", "line_id", "line"),
        http=read_events(http, "http_posts", "post_id", "payload"),
        spool=read_events(spool, "spool_files", "file_name", "file_bytes"),
    )
    write_stream_to_files(merged_df, output, progress, pace)


def refine_events(
    spark: SparkSession,
    source: str,
    hosts: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Tier two: deduplicate tier one's events and add the sending host's service as a header."""
    table = BatchTable(spark, output)
    table.create(EVENT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if table.holds(batch.label):
            # The batch was written before a crash. Run an action anyway so the deduplication state records its IDs.
            batch.rows.count()
            table.finish(batch.label)
            return
        services_df = read_with_table_schema(spark, hosts, "log_hosts").select(
            "host_id", "service"
        )
        # A broadcast lookup reads the batch once. Any other lookup first samples it for skewed hosts, so cache it.
        storage_level = (
            StorageLevel.NONE
            if fits_broadcast(services_df)
            else StorageLevel.MEMORY_AND_DISK_DESER
        )
        with persisted(batch.rows, storage_level):
            # AQE does not reuse shuffles of cached rows, so it would compute that sample twice.
            # The join itself runs during the write and still uses AQE.
            with session_settings(batch.rows.sparkSession, {AQE_ENABLED_KEY: "false"}):
                joined_df = lookup(
                    batch.rows.withColumn(
                        "host_id", get_header("host_id").cast("long")
                    ),
                    services_df,
                    ["host_id"],
                )
            enriched_df = joined_df.select(
                with_headers(service="service").alias("headers"), "body"
            )
            table.append(enriched_df, batch.label, skip_empty=True)

    events_df = read_stream(spark, source, EVENT_SCHEMA, pace)
    keyed_df = events_df.withColumns(
        {"origin": get_header("origin"), "source_id": get_header("source_id")}
    )
    deduped_df = deduplicate_stream(keyed_df, ["origin", "source_id"]).select(
        *events_df.columns
    )
    for_each_batch(deduped_df, process_batch, progress, pace, lazy=True)
