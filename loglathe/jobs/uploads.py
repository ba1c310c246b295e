"""Ingestion jobs for data landed by an HTTP listener: JSON event arrays and binary uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode, substring_index

from loglathe.functions.events import EVENT_SCHEMA, event, get_header
from loglathe.functions.strict_json import EVENTS_TYPE, event_array
from loglathe.operators.user_functions import map_values
from loglathe.plans.reuse import materialized
from loglathe.schemas import SCHEMAS, read_with_table_schema
from loglathe.sources.raw_files import distribute_files, list_files, read_contents
from loglathe.streaming.delivery import split_into_tables
from loglathe.streaming.flow import AVAILABLE_NOW, Pace, read_stream
from loglathe.tables.batches import BatchTable


def is_json_post() -> Column:
    """Return whether a post has a JSON content type. Any other post is treated as a blob."""
    return coalesce(col("content_type").rlike(r"(?i)\Aapplication/json"), lit(False))


def ingest_json_posts(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Explode posted JSON arrays into events. Any validation error rejects the entire post.

    Writes two tables under ``output``: ``events``, and ``quarantine`` with each rejected post and the reason.
    """

    def split_events_and_rejects(batch_df: DataFrame) -> list[DataFrame]:
        events_df = batch_df.select(
            "*", posexplode("parsed.events").alias("place", "event")
        ).select(
            "post_id",
            (col("place") + 1).alias("event_no"),
            "host_id",
            "received_at",
            "event.headers",
            col("event.body").cast("binary").alias("body"),
        )
        flagged_df = batch_df.withColumn("reason", col("parsed.problem")).drop("parsed")
        return [events_df, flagged_df.filter(col("reason").isNotNull())]

    posts_df = read_stream(spark, source, SCHEMAS["http_posts"], pace).filter(
        is_json_post()
    )
    parsed_df = posts_df.withColumn(
        "parsed", map_values("payload", lambda: event_array, EVENTS_TYPE)
    )
    tables = [
        BatchTable(spark, f"{output}/{name}") for name in ("events", "quarantine")
    ]
    split_into_tables(parsed_df, split_events_and_rejects, tables, progress, pace)


def ingest_blobs(spark: SparkSession, folder: str, posts: str, output: str) -> None:
    """Store the raw bytes of each ``<post id>.<extension>`` file in a directory as one event, skipping files already ingested.

    Event headers come from the ``posts`` table, whose payloads are not read.
    """
    table = BatchTable(spark, output)
    table.create(f"post_id long, received_at timestamp, {EVENT_SCHEMA}")
    batch_labels = table.labels()
    for label in batch_labels[-1:]:
        table.finish(label)
    ingested_files_df = table.read().select(get_header("file").alias("file_name"))
    new_files_df = materialized(
        list_files(spark, folder).join(ingested_files_df, "file_name", "left_anti")
    )
    if new_files_df.isEmpty():
        return
    new_files_df = new_files_df.withColumn(
        "post_id", substring_index("file_name", ".", 1).try_cast("long")
    )
    enriched_df = new_files_df.join(
        read_with_table_schema(spark, posts, "http_posts").drop("payload"),
        "post_id",
        "left",
    )
    blobs_df = read_contents(distribute_files(enriched_df), folder)
    event_columns = event(
        "content", file="file_name", content_type="content_type", host_id="host_id"
    )
    table.append(
        blobs_df.select("post_id", "received_at", *event_columns),
        f"load-{len(batch_labels):010d}",
    )
