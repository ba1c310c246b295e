"""Jobs that build and incrementally update search indexes."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from loglathe.functions.access_log import request_fields, split_request
from loglathe.functions.strict_json import FIELDS_TYPE, object_fields
from loglathe.functions.text import decode_utf8
from loglathe.functions.times import HOUR, floor_time
from loglathe.operators.keys import top_n_rows
from loglathe.operators.user_functions import map_values
from loglathe.plans.layout import spread
from loglathe.plans.reuse import persisted
from loglathe.schemas import read_with_table_schema
from loglathe.search.index import DocumentIndex, IncrementalIndex
from loglathe.search.log_search import LogSearch, find_hits
from loglathe.search.postings import build_field_index, extract_field_terms
from loglathe.sinks.files import write_files
from loglathe.streaming.delivery import split_into_tables
from loglathe.streaming.flow import AVAILABLE_NOW, Pace, for_each_batch
from loglathe.tables.batches import BatchTable
from loglathe.topics.log import stream_topic

HOST_FIELDS = ["host_name", "service", "rack", "environment", "cpu_cores"]
MESSAGE_KEY_COLUMNS = ["partition_id", "msg_offset"]
MESSAGE_VERSION_SCHEMA = "produced_at timestamp, partition_id long, msg_offset long"


def build_document_index(spark: SparkSession, documents: str, index: str) -> None:
    """Build a full-text index (postings and term dictionary) from a table of documents."""
    DocumentIndex(spark, index).build(
        read_with_table_schema(spark, documents, "documents")
    )


def search_index(
    spark: SparkSession, index: str, keywords: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` indexed documents that contain all the keywords, ranked by hit count."""
    matches = (
        DocumentIndex(spark, index).searcher().keywords(keywords, require_all=True)
    )
    return top_n_rows(matches, [desc("hits"), "doc_id"], count)


def build_host_index(spark: SparkSession, hosts: str, output: str) -> None:
    """Index hosts by the exact value of each field, with each term's host ids in ascending order."""
    postings = build_field_index(
        read_with_table_schema(spark, hosts, "log_hosts"), "host_id", HOST_FIELDS
    )
    write_files(postings.orderBy("field", "term", "host_id"), output)


def live_document_index(spark: SparkSession, index: str) -> IncrementalIndex:
    """Return the index maintained by ``follow_document_updates``."""
    return IncrementalIndex(spark, index, StructType.fromDDL(MESSAGE_VERSION_SCHEMA))


def follow_document_updates(
    spark: SparkSession,
    source: str,
    index: str,
    progress: str,
    topic: str = "doc_updates",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Incrementally update a full-text index from messages that each contain a document's full new text."""
    messages = stream_topic(spark, source, topic, pace).filter(
        col("msg_key").isNotNull()
    )
    changes = messages.select(
        col("msg_key").alias("doc_key"),
        struct(*StructType.fromDDL(MESSAGE_VERSION_SCHEMA).names).alias("version"),
        decode_utf8("msg_value").alias("text"),
    )
    incremental_index = live_document_index(spark, index)
    for_each_batch(
        changes,
        lambda batch: incremental_index.apply(batch.rows, batch.label),
        progress,
        pace,
    )


def index_user_logs(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    topic: str = "user_log",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Parse request lines into normalized JSON documents and add their fields to a search index.

    Writes three tables under ``output``: ``documents``, ``index`` and ``quarantine``.
    """
    tables = [
        BatchTable(spark, f"{output}/quarantine"),
        BatchTable(spark, f"{output}/documents", file_format="json"),
        BatchTable(spark, f"{output}/index"),
    ]

    def split_batch(messages: DataFrame) -> list[DataFrame]:
        valid_messages = messages.filter(col("request").isNotNull())
        requests = valid_messages.select(
            *MESSAGE_KEY_COLUMNS, "produced_at", *request_fields("request")
        )
        terms = extract_field_terms(
            requests,
            MESSAGE_KEY_COLUMNS,
            whole=["client", "user", "method", "status"],
            texts=["path"],
        )
        postings = terms.groupBy("field", "term", *MESSAGE_KEY_COLUMNS).agg(
            F.count("*").alias("tf")
        )
        invalid_messages = messages.filter(col("request").isNull()).drop("request")
        return [
            invalid_messages,
            requests,
            postings.sortWithinPartitions("term", "field"),
        ]

    parsed = stream_topic(spark, source, topic, pace).withColumn(
        "request", split_request(decode_utf8("msg_value"))
    )
    split_into_tables(parsed, split_batch, tables, progress, pace)


def search_user_logs(spark: SparkSession, index: str, searches: str) -> DataFrame:
    """Run searches against the output of ``index_user_logs`` and return hits, clients and bytes per hour.

    ``searches`` is a JSON object mapping names to searches, each with any of 'wanted', 'phrase' and
    'excluded', such as {"failed": {"wanted": {"status": ["500"]}, "excluded": {"user": ["crawler"]}}}.
    """
    postings = BatchTable(spark, f"{index}/index").read()
    documents = BatchTable(spark, f"{index}/documents", file_format="json").read()
    searches_by_name = {
        name: LogSearch(**search) for name, search in json.loads(searches).items()
    }
    hits = find_hits(postings, documents, MESSAGE_KEY_COLUMNS, searches_by_name)
    return hits.groupBy(
        "search_name", floor_time("produced_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("hits"),
        count_distinct("client").alias("clients"),
        F.sum(coalesce("bytes", lit(0)).cast("decimal(38,0)")).alias("total_bytes"),
    )


def flatten_documents(messages: DataFrame) -> DataFrame:
    """Add a ``parsed`` struct with the typed ``fields`` of each message's JSON object, or the parse error in ``problem``."""
    return messages.withColumn(
        "parsed", map_values("msg_value", lambda: object_fields, FIELDS_TYPE)
    )


def flatten_json_messages(
    spark: SparkSession, source: str, output: str, topic: str = "app_events"
) -> None:
    """Flatten schemaless JSON messages into typed field-value rows for indexing.

    Writes two tables under ``output``: ``fields``, and ``quarantine`` for values that are not JSON objects.
    """
    messages = read_with_table_schema(spark, source, "topic_messages").filter(
        col("topic") == topic
    )
    with persisted(
        flatten_documents(spread(messages.select(*MESSAGE_KEY_COLUMNS, "msg_value")))
    ) as parsed:
        write_files(
            parsed.select(*MESSAGE_KEY_COLUMNS, inline("parsed.fields")),
            f"{output}/fields",
        )
        parse_results = parsed.select(
            *MESSAGE_KEY_COLUMNS, "msg_value", col("parsed.problem").alias("reason")
        )
        write_files(
            parse_results.filter(col("reason").isNotNull()), f"{output}/quarantine"
        )
