"""Queries that index and search documents, records and logs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_distinct, desc, get, size

from loglathe.functions.times import HOUR, floor_time
from loglathe.jobs import indexing
from loglathe.operators.joins import lookup
from loglathe.operators.keys import top_n_rows
from loglathe.operators.ordered import with_window_measures, row_number
from loglathe.queries import sql
from loglathe.queries.setting import create_job_paths
from loglathe.schemas import read_table, table_path
from loglathe.search.index import DocumentIndex
from loglathe.search.matching import (
    Searcher,
    contains_term,
    match_fields,
    match_saved_searches,
)
from loglathe.search.postings import count_terms, build_forward_index
from loglathe.storage.workspace import new_scratch_path
from loglathe.streaming.rehearsal import deliveries
from loglathe.tables.batches import BatchTable

DOCUMENT_TOKENS_SQL = sql.tokens("documents", "doc_id")


def keyword_search_top(
    spark: SparkSession, data_dir: str, keywords: str = "with und que", count: int = 10
) -> DataFrame:
    """Return the top ``count`` documents by number of keyword occurrences."""
    searcher = Searcher.scanning(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    return top_n_rows(searcher.keywords(keywords), [desc("hits"), "doc_id"], count)


KEYWORD_SEARCH_TOP_SQL = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, doc_id))::INTEGER AS place, doc_id, count(*) AS hits,
           count(DISTINCT term)::INTEGER AS keywords_found, min(pos) AS first_pos
    FROM {DOCUMENT_TOKENS_SQL} WHERE term IN ('with', 'und', 'que') GROUP BY doc_id QUALIFY place <= 10
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents matching each of a few phrases, whose terms must be adjacent and in order."""
    searcher = Searcher.scanning(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    return searcher.phrases(["of the", "de la", "the the the"])


PHRASE_SEARCH_SQL = f"""
    WITH runs AS (
        SELECT doc_id, pos, term || ' ' || lead(term) OVER reading AS two,
               two || ' ' || lead(term, 2) OVER reading AS three
        FROM {DOCUMENT_TOKENS_SQL} WINDOW reading AS (PARTITION BY doc_id ORDER BY pos)
    )
    SELECT phrase, doc_id, count(*) AS occurrences, min(pos) AS first_pos
    FROM (SELECT doc_id, pos, unnest([two, three]) AS phrase FROM runs)
    WHERE phrase IN ('of the', 'de la', 'the the the') GROUP BY ALL
"""


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved search in a table to the documents that contain all of its keywords."""
    searches_df = read_table(spark, data_dir, "benchmark")
    documents_df = read_table(spark, data_dir, "documents")
    return match_saved_searches(searches_df, "item_id", documents_df, "doc_id")


SAVED_SEARCH_MATCHES_SQL = f"""
    WITH keywords AS (
        SELECT item_id, term, count(*) OVER (PARTITION BY item_id) AS keywords
        FROM {sql.tokens("benchmark", "item_id")} GROUP BY item_id, term
    ), postings AS (SELECT doc_id, term, count(*) AS tf FROM {DOCUMENT_TOKENS_SQL} GROUP BY ALL)
    SELECT item_id, doc_id, keywords, sum(tf)::BIGINT AS hits
    FROM keywords JOIN postings USING (term) GROUP BY item_id, doc_id, keywords HAVING count(*) = keywords
"""


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and total frequency of every term."""
    return count_terms(read_table(spark, data_dir, "documents"), "text")


TERM_DICTIONARY_SQL = f"""
    SELECT term, count(DISTINCT doc_id) AS doc_freq, count(*) AS total_freq FROM {DOCUMENT_TOKENS_SQL} GROUP BY term
"""


def forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct terms in order of first occurrence."""
    return build_forward_index(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ).select(
        "doc_id",
        "term_count",
        size("terms").cast("long").alias("distinct_terms"),
        array_join("terms", " ").alias("terms"),
    )


FORWARD_INDEX_SQL = f"""
    WITH postings AS (SELECT doc_id, term, count(*) AS tf, min(pos) AS first_pos FROM {DOCUMENT_TOKENS_SQL} GROUP BY ALL)
    SELECT doc_id, coalesce(sum(tf), 0)::BIGINT AS term_count, count(term) AS distinct_terms,
           coalesce(string_agg(term, ' ' ORDER BY first_pos), '') AS terms
    FROM documents LEFT JOIN postings USING (doc_id) GROUP BY doc_id
"""


def document_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the full-text index of the documents, and read its postings back."""
    index_path = new_scratch_path(spark, "index")
    indexing.build_document_index(spark, table_path(data_dir, "documents"), index_path)
    positions = array_join(col("positions").cast("array<string>"), ",")
    return (
        DocumentIndex(spark, index_path)
        .postings()
        .select("term", "doc_id", "tf", positions.alias("positions"))
    )


DOCUMENT_INDEX_BUILD_SQL = f"""
    SELECT term, doc_id, count(*) AS tf, string_agg(pos, ',' ORDER BY pos) AS positions
    FROM {DOCUMENT_TOKENS_SQL} GROUP BY ALL
"""


def indexed_keyword_search(
    spark: SparkSession, data_dir: str, keywords: str = "the with that"
) -> DataFrame:
    """Return the documents that contain every keyword, using a stored index instead of rescanning the text."""
    index = DocumentIndex(spark, new_scratch_path(spark, "index"))
    index.build(read_table(spark, data_dir, "documents"))
    return index.searcher().keywords(keywords, require_all=True).drop("keywords_found")


INDEXED_KEYWORD_SEARCH_SQL = f"""
    SELECT doc_id, count(*) AS hits, min(pos) AS first_pos
    FROM {DOCUMENT_TOKENS_SQL} WHERE term IN ('the', 'with', 'that') GROUP BY doc_id HAVING count(DISTINCT term) = 3
"""


def field_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index from untokenized field values to hosts."""
    output_path = new_scratch_path(spark, "host-index")
    indexing.build_host_index(spark, table_path(data_dir, "log_hosts"), output_path)
    return spark.read.parquet(output_path)


FIELD_VALUE_INDEX_SQL = """
    SELECT field, term, host_id, count(*) OVER (PARTITION BY field, term) AS doc_freq
    FROM (SELECT host_id, unnest(['host_name', 'service', 'rack', 'environment', 'cpu_cores']) AS field,
                 unnest([host_name, service, rack, environment, cpu_cores::VARCHAR]) AS term
          FROM log_hosts)
    WHERE term IS NOT NULL
"""


def field_value_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production hosts with 8 or 16 cores by intersecting posting lists from the stored field index."""
    field_filters = {"environment": ["prod"], "cpu_cores": ["8", "16"]}
    return match_fields(field_value_index(spark, data_dir), "host_id", field_filters)


FIELD_VALUE_SEARCH_SQL = (
    "SELECT host_id FROM log_hosts WHERE environment = 'prod' AND cpu_cores IN (8, 16)"
)


def generate_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive IDs to all pages in URL order, starting at 1."""
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", col("url").isNull().alias("no_url")
    )
    return with_window_measures(
        pages_df, [], ["no_url", "url", "page_id"], doc_no=row_number()
    ).drop("no_url")


GENERATE_DOCUMENT_IDS_SQL = """
    SELECT page_id, url, row_number() OVER (ORDER BY url NULLS LAST, page_id) AS doc_no FROM pages
"""


def flatten_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the schemaless application events into one row per string, number or boolean, with its field path."""
    output_path = new_scratch_path(spark, "json-fields")
    indexing.flatten_json_messages(
        spark, table_path(data_dir, "topic_messages"), output_path
    )
    return spark.read.parquet(f"{output_path}/fields")


FLATTEN_JSON_DOCUMENTS_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT partition_id, msg_offset, node.*
        FROM (SELECT *, {sql.strict_json("msg_value")} AS document FROM topic_messages WHERE topic = 'app_events'),
             LATERAL json_tree(document) AS node
    ), named AS (
        SELECT *, NULL::VARCHAR AS field FROM nodes WHERE parent IS NULL AND type = 'OBJECT'
        UNION ALL
        SELECT child.*, CASE WHEN above.type = 'ARRAY' THEN above.field ELSE concat_ws('.', above.field, child.key) END
        FROM named above JOIN nodes child
          ON (child.partition_id, child.msg_offset, child.parent) = (above.partition_id, above.msg_offset, above.id)
    )
    SELECT partition_id, msg_offset, field,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind,
           CASE WHEN kind <> 'number' THEN value ->> '$' END AS text_value,
           CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value
    FROM named WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')
"""


def index_incremental_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all document inserts, updates and deletes into an empty index and return its postings."""
    paths = create_job_paths(spark, "live-index")
    for _ in deliveries(_read_topic(spark, data_dir, "doc_updates"), paths.inbox):
        indexing.follow_document_updates(
            spark, paths.inbox, paths.output, paths.progress
        )
    postings_df = indexing.live_document_index(spark, paths.output).postings()
    return postings_df.select(
        "term", "doc_key", "tf", get("positions", 0).cast("long").alias("first_pos")
    )


INDEX_INCREMENTAL_UPKEEP_SQL = f"""
    WITH current_texts AS (
        SELECT msg_key AS doc_key, {sql.utf8("msg_value")} AS text
        FROM topic_messages WHERE topic = 'doc_updates' AND msg_key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY msg_key ORDER BY produced_at DESC, partition_id DESC, msg_offset DESC
        ) = 1
    )
    SELECT term, doc_key, count(*) AS tf, min(pos) AS first_pos
    FROM {sql.tokens("current_texts", "doc_key")} GROUP BY ALL
"""


def log_search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume, parse and index the user log, and return the resulting field index."""
    paths = create_job_paths(spark, "log-search")
    indexing.index_user_logs(
        spark, table_path(data_dir, "topic_messages"), paths.output, paths.progress
    )
    return BatchTable(spark, f"{paths.output}/index").read()


LOG_SEARCH_INGEST_SQL = f"""
    WITH requests AS (
        SELECT partition_id, msg_offset, string_split({sql.utf8("msg_value")}, ' ') AS f
        FROM topic_messages WHERE topic = 'user_log'
    ), fields AS (
        SELECT partition_id, msg_offset, unnest(['client', 'user', 'method', 'path', 'status']) AS field,
               unnest([[f[1]], [f[2]], [f[3]], {sql.terms("f[4]")}, [f[5]]]) AS terms
        FROM requests
        WHERE len(f) = 6 AND NOT list_contains(f, '')
          AND regexp_full_match(f[5], '[0-9]{{3}}') AND regexp_full_match(f[6], '[0-9]{{1,18}}|-')
    )
    SELECT field, term, partition_id, msg_offset, count(*) AS tf
    FROM (SELECT *, unnest(terms) AS term FROM fields) WHERE term <> '-' GROUP BY ALL
"""


def log_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the user log in two incremental loads and return hourly statistics for three searches."""
    paths = create_job_paths(spark, "log-index")
    for _ in deliveries(_read_topic(spark, data_dir, "user_log"), paths.inbox):
        indexing.index_user_logs(spark, paths.inbox, paths.output, paths.progress)
    searches = {
        "failed": {"wanted": {"status": ["500", "503"]}},
        "basket": {"wanted": {"method": ["POST"], "path": ["basket"]}},
        "finds": {"phrase": "find q", "excluded": {"user": ["crawler"]}},
    }
    return indexing.search_user_logs(spark, paths.output, json.dumps(searches))


LOG_INDEX_SEARCH_SQL = f"""
    WITH cut AS (
        SELECT produced_at, string_split({sql.utf8("msg_value")}, ' ') AS f FROM topic_messages WHERE topic = 'user_log'
    ), requests AS (
        SELECT *, {sql.terms("f[4]")} AS terms FROM cut
        WHERE len(f) = 6 AND NOT list_contains(f, '')
          AND regexp_full_match(f[5], '[0-9]{{3}}') AND regexp_full_match(f[6], '[0-9]{{1,18}}|-')
    ), found AS (
        SELECT 'failed' AS search_name, * FROM requests WHERE f[5] IN ('500', '503')
        UNION ALL SELECT 'basket', * FROM requests WHERE f[3] = 'POST' AND list_contains(terms, 'basket')
        UNION ALL SELECT 'finds', * FROM requests
        WHERE f[2] <> 'crawler' AND len(list_filter(terms, lambda term, i: term = 'find' AND terms[i + 1] = 'q')) > 0
    )
    SELECT search_name, {sql.bucket("produced_at")} AS hour_start, count(*) AS hits,
           count(DISTINCT nullif(f[1], '-')) AS clients,
           sum(coalesce(TRY_CAST(f[6] AS BIGINT), 0))::DECIMAL(38, 0) AS total_bytes
    FROM found GROUP BY ALL
"""


def search_hit_statistics(
    spark: SparkSession, data_dir: str, term: str = "timeout"
) -> DataFrame:
    """Aggregate the log lines that contain ``term`` by hour and service."""
    hits_df = read_table(spark, data_dir, "syslog_lines").filter(
        contains_term("line", term)
    )
    host_hits_df = hits_df.groupBy(
        floor_time("received_at", HOUR).alias("hour_start"), "host_id"
    ).agg(
        count_distinct("line_id").alias("lines"), F.min("received_at").alias("first_at")
    )
    services_df = read_table(spark, data_dir, "log_hosts").select("host_id", "service")
    return (
        lookup(host_hits_df, services_df, ["host_id"])
        .groupBy("hour_start", "service")
        .agg(
            F.sum("lines").alias("hit_lines"),
            F.count("host_id").alias("hit_hosts"),
            F.min("first_at").alias("first_at"),
        )
    )


SEARCH_HIT_STATISTICS_SQL = f"""
    SELECT {sql.bucket("received_at")} AS hour_start, service, count(*) AS hit_lines,
           count(DISTINCT host_id) AS hit_hosts, {sql.to_utc("min(received_at)")} AS first_at
    FROM {sql.DISTINCT_LINES} LEFT JOIN log_hosts USING (host_id)
    WHERE list_contains({sql.terms("line")}, 'timeout') GROUP BY ALL
"""


def _read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages").filter(col("topic") == topic)
