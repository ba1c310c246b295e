"""Read WARC files and resolve not-modified revisit records to their original responses.

A crawler that receives "304 Not Modified" archives no payload. The payload is taken from the latest
earlier full response for the same URL, provided that the validators match (RFC 9111, 4.3.4).
"""

import io
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from loglathe.functions.text import decode_utf8
from loglathe.llm.steps import stored, with_struct_fields
from loglathe.llm.urls import canonical_url
from loglathe.operators.joins import lookup
from loglathe.operators.ordered import with_window_measures, running_max
from loglathe.sources.raw_files import BATCH_BYTES, distribute_files, list_files
from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import resolve_filesystem

HEADER_TERMINATOR = "\r\n\r\n"
# Headers that a 304 response may update. None of them describes the stored payload or the connection.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by Content-Length, skipping lines between records and yielding truncated ones as is."""
    header_lines = []
    for line in stream:
        if header_lines or line.startswith(b"WARC/"):
            header_lines.append(line)
        if header_lines and not line.strip():
            header_block = b"".join(header_lines)
            header_lines = []
            length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header_block)
            yield header_block + stream.read(
                int(length_match[1]) if length_match else 0
            )
    if header_lines:
        yield b"".join(header_lines)


def read_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of .warc and .warc.gz files into rows of ``file_name`` and raw ``record``."""
    uri = SharedPath(spark, directory).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with io.BufferedReader(
                file_system.open_input_stream(f"{root}/{name}")
            ) as stream:
                for record in _split_records(stream):
                    rows.append({"file_name": name, "record": record})
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    warc_files_df = list_files(spark, directory).filter(
        col("file_name").rlike(r"\.warc(\.gz)?$")
    )
    return distribute_files(warc_files_df).mapInArrow(
        read_partition, "file_name string, record binary"
    )


def extract_header(headers: Column, name: str) -> Column:
    """Return the value of the first header called ``name`` (case-insensitive), or null if absent or blank."""
    return nullif(
        regexp_extract(headers, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*[^\s])", 1),
        lit(""),
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Replace the binary ``record`` column with its parsed fields. Missing or malformed fields become null.

    The fields are ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``, ``payload_digest``,
    ``truncated`` (marked as truncated, or shorter than its Content-Length), and the HTTP ``status``,
    ``headers`` (CRLF-separated lines) and ``payload``.
    """
    header_text = substring_index(decode("record", "ISO-8859-1"), HEADER_TERMINATOR, 2)

    def parse_fields(header_blocks: Column) -> Column:
        warc, http = (
            regexp_replace(get(header_blocks, index), r"\r\n[ \t]+", " ")
            for index in (0, 1)
        )
        warc_end, http_size = (
            length(get(header_blocks, index)) + len(HEADER_TERMINATOR)
            for index in (0, 1)
        )
        is_incomplete = length("record") - warc_end < extract_header(
            warc, "Content-Length"
        ).try_cast("long")
        return struct(
            extract_header(warc, "WARC-Record-ID").alias("record_id"),
            lower(extract_header(warc, "WARC-Type")).alias("record_type"),
            btrim(
                decode_utf8(
                    encode(extract_header(warc, "WARC-Target-URI"), "ISO-8859-1")
                ),
                lit("<>"),
            ).alias("url"),
            extract_header(warc, "WARC-Date").try_cast("timestamp").alias("fetched_at"),
            extract_header(warc, "WARC-Profile").alias("profile"),
            extract_header(warc, "WARC-Payload-Digest").alias("payload_digest"),
            (
                extract_header(warc, "WARC-Truncated").isNotNull()
                | is_incomplete.eqNullSafe(True)
            ).alias("truncated"),
            regexp_extract(http, r"^HTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            regexp_extract(http, r"(?s)^HTTP/[^\n]*\n(.*[^\s])", 1).alias("headers"),
            substr("record", warc_end + http_size + 1).alias("payload"),
        )

    # Bind the header blocks to a lambda variable so that they are extracted only once per record.
    return with_struct_fields(
        raw_df, transform(array(split(header_text, HEADER_TERMINATOR)), parse_fields)[0]
    ).drop("record")


def _validate_revisit(revisit: Column, response: Column) -> Column:
    """Compare the strongest validator present in both records. A weak ETag also matches its strong form."""

    def strip_weak_prefix(etag: Column) -> Column:
        return regexp_replace(etag, "^W/", "")

    etag = revisit["etag"]
    stored_etag = response["etag"]
    etag_matches = when(
        etag.startswith("W/"), strip_weak_prefix(etag) == strip_weak_prefix(stored_etag)
    ).otherwise(etag == stored_etag)
    digest_matches = lower(revisit["payload_digest"]) == lower(
        response["payload_digest"]
    )
    validator_matches = coalesce(
        etag_matches,
        revisit["last_modified"] == response["last_modified"],
        digest_matches,
    )
    return (
        when(response.isNull(), "no_response")
        .when(~validator_matches | ~digest_matches, "validator_mismatch")
        .when(
            validator_matches | (etag.isNull() & revisit["last_modified"].isNull()),
            "resolved",
        )
        .otherwise("unverifiable")
    )


def merge_headers(
    stored_headers: Column,
    new_headers: Column,
    updatable_headers: Sequence[str] = UPDATABLE_HEADERS,
) -> Column:
    """Merge the ``updatable_headers`` of ``new_headers`` into ``stored_headers``, replacing all lines of the same name."""

    def get_header_name(line: Column) -> Column:
        return lower(substring_index(line, ":", 1))

    def split_lines(block: Column) -> Column:
        return array_remove(split(coalesce(block, lit("")), "\r?\n"), "")

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, get_header_name)
        return concat(
            F.filter(
                split_lines(stored_headers),
                lambda line: ~array_contains(updated_names, get_header_name(line)),
            ),
            updates,
        )

    updates = F.filter(
        split_lines(new_headers),
        lambda line: get_header_name(line).isin(
            [name.lower() for name in updatable_headers]
        ),
    )
    return array_join(transform(array(updates), apply_updates)[0], "\r\n")


def resolve_revisits(
    records_df: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per distinct not-modified revisit in the parsed ``records_df``, joined to its original response.

    A revisit matches the latest non-truncated 200 response with the same canonical URL and a strictly
    earlier timestamp; the greatest record ID breaks ties. The ``outcome`` is 'no_response' (also for a null
    URL or timestamp), 'validator_mismatch', 'unverifiable' (the response lacks the revisit's validators) or
    'resolved'. Only resolved rows have merged ``headers`` and a ``payload``. The other columns are
    ``record_id``, ``url``, ``canonical_url``, ``fetched_at``, ``response_id`` and ``response_at``.

    The as-of join shuffles no payloads, and a hot URL with a third of all records is spread over many tasks.
    """
    record_type = col("record_type")
    status = col("status")
    is_response = (
        (record_type == "response")
        & (status == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    is_response &= col("payload").isNotNull() & col("fetched_at").isNotNull()
    is_revisit = (record_type == "revisit") & (
        col("profile").contains("server-not-modified") | (status == 304)
    )
    metadata_cols = ["record_id", "url", "fetched_at", "payload_digest", "headers"]
    dedup_key_json = to_json(
        struct(*metadata_cols, unix_micros("fetched_at"), xxhash64("payload"))
    )
    relevant_df = records_df.filter(is_response | is_revisit).select(
        unhex(md5(dedup_key_json)).alias("key"),
        (record_type == "response").alias("is_response"),
        *metadata_cols,
        canonical_url(col("url")).alias("canonical_url"),
        extract_header(col("headers"), "ETag").alias("etag"),
        extract_header(col("headers"), "Last-Modified").alias("last_modified"),
        "payload",
    )
    relevant_df = stored(relevant_df.dropDuplicates(["key", "is_response"]))

    metadata = struct(
        "fetched_at", "record_id", "key", "etag", "last_modified", "payload_digest"
    )
    candidate_response = when(
        col("is_response") & col("canonical_url").isNotNull(), metadata
    )
    timeline_df = relevant_df.drop("payload").withColumn("offered", candidate_response)
    asof_df = with_window_measures(
        timeline_df,
        ["canonical_url"],
        ["fetched_at", "is_response", "key"],
        latest=running_max("offered"),
    )
    validated_df = asof_df.filter(~col("is_response")).withColumn(
        "outcome", _validate_revisit(metadata, col("latest"))
    )
    # Unresolved revisits keep their own key as the join key, which avoids skew and matches no response.
    join_key = when(col("outcome") == "resolved", col("latest.key")).otherwise(
        col("key")
    )
    output_cols = ["record_id", "url", "canonical_url", "fetched_at", "outcome"]
    response_cols = {
        "response_id": col("latest.record_id"),
        "response_at": col("latest.fetched_at"),
    }
    revisits_df = stored(
        validated_df.withColumns({**response_cols, "key": join_key}).select(
            *output_cols, *response_cols, "key", "headers"
        )
    )

    responses_df = relevant_df.filter("is_response").select(
        "key", col("headers").alias("stored_headers"), "payload"
    )
    merged_headers = merge_headers(
        col("stored_headers"), col("headers"), updatable_headers
    )
    headers = when(col("outcome") == "resolved", merged_headers)
    return lookup(revisits_df, responses_df, ["key"]).select(
        *output_cols, *response_cols, headers.alias("headers"), "payload"
    )
