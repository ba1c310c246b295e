"""Jobs that process folders of fully written log files."""

from collections.abc import Iterator
from itertools import chain, count

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lower, md5, split, when

from loglathe.functions.events import EVENT_SCHEMA, event
from loglathe.functions.text import byte_length, decode_utf8, words
from loglathe.operators.user_functions import foreach_partition
from loglathe.schemas import read_with_table_schema
from loglathe.sinks.files import write_files
from loglathe.sinks.inspection import log_events
from loglathe.sources.folder_watch import watch_folder
from loglathe.sources.formats import read_text
from loglathe.sources.raw_files import (
    distribute_files,
    list_files,
    read_lines,
    read_numbered_lines,
    whole_file_ranges,
)
from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import resolve_filesystem
from loglathe.streaming.flow import AVAILABLE_NOW, MicroBatch, Pace, for_each_batch
from loglathe.tables.batches import BatchTable

DONE_SUFFIX = ".COMPLETED"


def show_line_events(
    spark: SparkSession, folder: str, max_logged: int = 20
) -> DataFrame:
    """Convert each line of a folder's files to an event, and log up to ``max_logged`` events for inspection."""
    lines = read_numbered_lines(list_files(spark, folder), folder)
    events = lines.select(*event("line", file="file_name", line_no="line_no"))
    log_events(events, max_logged)
    return events


def count_words(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Count the words in a folder's files, write tab-separated count and word lines, and read them back."""
    lines = read_lines(whole_file_ranges(list_files(spark, folder)), folder)
    counts = (
        lines.select(explode(words(decode_utf8("line"))).alias("word"))
        .groupBy("word")
        .count()
    )
    write_files(counts.select(concat_ws("\t", "count", "word")), output, "text")
    fields = split("line", "\t")
    return read_text(spark, output).select(
        fields[1].alias("word"), fields[0].cast("long").alias("occurrences")
    )


def ingest_spool_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Ingest the lines of each new file in a spool folder as events, then mark the file as completed.

    A file must be complete when it appears, so move it into the folder rather than writing it in place.
    Each event records its source file in the 'file' header.
    """
    table = BatchTable(spark, output)
    table.create(EVENT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        lines = read_lines(
            whole_file_ranges(batch.rows.select("file_name", "size")), folder
        )
        table.append(lines.select(*event("line", file="file_name")), batch.label)
        _mark_completed(batch.rows, SharedPath(spark, folder).uri)

    changes = watch_folder(spark, folder, progress, ignore=f"*{DONE_SUFFIX}", pace=pace)
    for_each_batch(
        changes.filter(col("size").isNotNull()),
        process_batch,
        progress,
        pace,
        stepwise=True,
    )


def _mark_completed(files: DataFrame, folder: str) -> None:
    """Add ``DONE_SUFFIX`` to the listed files on the executors. Idempotent, and never overwrites a file."""

    def rename_files(rows: Iterator[dict]) -> None:
        file_system, root = resolve_filesystem(folder)
        for row in rows:
            path = f"{root}/{row['file_name']}"
            file_info = file_system.get_file_info(path)
            if (file_info.size, file_info.mtime_ns) == (row["size"], row["modified"]):
                candidate_paths = chain(
                    [path + DONE_SUFFIX], (f"{path}.{n}{DONE_SUFFIX}" for n in count(1))
                )
                target_path = next(
                    candidate
                    for candidate in candidate_paths
                    if file_system.get_file_info(candidate).type == FileType.NotFound
                )
                file_system.move(path, target_path)

    foreach_partition(distribute_files(files), rename_files)


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file against the MD5 recorded by its writer: 'missing', 'unchecked', 'ok' or 'corrupt'."""
    status = (
        when(col("file_bytes").isNull(), "missing")
        .when(col("written_md5").isNull(), "unchecked")
        .when(lower("written_md5") == md5("file_bytes"), "ok")
        .otherwise("corrupt")
    )
    return files.select(
        "file_name",
        byte_length("file_bytes").alias("size_bytes"),
        status.alias("verdict"),
    )


def verify_checksums(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Verify stored files against their checksums, reading each file once.

    Writes two tables under ``output``: ``verdicts`` for all files, and ``damaged`` for corrupt and missing ones.
    """
    results = check_files(read_with_table_schema(spark, source, "spool_files"))
    write_files(results, f"{output}/verdicts")
    stored_results = spark.read.schema(results.schema).parquet(f"{output}/verdicts")
    write_files(
        stored_results.filter(col("verdict").isin("corrupt", "missing")),
        f"{output}/damaged",
    )
    return stored_results
