"""Compact many small files into a few large ones to reduce file system overhead."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, substring_index

from loglathe.functions.text import byte_length
from loglathe.operators.ordered import with_window_measures, running_sum
from loglathe.sources.raw_files import list_files, read_contents
from loglathe.tables.versioned import VersionedTable

FILES_PER_PACKER = 500
MIN_PACKERS = 8


def pack_small_files(
    spark: SparkSession, folder: str, archive: str, target_bytes: int = 128 << 20
) -> None:
    """Compact a directory's files into an archive sorted by name, leaving the source unchanged.

    Only the file listing is shuffled: each task copies a range of file names totaling about
    ``target_bytes``. The archive is published only after verifying that it contains every listed file.
    """
    files_df = list_files(spark, folder)
    entry_size = col("size") + byte_length("file_name")
    num_files, total_size = files_df.agg(
        count("*"), coalesce(F.sum(entry_size), lit(1))
    ).first()
    # Opening small files costs more than reading them, so even a low-volume directory is split across a few tasks.
    num_partitions = max(
        math.ceil(total_size / target_bytes),
        min(math.ceil(num_files / FILES_PER_PACKER), MIN_PACKERS),
    )
    partition_id = floor(
        (col("filled") - entry_size) / total_size * num_partitions
    ).cast("int")
    partitioned_df = with_window_measures(
        files_df, [], ["file_name"], filled=running_sum(entry_size)
    ).repartitionById(num_partitions, partition_id)

    table = VersionedTable(spark, archive)
    contents_df = read_contents(
        partitioned_df.select("file_name").sortWithinPartitions("file_name"), folder
    )
    staged_version = table.stage(
        table.current(), contents_df.withColumn("size", byte_length("content"))
    )
    if missing_files := files_df.join(
        table.read(staged_version), ["file_name", "size"], "left_anti"
    ).take(3):
        raise RuntimeError(
            f"files are missing from the archive or changed while it was packed: {missing_files}"
        )
    table.publish(staged_version)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return each archived ``file_name`` with its ``content``, ``size`` and containing ``archive_file``."""
    entries_df = VersionedTable(spark, archive).read_with_origin()
    return entries_df.withColumn(
        "archive_file", substring_index("origin.file", "/", -1)
    ).drop("origin")


def fetch_file(spark: SparkSession, archive: str, name: str) -> bytes:
    """Return an archived file's content. Names are sorted, so Parquet statistics prune almost all other data."""
    rows = (
        VersionedTable(spark, archive)
        .read()
        .filter(col("file_name") == name)
        .select("content")
        .collect()
    )
    if not rows:
        raise FileNotFoundError(f"{name} is not in the archive {archive}")
    return bytes(rows[0].content)
