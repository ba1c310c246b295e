"""Small-file compaction for versioned tables."""

from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, regexp_extract

from loglathe.operators.joins import lookup
from loglathe.operators.local import create_local_df
from loglathe.plans.reuse import materialized, materialize_stats
from loglathe.tables.versioned import TableVersion, VersionedTable, partition_of

TARGET_FILE_BYTES = 64 << 20


def _files(table: VersionedTable, version: TableVersion) -> DataFrame:
    """Return one row per non-empty ``file``, with its size, row count and partition ``folder``."""
    df = table.read_with_origin(version)
    files_df = df.groupBy(
        *version.partition_by[:1], "origin.file", "origin.file_size"
    ).count()
    return files_df.withColumn(
        "folder", regexp_extract(version.part_holding("file"), "/(.*)", 1)
    )


def _aggregate_by_partition(files_df: DataFrame) -> DataFrame:
    return files_df.groupBy(*files_df.drop("file", "file_size", "count").columns).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("stored_bytes"),
        F.sum("count").alias("row_count"),
    )


def get_file_stats(
    table: VersionedTable, version: TableVersion | None = None
) -> DataFrame:
    """Return the number of ``files``, ``stored_bytes`` and ``row_count`` per value of the first partition column."""
    return _aggregate_by_partition(_files(table, version or table.current()))


def compact_files(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions that have more files than their size requires, and return the number compacted.

    Each task merges consecutive whole files totalling about ``target_bytes``, which keeps a large
    partition from becoming a bottleneck and preserves data clustering. The new files are published
    only after their row counts have been verified.
    """
    base = table.editable()
    files_df = materialized(_files(table, base))
    # Safe to collect: one row per partition directory, which is no more than the version file already lists.
    partitions_df = _aggregate_by_partition(files_df).withColumn(
        "needed", ceil(col("stored_bytes") / target_bytes)
    )
    fragmented_partitions = partitions_df.filter(col("files") > col("needed")).collect()
    if not fragmented_partitions:
        return 0

    row_counts = {
        partition.folder: partition.row_count for partition in fragmented_partitions
    }
    df = table.read_with_origin(
        base.with_parts(part for part in base.parts if partition_of(part) in row_counts)
    )
    df = df.withColumn("_file", col("origin.file")).drop("origin")
    assigned_df = lookup(
        df,
        materialize_stats(_assign_writers(files_df, fragmented_partitions)),
        ["_file"],
    ).drop("_file")
    repartitioned_df = assigned_df.repartitionById(
        sum(partition.needed for partition in fragmented_partitions), "_writer"
    )
    staged = table.stage(base, repartitioned_df.drop("_writer"))

    if {
        partition.folder: partition.row_count
        for partition in get_file_stats(table, staged).collect()
    } != row_counts:
        raise RuntimeError(
            "the compacted files hold other row counts than the old ones; nothing was published"
        )
    table.publish(
        staged,
        keep=[part for part in base.parts if partition_of(part) not in row_counts],
    )
    return len(fragmented_partitions)


def _assign_writers(files_df: DataFrame, partitions: list[Row]) -> DataFrame:
    """Assign each ``_file`` to a ``_writer`` task, balancing each partition's bytes across its writers."""
    writer_offsets = accumulate(
        (partition.needed for partition in partitions), initial=0
    )
    allocations = (
        (partition.folder, offset, partition.stored_bytes / partition.needed)
        for partition, offset in zip(partitions, writer_offsets)
    )
    allocations_df = create_local_df(
        files_df.sparkSession,
        allocations,
        "folder string, first_writer int, share double",
    )
    preceding_bytes = F.sum("file_size").over(
        Window.partitionBy("folder").orderBy("file")
    ) - col("file_size")
    writer_id = col("first_writer") + floor(preceding_bytes / col("share")).cast("int")
    return files_df.join(allocations_df, "folder").select(
        col("file").alias("_file"), writer_id.alias("_writer")
    )
