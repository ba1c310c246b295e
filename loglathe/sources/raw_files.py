"""Read a flat directory of raw files, either whole or line by line.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and do not
expose the byte offset of a line. A log collector needs both those files and the offsets, so here the
listing is a DataFrame that Spark distributes across tasks, and the tasks read the bytes directly.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, greatest, least, lit
from pyspark.sql.types import StructType

from loglathe.functions.numbers import inclusive_range
from loglathe.operators.joins import lookup
from loglathe.plans.reuse import materialized
from loglathe.plans.settings import get_parallelism
from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import files_in, resolve_filesystem

CHUNK_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
LOOK_BACK_BYTES = 64 << 10
FILES_PER_PAGE = 10_000

FileCheck = Callable[[pa.NativeFile, dict], bool]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``size`` of every file currently in a directory."""
    uri = SharedPath(spark, folder).uri

    def generate_listing(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in batched(files_in(uri), FILES_PER_PAGE):
            yield pa.record_batch(
                {
                    "file_name": [file.name for file in page],
                    "size": [file.size for file in page],
                }
            )

    return materialized(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_listing, "file_name string, size long"
        )
    )


def distribute_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by name across the cluster, with many files per task."""
    return files.repartition(get_parallelism(files.sparkSession), "file_name")


def read_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's full ``content``, preserving the listing's partitioning and row order."""
    uri = SharedPath(files.sparkSession, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, name in enumerate(batch["file_name"].to_pylist(), start=1):
                with file_system.open_input_file(f"{root}/{name}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or files_read == len(batch):
                    rows = batch.slice(files_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(
        read_partition, StructType([*files.schema]).add("content", "binary")
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Scan backwards for the start of the line that contains byte ``offset``."""
    while offset > 0:
        block_start = max(offset - LOOK_BACK_BYTES, 0)
        line_feed_index = file.read_at(offset - block_start, block_start).rfind(b"\n")
        if line_feed_index >= 0:
            return block_start + line_feed_index + 1
        offset = block_start
    return 0


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int, closed: bool
) -> tuple[int, list[bytes]]:
    """Read the lines whose line feed falls in a byte range. Return the first line's offset and the lines."""
    data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise EOFError("a file is shorter than when it was listed")
    if not closed and b"\n" not in data:
        return start, []
    line_start = _find_line_start(file, start)
    *lines, remainder = (file.read_at(start - line_start, line_start) + data).split(
        b"\n"
    )
    return line_start, [*lines, remainder] if closed and remainder else lines


def _split_ranges(ranges: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split byte ranges into chunks of at most ``chunk_bytes``, so that large files are read in parallel."""
    start, end = col("start"), col("end")
    last_chunk = greatest(floor((end - start - 1) / chunk_bytes), lit(0))
    chunk_start = start + col("_chunk") * chunk_bytes
    bounds = {
        "start": chunk_start,
        "end": least(chunk_start + chunk_bytes, end),
        "closed": col("closed") & (col("_chunk") == last_chunk),
    }
    return (
        ranges.withColumn("_chunk", explode(inclusive_range(0, last_chunk)))
        .withColumns(bounds)
        .drop("_chunk")
    )


def whole_file_ranges(files: DataFrame) -> DataFrame:
    """Add a byte range covering the whole of each file, for files that are no longer being written."""
    return files.withColumns(
        {"start": lit(0).cast("long"), "end": col("size"), "closed": lit(True)}
    )


def read_lines(
    ranges: DataFrame,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    still_there: FileCheck | None = None,
) -> DataFrame:
    """Read byte ranges (``file_name``, ``start``, ``end``, ``closed``) as one row per line.

    A line belongs to the range that contains its line feed, so ranges can be split at any byte. Bytes
    after the last line feed form a line only in a ``closed`` range. Output rows keep their range's
    columns and add ``line``, ``start_byte`` and ``place``, the one-based line number within the chunk.

    If ``still_there`` is given, a chunk whose file is missing, truncated or fails that check yields one
    row with a null line, instead of raising an error or returning data from a replacement file.
    """
    uri = SharedPath(ranges.sparkSession, folder).uri

    def read_chunk(
        file_system, path: str, chunk: dict
    ) -> tuple[int, list[bytes | None]]:
        try:
            with file_system.open_input_file(path) as file:
                result = _read_lines_in_range(
                    file, chunk["start"], chunk["end"], chunk["closed"]
                )
                if still_there is None or still_there(file, chunk):
                    return result
        except (FileNotFoundError, EOFError):
            if still_there is None:
                raise
        return chunk["start"], [None]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            lines, line_metadata, buffered_bytes = [], [], 0
            for index, chunk in enumerate(batch.to_pylist()):
                first_offset, chunk_lines = read_chunk(
                    file_system, f"{root}/{chunk['file_name']}", chunk
                )
                lengths = np.array(
                    [len(line or b"") + 1 for line in chunk_lines], np.int64
                )
                line_numbers = np.arange(1, len(chunk_lines) + 1)
                line_metadata.append(
                    np.stack(
                        [
                            np.full_like(line_numbers, index),
                            first_offset + lengths.cumsum() - lengths,
                            line_numbers,
                        ]
                    )
                )
                lines += chunk_lines
                buffered_bytes += lengths.sum()
                if buffered_bytes >= BATCH_BYTES or index == len(batch) - 1:
                    chunk_indices, start_bytes, line_numbers = np.hstack(line_metadata)
                    columns = [
                        *batch.take(chunk_indices).columns,
                        pa.array(lines, pa.binary()),
                        start_bytes,
                        line_numbers,
                    ]
                    yield pa.record_batch(
                        columns, [*batch.schema.names, "line", "start_byte", "place"]
                    )
                    lines, line_metadata, buffered_bytes = [], [], 0

    chunks = _split_ranges(ranges, chunk_bytes).repartition(
        get_parallelism(ranges.sparkSession), "file_name", "start"
    )
    schema = (
        StructType([*chunks.schema])
        .add("line", "binary")
        .add("start_byte", "long")
        .add("place", "long")
    )
    return chunks.mapInArrow(read_partition, schema)


def read_numbered_lines(
    files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every ``line`` of the listed files with its ``file_name`` and one-based ``line_no``.

    Lines are never shuffled. Only multi-chunk files are read twice, with the first pass counting the
    lines that precede each chunk.
    """
    chunks = _split_ranges(whole_file_ranges(files), chunk_bytes)
    non_final_chunks = chunks.filter(~col("closed"))
    if non_final_chunks.isEmpty():
        chunks = chunks.withColumn("ahead", lit(0))
    else:
        line_counts = (
            read_lines(non_final_chunks, folder, chunk_bytes)
            .groupBy("file_name", "start")
            .count()
        )
        preceding_chunks = (
            Window.partitionBy("file_name")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        line_offset = coalesce(F.sum("count").over(preceding_chunks), lit(0))
        chunks = lookup(
            chunks, materialized(line_counts), ["file_name", "start"]
        ).withColumn("ahead", line_offset)
    lines = read_lines(chunks, folder, chunk_bytes)
    return lines.select(
        "file_name", (col("ahead") + col("place")).alias("line_no"), "line"
    )
