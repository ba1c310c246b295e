"""Text file sink that rolls over to a new file on a time interval, regardless of batch size."""

import time
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loglathe.operators.user_functions import make_partition_visitor, foreach_partition
from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import resolve_filesystem
from loglathe.tables.batches import BatchTable

LINES_PER_WRITE = 1000
FILE_SCHEMA = "file_name string, size long"


class RollingFileSink:
    """Writes each labelled batch exactly once to a flat directory of text files.

    Tasks write hidden staging files. Files from successful tasks are committed under the batch's label,
    and only then published by renaming them. Published files are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder).uri
        self._closed = BatchTable(spark, f"{folder}/_closed")
        self._closed.create(FILE_SCHEMA)

    def files(self) -> DataFrame:
        """Return the ``file_name`` and ``size`` of every committed file."""
        return self._closed.read()

    def append(self, lines: DataFrame, label: str, roll_seconds: float) -> None:
        """Write each ``line`` followed by a line feed, checking for rollover every ``LINES_PER_WRITE`` lines."""
        folder = self._folder

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_filesystem(folder)
            blocks = (
                b"\n".join(
                    [
                        *batch["line"][start : start + LINES_PER_WRITE].to_numpy(
                            zero_copy_only=False
                        ),
                        b"",
                    ]
                )
                for batch in batches
                for start in range(0, len(batch), LINES_PER_WRITE)
            )
            block = next(blocks, None)
            while block:
                name = f"{uuid4().hex}.txt"
                size = 0
                deadline = time.monotonic() + roll_seconds
                with file_system.open_output_stream(f"{root}/.{name}") as file:
                    while block and (size == 0 or time.monotonic() < deadline):
                        size += file.write(block)
                        block = next(blocks, None)
                yield pa.record_batch({"file_name": [name], "size": [size]})

        def publish_file(file: dict) -> None:
            file_system, root = resolve_filesystem(folder)
            if (
                file_system.get_file_info(f"{root}/.{file['file_name']}").type
                == FileType.File
            ):
                file_system.move(
                    f"{root}/.{file['file_name']}", f"{root}/{file['file_name']}"
                )

        self._closed.append(
            lines.select(col("line").cast("binary")).mapInArrow(
                write_partition, FILE_SCHEMA
            ),
            label,
        )
        foreach_partition(
            self._closed.read(label), make_partition_visitor(publish_file)
        )
