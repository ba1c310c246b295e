"""A complete custom data source, usable as is or as a reference for writing another.

Each task writes one compressed Arrow file. A write becomes visible only once its manifest is
committed, so files from failed, retried or incomplete tasks are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import (
    files_in,
    resolve_filesystem,
    read_json,
    write_json,
)

MANIFEST_SUFFIX = ".manifest"


class RecordFilesDataSource(DataSource):
    """Batch source and batch or streaming sink. Its only option is ``folder``, a fully qualified URI."""

    @classmethod
    def name(cls) -> str:
        return "record_files"

    def schema(self) -> StructType:
        for manifest in _read_manifests(self.options["folder"]):
            return StructType.fromJson(manifest["schema"])
        raise FileNotFoundError(f"no completed write in {self.options['folder']}")

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["folder"])

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _BatchWriter(self.options["folder"], schema, overwrite)

    def streamWriter(
        self, schema: StructType, overwrite: bool
    ) -> DataSourceStreamArrowWriter:
        if "checkpointLocation" not in self.options:
            raise ValueError(
                "a stream of record files needs the option checkpointLocation"
            )
        return _StreamWriter(
            self.options["folder"],
            schema,
            overwrite,
            self.options["checkpointLocation"],
        )


def _read_manifests(folder: str) -> Iterator[dict]:
    names = (file.name for file in files_in(folder))
    return (read_json(folder, name) for name in names if name.endswith(MANIFEST_SUFFIX))


@dataclass
class _CommitMessage(WriterCommitMessage):
    files: list[str]


class _BaseWriter:
    def __init__(self, folder: str, schema: StructType, overwrite: bool):
        if overwrite:
            raise ValueError("record files can only be appended to")
        self.folder, self.schema = folder, schema

    def write(self, batches: Iterator[pa.RecordBatch]) -> _CommitMessage:
        first_batch = next(batches, None)
        if first_batch is None:
            return _CommitMessage([])
        file_system, root = resolve_filesystem(self.folder)
        name = f"{uuid4().hex}.records"
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with (
            file_system.open_output_stream(f"{root}/{name}") as file,
            pa.ipc.new_stream(file, first_batch.schema, options=options) as stream,
        ):
            for batch in chain([first_batch], batches):
                stream.write_batch(batch)
        return _CommitMessage([name])

    def publish(self, name: str, messages: list[_CommitMessage]) -> None:
        files = [file for message in messages for file in message.files]
        write_json(
            self.folder,
            name + MANIFEST_SUFFIX,
            {"schema": self.schema.jsonValue(), "files": files},
        )


class _BatchWriter(_BaseWriter, DataSourceArrowWriter):
    def commit(self, messages: list[_CommitMessage]) -> None:
        self.publish(uuid4().hex, messages)


class _StreamWriter(_BaseWriter, DataSourceStreamArrowWriter):
    def __init__(
        self, folder: str, schema: StructType, overwrite: bool, checkpoint_location: str
    ):
        super().__init__(folder, schema, overwrite)
        self.checkpoint = checkpoint_location

    def commit(self, messages: list[_CommitMessage], batchId: int) -> None:
        """Commit a manifest named by query ID and batch ID, so retries are idempotent and queries don't collide."""
        name = f"{read_json(self.checkpoint, 'metadata')['id']}-{batchId}"
        if not any(
            files_in(self.folder, lambda file_name: file_name == name + MANIFEST_SUFFIX)
        ):
            self.publish(name, messages)


class _Reader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(file)
            for manifest in _read_manifests(self.folder)
            for file in manifest["files"]
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            file_system, root = resolve_filesystem(self.folder)
            with file_system.open_input_stream(f"{root}/{partition.value}") as file:
                yield from pa.ipc.open_stream(file)


def register(spark: SparkSession) -> None:
    """Register the 'record_files' format. Writers resolve it from the calling thread's active session."""
    spark.dataSource.register(RecordFilesDataSource)
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def write_records(df: DataFrame, folder: str) -> None:
    """Append ``df`` to a directory of record files."""
    target = SharedPath(df.sparkSession, folder)
    target.make_folder()
    register(df.sparkSession)
    df.write.format(RecordFilesDataSource.name()).option("folder", target.uri).mode(
        "append"
    ).save()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed record files in a directory, using the stored schema."""
    register(spark)
    return (
        spark.read.format(RecordFilesDataSource.name())
        .option("folder", SharedPath(spark, folder).uri)
        .load()
    )
