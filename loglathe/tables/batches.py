"""An append-only table with exactly-once writes, keyed by batch label."""

import json
import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglathe.sinks.files import FORMAT_OPTIONS, write_files
from loglathe.storage.paths import SharedPath

LABEL = "batch_label"


class BatchTable:
    """A table of Hive-style partitioned files, ``[<column>=<value>/]batch_label=<label>/``, readable by any tool.

    A batch is staged, committed with a single rename, and then moved into place. Appending the same label
    again only completes an interrupted move. The file system must support atomic directory renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | Sequence[str] | None = None,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._accepted = self._root / "_accepted"
        self._schema_file = self._root / "_schema.json"
        self._partition_by = (
            [partition_by]
            if isinstance(partition_by, str)
            else list(partition_by or ())
        )
        self._format = file_format

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed batches."""
        return self._accepted.names()

    def holds(self, label: str) -> bool:
        return (self._accepted / label).exists()

    def create(self, schema: StructType | str) -> None:
        """Write the schema file if it does not exist, so that the table can be read while empty."""
        if not self._schema_file.exists():
            self._schema_file.create(
                (
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema
                ).json()
            )

    def append(self, rows: DataFrame, label: str, skip_empty: bool = False) -> None:
        """Append ``rows`` as batch ``label``. If that batch is already committed, ``rows`` is not evaluated.

        With ``skip_empty``, the batch is not committed if its staged output has no rows.
        """
        if not re.fullmatch(r"[0-9A-Za-z][\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a batch label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if not self.holds(label):
            self.create(rows.schema)
            staging_dir = self._root / "_attempts" / uuid4().hex
            write_files(
                rows, (staging_dir / "rows").uri, self._format, self._partition_by
            )
            if skip_empty and self._is_empty(staging_dir / "rows", rows.schema):
                return
            staging_dir.rename(self._accepted / label)
        self.finish(label)

    def finish(self, label: str) -> None:
        """Move any remaining files of a committed batch into the table, making them visible to readers."""
        data_dir = self._accepted / label / "rows"
        batch_dir_name = f"{LABEL}={label}"
        if self._partition_by:
            for partition in self._partitions_in(data_dir):
                (data_dir / partition).rename(self._root / partition / batch_dir_name)
        elif data_dir.exists():
            data_dir.rename(self._root / batch_dir_name)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``label`` is given."""
        schema = StructType.fromJson(json.loads(self._schema_file.read_text()))
        reader = self._spark.read.format(self._format).options(
            **FORMAT_OPTIONS.get(self._format, {})
        )
        reader = reader.schema(StructType([*schema]).add(LABEL, "string")).option(
            "basePath", self._root.uri
        )
        directories = [self._root] if label is None else self._folders_of(label)
        return reader.load([directory.uri for directory in directories]).select(
            *schema.names
        )

    def _is_empty(self, data_dir: SharedPath, schema: StructType) -> bool:
        # Only the first task of a write can produce an empty file, so multiple files imply there are rows.
        if sum(not name.startswith("_") for name in data_dir.names()) > 1:
            return False
        return self._spark.read.load(data_dir.uri, self._format, schema).isEmpty()

    def _partitions_in(self, base_dir: SharedPath) -> list[str]:
        partitions = [name for name in base_dir.names() if "=" in name]
        for _ in self._partition_by[1:]:
            partitions = [
                f"{partition}/{name}"
                for partition in partitions
                for name in (base_dir / partition).names()
            ]
        return partitions

    def _folders_of(self, label: str) -> list[SharedPath]:
        parents = [self._root]
        if self._partition_by:
            parents = [
                self._root / partition for partition in self._partitions_in(self._root)
            ]
        return [
            batch_dir
            for parent in parents
            if (batch_dir := parent / f"{LABEL}={label}").exists()
        ]
