"""A versioned Parquet table with atomic commits.

Spark cannot safely overwrite a directory it is reading, so data is always written to new
directories, called parts, and each version is a small manifest listing its parts. Readers see a
consistent view of the latest version; a job that fails midway publishes nothing.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, struct, url_decode
from pyspark.sql.types import StructType

from loglathe.sinks.files import write_files
from loglathe.storage.paths import SharedPath

WRITE = "write_id"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents a table that does not exist yet.

    A part is the directory of one write or, in a partitioned table, of one write and one value of the
    first partition column. A file whose sibling files were rewritten becomes its own part. Writer
    metadata (``notes``) and side tables (``attachments``) are committed atomically with the data.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    parts: Sequence[str] = ()
    notes: dict = field(default_factory=dict)
    attachments: dict[str, TableVersion] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, manifest: dict) -> TableVersion:
        attachments = {
            name: cls.from_dict(attachment)
            for name, attachment in manifest["attachments"].items()
        }
        return cls(**{**manifest, "attachments": attachments})

    def with_parts(self, parts: Iterable[str]) -> TableVersion:
        return replace(self, parts=list(parts))

    def part_holding(self, file: str) -> Column:
        """Extract the part from a file path column. This parses the path, so apply it per file, not per row."""
        pattern = (
            f".*/({WRITE}=[^/]+/[^/]+)/"
            if self.partition_by
            else f".*/({WRITE}=[^/]+)/"
        )
        return url_decode(
            F.replace(regexp_extract(file, pattern, 1), lit("+"), lit("%2B"))
        )


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = SharedPath(spark, path)
        self._data = self._root / "data"
        self.path = self._root.uri

    def current(self) -> TableVersion:
        """Return the latest version, using exponential search to avoid listing all versions."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def editable(self) -> TableVersion:
        """Return the latest version, raising if it has attachments that must stay in sync with its rows."""
        version = self.current()
        if version.attachments:
            raise ValueError(
                f"only the job that keeps {sorted(version.attachments)} may change {self._root}"
            )
        return version

    def version(self, number: int) -> TableVersion:
        return (
            TableVersion.from_dict(json.loads(self._version_file(number).read_text()))
            if number
            else TableVersion()
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, by default the latest. Later writes do not affect the result."""
        df, columns = self._scan(version or self.current())
        return df.select(*columns)

    def read_with_origin(self, version: TableVersion | None = None) -> DataFrame:
        """Like ``read``, but add an ``origin`` struct with each row's source ``file`` and ``file_size``."""
        df, columns = self._scan(version or self.current())
        origin = struct(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("file_size"),
        )
        return df.select(*columns, origin.alias("origin"))

    def stage(
        self,
        base: TableVersion,
        rows: DataFrame,
        partition_by: Sequence[str] | None = None,
    ) -> TableVersion:
        """Write ``rows`` without making them visible to readers, and return the staged successor of ``base``."""
        partition_by = base.partition_by if partition_by is None else partition_by
        write_dir = f"{WRITE}={base.number + 1}-{uuid4().hex}"
        write_files(rows, (self._data / write_dir).uri, partition_by=partition_by)
        parts = [write_dir]
        if partition_by:
            parts = [
                f"{write_dir}/{subdir}"
                for subdir in (self._data / write_dir).names()
                if "=" in subdir
            ]
        return TableVersion(
            base.number + 1,
            rows.schema.jsonValue(),
            list(partition_by),
            parts,
            base.notes,
        )

    def attach(
        self,
        staged: TableVersion,
        name: str,
        rows: DataFrame,
        keep: Collection[str] = (),
    ) -> TableVersion:
        """Attach a side table to a staged version, made of the existing parts in ``keep`` followed by ``rows``."""
        attachment = self.stage(TableVersion(staged.number - 1), rows)
        return replace(
            staged,
            attachments={
                **staged.attachments,
                name: attachment.with_parts([*keep, *attachment.parts]),
            },
        )

    def publish(
        self, staged: TableVersion, keep: Collection[str] = (), **notes: object
    ) -> TableVersion:
        """Commit a staged version, retaining the existing parts in ``keep``.

        Raises ``FileExistsError`` if a concurrent writer has published since the version was staged.
        """
        version = replace(
            staged, parts=[*keep, *staged.parts], notes={**staged.notes, **notes}
        )
        self._version_file(version.number).create(json.dumps(asdict(version)))
        return version

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] | None = None,
        **notes: object,
    ) -> TableVersion:
        """Create the table or replace all its rows. ``rows`` may be derived from the table itself."""
        return self.publish(self.stage(self.current(), rows, partition_by), **notes)

    def append(self, rows: DataFrame, **notes: object) -> TableVersion:
        """Append rows, matching columns by name and filling missing columns with nulls."""
        base = self.editable()
        if base.schema:
            schema = StructType.fromJson(base.schema).toNullable()
            if unknown_columns := set(rows.columns) - set(schema.names):
                raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
            rows = rows.to(schema)
        return self.publish(self.stage(base, rows), keep=base.parts, **notes)

    def replace_partitions(self, rows: DataFrame) -> TableVersion:
        """Overwrite the partitions present in ``rows``, matching on the first partition column only."""
        base = self.editable()
        if not base.partition_by:
            raise ValueError("the table is not partitioned")
        staged = self.stage(base, rows)
        replaced_dirs = {partition_of(part) for part in staged.parts}
        return self.publish(
            staged,
            keep=[
                part for part in base.parts if partition_of(part) not in replaced_dirs
            ],
        )

    def save_snapshot(self, label: str) -> None:
        """Tag the current version with a permanent label. No data is copied, since parts are immutable."""
        self._snapshot_file(label).create(str(self.current().number))

    def snapshot(self, label: str) -> TableVersion:
        return self.version(int(self._snapshot_file(label).read_text()))

    def restore(self, label: str) -> TableVersion:
        """Roll back to a snapshot by publishing it as a new version, so the reverted versions stay readable."""
        return self.publish(
            replace(self.snapshot(label), number=self.current().number + 1)
        )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List the data directories not referenced by a snapshot or the latest ``keep_versions`` versions.

        They are safe to delete once no reader is using an older version. Staged writes that could still be
        published are never listed.
        """
        latest = self.current().number
        retained = [
            self.version(number)
            for number in range(latest, max(latest - max(keep_versions, 1), 0), -1)
        ]
        retained += [
            self.snapshot(label) for label in (self._root / "snapshots").names()
        ]
        retained += [
            attachment
            for version in retained
            for attachment in version.attachments.values()
        ]
        referenced_dirs = {
            part.partition("/")[0] for version in retained for part in version.parts
        }
        unreferenced_dirs = (
            name for name in self._data.names() if name not in referenced_dirs
        )
        return [
            (self._data / name).uri
            for name in unreferenced_dirs
            if int(re.search(r"=(\d+)-", name)[1]) <= latest
        ]

    def _scan(self, version: TableVersion) -> tuple[DataFrame, list[str]]:
        if not version.schema:
            raise FileNotFoundError(f"there is no table at {self._root}")
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(StructType([*schema]).add(WRITE, "string"))
        paths = [(self._data / part).uri for part in version.parts]
        df = (
            reader.option("basePath", self._data.uri).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )
        return df, schema.names

    def _version_file(self, number: int) -> SharedPath:
        return self._root / "versions" / f"{number}.json"

    def _snapshot_file(self, label: str) -> SharedPath:
        if not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(
                f"a snapshot label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        return self._root / "snapshots" / label


def partition_of(part: str) -> str:
    """Return a part's ``column=value`` directory, or an empty string for an unpartitioned table."""
    subdir = part.partition("/")[2].partition("/")[0]
    return subdir if "=" in subdir else ""


def as_part(file: str) -> str:
    """Convert a data file URI reported by Spark to a single-file part."""
    return unquote(file[file.rindex(f"/{WRITE}=") + 1 :])
