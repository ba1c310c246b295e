"""A streaming source that reports new, modified and deleted files in a flat directory.

It emits file metadata only; ``raw_files.read_lines`` reads the contents on the executors. The source
writes the directory listing in pages, sharded by a hash of the file name, and keeps only a digest of
each shard. A micro-batch has one task per shard whose digest has changed, which joins the new pages
with the known files. Changes beyond the task's share of the rate limit go to a backlog file, which
later batches consume in row ranges. Stored files are immutable, so batches replay deterministically.

The source admits one batch at a time, so flows that read it must run ``stepwise``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fnmatch import fnmatchcase
from hashlib import md5
from typing import NamedTuple
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from loglathe.plans.settings import get_parallelism
from loglathe.sources.raw_files import CHUNK_BYTES, read_lines
from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import (
    ListedFile,
    files_in,
    resolve_filesystem,
    read_json,
    write_json,
)
from loglathe.streaming.flow import AVAILABLE_NOW, Pace

LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
PAGE_ROWS = 2048


class _Shard(NamedTuple):
    """Shard state: its latest listing, its task's rate limits, and the number of backlog rows ``reported`` so far."""

    listing: str = ""
    max_files: float = math.inf
    max_bytes: float = math.inf
    pages: int = 0
    digest: int = 0
    reported: int = 0


def _count_new_bytes(changes: pa.Table) -> np.ndarray:
    """Return the number of bytes to read for each change."""
    size, size_before = (
        changes[name].fill_null(0).to_numpy() for name in ("size", "size_before")
    )
    return np.where(size > size_before, size - size_before, size)


class FolderWatchDataSource(DataSource):
    """Streaming data source for file changes. See ``watch_folder`` for its options."""

    @classmethod
    def name(cls) -> str:
        return "folder_watch"

    def schema(self) -> str:
        return "file_name string, size_before long, size long, modified long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingStreamReader(**self.options)


class _ListingStreamReader(DataSourceStreamReader):
    def __init__(
        self,
        folder: str,
        listings: str,
        shards: str,
        pattern: str,
        ignore: str,
        follow: str,
        **limits: str,
    ):
        self.folder = folder
        self.listings = listings
        self.shards = int(shards)
        self.pattern = pattern
        self.ignore = ignore
        self.follow = follow == "true"
        self.max_files, self.max_bytes = (
            float(limits.get(name, math.inf)) for name in ("max_files", "max_bytes")
        )
        self.step: int | None = None
        self.has_listed = False

    def initialOffset(self) -> dict:
        return {"step": 0}

    def latestOffset(self) -> dict:
        """Admit the next batch of changes. Within a run, the directory is relisted only once the backlog is drained."""
        if self.step is None:
            step_files = files_in(self.listings, lambda name: name.endswith(".json"))
            self.step = max(
                (int(file.name.removesuffix(".json")) for file in step_files), default=0
            )
        shards = self._shards_at(self.step)
        try:
            pending_counts = list(map(self._waiting, shards))
        except FileNotFoundError:
            # The previous run stopped before the tasks of its last step ran, so process that step first.
            return {"step": self.step}
        if not self.has_listed or (self.follow and not any(pending_counts)):
            next_shards, self.has_listed = self._list(shards, pending_counts), True
        else:
            next_shards = self._admit(shards, pending_counts)
        if next_shards != shards:
            self.step += 1
            write_json(self.listings, f"{self.step}.json", next_shards)
        return {"step": self.step}

    def _shards_at(self, step: int) -> list[_Shard]:
        if step == 0:
            return [_Shard()] * self.shards
        return [_Shard(*shard) for shard in read_json(self.listings, f"{step}.json")]

    def _waiting(self, shard: _Shard) -> int:
        if not shard.listing:
            return 0
        with self._open(f"{shard.listing}.backlog") as file:
            return pq.read_metadata(file).num_rows - shard.reported

    def _files(self) -> Iterator[tuple[int, int, ListedFile]]:
        """Yield (shard ID, digest, file) for each watched file. A shard's digest is the sum of its file digests."""

        def is_watched(name: str) -> bool:
            return fnmatchcase(name, self.pattern) and not fnmatchcase(
                name, self.ignore
            )

        for file in files_in(self.folder, is_watched):
            digest = md5(
                f"{file.size} {file.modified} {file.name}".encode(),
                usedforsecurity=False,
            ).digest()
            yield crc32(file.name.encode()) % self.shards, int.from_bytes(digest), file

    def _list(self, shards: list[_Shard], pending_counts: list[int]) -> list[_Shard]:
        """Write listing pages for shards with changes or a backlog.

        A first pass identifies those shards, so an idle poll writes nothing.
        """
        digests = [0] * self.shards
        for shard_id, digest, _ in self._files():
            digests[shard_id] += digest
        stale_ids = [
            shard_id
            for shard_id, shard in enumerate(shards)
            if pending_counts[shard_id] or shard.digest != digests[shard_id]
        ]
        new_shards = {
            shard_id: _Shard(
                uuid4().hex,
                np.ceil((self.max_files - rank) / len(stale_ids)),
                self.max_bytes / len(stale_ids),
            )
            for rank, shard_id in enumerate(stale_ids)
        }
        page_buffers = defaultdict(list)

        def write_page(shard_id: int) -> None:
            shard, (file_digests, files) = new_shards[shard_id], zip(
                *page_buffers.pop(shard_id)
            )
            self._store(
                f"{shard.listing}.{shard.pages}",
                pa.table(list(zip(*files)), schema=LISTING_SCHEMA),
            )
            new_shards[shard_id] = shard._replace(
                pages=shard.pages + 1, digest=shard.digest + sum(file_digests)
            )

        for shard_id, digest, file in self._files() if new_shards else ():
            if shard_id in new_shards:
                page_buffers[shard_id].append((digest, file))
                if len(page_buffers[shard_id]) == PAGE_ROWS:
                    write_page(shard_id)
        for shard_id in list(page_buffers):
            write_page(shard_id)
        return [
            new_shards.get(shard_id, shard) for shard_id, shard in enumerate(shards)
        ]

    def _admit(self, shards: list[_Shard], pending_counts: list[int]) -> list[_Shard]:
        """Advance the backlog offsets until the batch reaches its rate limit, admitting at least one file."""
        next_shards = list(shards)
        file_count = 0
        new_bytes = 0
        for shard_id in np.flatnonzero(pending_counts):
            for size in self._waiting_bytes(shards[shard_id]):
                new_bytes += size
                if file_count > 0 and (
                    file_count >= self.max_files or new_bytes > self.max_bytes
                ):
                    return next_shards
                file_count += 1
                next_shards[shard_id] = next_shards[shard_id]._replace(
                    reported=next_shards[shard_id].reported + 1
                )
        return next_shards

    def _waiting_bytes(self, shard: _Shard) -> Iterator[int]:
        with self._open(f"{shard.listing}.backlog") as file:
            backlog, rows_to_skip = pq.ParquetFile(file), shard.reported
            for row_group in range(backlog.num_row_groups):
                num_rows = backlog.metadata.row_group(row_group).num_rows
                if rows_to_skip < num_rows:
                    yield from _count_new_bytes(
                        backlog.read_row_group(row_group, ["size", "size_before"])
                    )[rows_to_skip:].tolist()
                rows_to_skip = max(rows_to_skip - num_rows, 0)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if "step" not in start:
            raise ValueError(
                f"{self.listings} has an older layout; the flow needs a new progress folder"
            )
        transitions = [
            (tuple(before), tuple(after))
            for step in range(start["step"], end["step"])
            for before, after in zip(self._shards_at(step), self._shards_at(step + 1))
            if before != after
        ]
        return list(map(InputPartition, transitions or [((), ())]))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        before, after = (_Shard(*shard) for shard in partition.value)
        if before == after:
            return
        if before.listing == after.listing:
            changes = self._load(f"{after.listing}.backlog")[
                before.reported : after.reported
            ]
        else:
            changes = self._compare(before, after)
            row_limit = int(
                min(
                    after.max_files,
                    (_count_new_bytes(changes).cumsum() <= after.max_bytes).sum(),
                )
            )
            self._store(f"{after.listing}.backlog", changes[row_limit:])
            changes = changes[:row_limit]
        if len(changes):
            yield from changes.select(
                ["file_name", "size_before", "size", "modified"]
            ).to_batches()

    def _compare(self, before: _Shard, after: _Shard) -> pa.Table:
        """Diff a listing against the state reported so far, sorted so that task retries are deterministic."""
        known_files = self._listed(before).rename_columns(
            ["file_name", "size_before", "modified_before"]
        )
        if self._waiting(before):
            unreported = self._load(f"{before.listing}.backlog")[
                before.reported :
            ].select(known_files.column_names)
            reported = known_files.join(
                unreported.select(["file_name"]), "file_name", join_type="left anti"
            )
            known_files = pa.concat_tables(
                [reported, unreported.filter(pc.field("size_before").is_valid())]
            )
        joined = self._listed(after).join(
            known_files, "file_name", join_type="full outer"
        )
        is_unchanged = (pc.field("size") == pc.field("size_before")) & (
            pc.field("modified") == pc.field("modified_before")
        )
        return joined.filter(is_unchanged.is_null() | ~is_unchanged).sort_by(
            "file_name"
        )

    def _listed(self, shard: _Shard) -> pa.Table:
        """Load a shard's listing, deduplicated by name because a file replaced during listing can appear twice."""
        pages = (self._load(f"{shard.listing}.{page}") for page in range(shard.pages))
        by_name = pa.concat_tables([LISTING_SCHEMA.empty_table(), *pages]).group_by(
            "file_name", use_threads=False
        )
        latest = by_name.aggregate([("size", "last"), ("modified", "last")])
        return latest.select(
            ["file_name", "size_last", "modified_last"]
        ).rename_columns(LISTING_SCHEMA.names)

    def _open(self, name: str) -> pa.NativeFile:
        file_system, folder = resolve_filesystem(self.listings)
        return file_system.open_input_file(f"{folder}/{name}.parquet")

    def _load(self, name: str) -> pa.Table:
        with self._open(name) as file:
            return pq.ParquetFile(file).read()

    def _store(self, name: str, rows: pa.Table) -> None:
        """Write to a unique temporary file and rename it, since task attempts may write the same rows concurrently."""
        file_system, folder = resolve_filesystem(self.listings)
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        pq.write_table(
            rows, temp_path, row_group_size=PAGE_ROWS, filesystem=file_system
        )
        file_system.move(temp_path, f"{folder}/{name}.parquet")


def watch_folder(
    spark: SparkSession,
    folder: str,
    progress: str,
    pattern: str = "*",
    ignore: str = "",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return a stream with one row per changed file: ``file_name``, ``size_before``, ``size``, ``modified``.

    ``size_before`` is null for a new file and ``size`` is null for a deleted one. The checkpoint directory
    ``progress`` and the trigger config ``pace`` must match those of the flow that reads this stream.
    """
    listings = SharedPath(spark, progress) / "listings"
    if not (listings / "shards").exists():
        (listings / "shards").create(str(get_parallelism(spark)))
    spark.dataSource.register(FolderWatchDataSource)
    reader = spark.readStream.format(FolderWatchDataSource.name()).options(
        folder=SharedPath(spark, folder).uri,
        listings=listings.uri,
        shards=(listings / "shards").read_text(),
        pattern=pattern,
        ignore=ignore,
        follow=pace.follow,
    )
    rate_limit = (
        {"max_files": pace.max_files}
        if pace.max_files
        else {"max_bytes": pace.max_bytes or math.inf}
    )
    return reader.options(**rate_limit).load()


def tail_files(
    spark: SparkSession,
    folder: str,
    progress: str,
    pattern: str = "*",
    chunk_bytes: int = CHUNK_BYTES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return a stream of complete lines from append-only files: ``file_name``, ``start_byte``, ``line``.

    The last recorded size of each file is its read offset. A partial line is not emitted until its
    line feed is written.
    """
    ranges = watch_folder(spark, folder, progress, pattern, pace=pace).select(
        "file_name",
        coalesce("size_before", lit(0)).alias("start"),
        col("size").alias("end"),
        lit(False).alias("closed"),
    )
    appended_ranges = ranges.filter(col("end") > col("start"))
    return read_lines(appended_ranges, folder, chunk_bytes).select(
        "file_name", "start_byte", "line"
    )
