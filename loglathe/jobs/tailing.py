"""Tail log files while they are being written."""

import fnmatch
import hashlib
import re
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct, when

from loglathe.operators.user_functions import generate_rows
from loglathe.sources.folder_watch import tail_files, watch_folder
from loglathe.sources.raw_files import BATCH_BYTES, distribute_files, read_lines
from loglathe.storage.paths import SharedPath
from loglathe.storage.task_files import resolve_filesystem
from loglathe.streaming.flow import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    for_each_batch,
    write_stream_to_files,
)
from loglathe.tables.batches import BatchTable
from loglathe.tables.keyed import KeyedTable

# The latest fully read generation. Any newer rotated files are still unread.
FINISHED_FIELD_DDL = (
    "finished struct<generation int, size long, mark string, modified string>"
)
POSITION_SCHEMA = (
    f"log_name string, generation int, position long, mark string, {FINISHED_FIELD_DDL}"
)
READ_PLAN_SCHEMA = (
    "generation int, file_name string, start long, end long, closed boolean, position long, mark string, "
    f"gap string, {FINISHED_FIELD_DDL}"
)
ENTRY_SCHEMA = (
    "log_name string, generation int, start_byte long, line binary, gap string"
)


def tail_logs(
    spark: SparkSession,
    folder: str,
    output: str,
    progress: str,
    pattern: str = "*",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Append each complete line of a directory's append-only logs to a table, exactly once."""
    write_stream_to_files(
        tail_files(spark, folder, progress, pattern, pace=pace),
        output,
        progress,
        pace,
        stepwise=True,
    )


class _OpenFile(NamedTuple):
    name: str
    content: pa.NativeFile
    modified: str
    rotated: bool


@dataclass(frozen=True)
class _RotationPolicy:
    """The naming scheme for a directory's rotated logs, and the fingerprinting that tracks files across renames."""

    folder: str
    suffix: str
    mark_bytes: int

    def log_name(self, file_name: str) -> Column:
        suffix_pattern = (
            re.escape(self.suffix[:-1]) + r"\d+"
            if self.suffix.endswith("1")
            else re.escape(self.suffix)
        )
        return regexp_replace(file_name, suffix_pattern + r"\z", "")

    def mark(self, file: pa.NativeFile, position: int) -> str | None:
        """Return the fingerprint of a file read up to ``position``, or None if the file is shorter than that."""
        if file.size() < position:
            return None
        digest = hashlib.sha256()
        length = min(position, self.mark_bytes or position)
        for range_start in sorted({0, position - length}):
            for offset in range(range_start, range_start + length, BATCH_BYTES):
                digest.update(
                    file.read_at(
                        min(BATCH_BYTES, range_start + length - offset), offset
                    )
                )
        return digest.hexdigest()

    def open_all(self, log_name: str, exit_stack: ExitStack) -> list[_OpenFile]:
        """Open a log's rotated and active files, and return them oldest first."""
        file_system, root = resolve_filesystem(self.folder)

        def open_if_exists(name: str) -> list[_OpenFile]:
            try:
                content = exit_stack.enter_context(
                    file_system.open_input_file(f"{root}/{name}")
                )
            except FileNotFoundError:
                return []
            mtime = str(file_system.get_file_info(f"{root}/{name}").mtime_ns)
            return [_OpenFile(name, content, mtime, rotated=name != log_name)]

        files = open_if_exists(log_name)
        for suffix in (
            (f"{self.suffix[:-1]}{index}" for index in count(1))
            if self.suffix.endswith("1")
            else [self.suffix]
        ):
            if not (older_files := open_if_exists(log_name + suffix)):
                break
            files = older_files + files
        return files

    def next_steps(self, known: dict) -> list[dict]:
        """Return the read plan for a changed log: its unread byte ranges and any gap. The last step holds its new state."""
        with ExitStack() as exit_stack:
            return list(
                self._steps(known, self.open_all(known["log_name"], exit_stack))
            )

    def _steps(self, known: dict, files: list[_OpenFile]) -> Iterator[dict]:
        generation, position, finished = (
            known["generation"] or 0,
            known["position"] or 0,
            known["finished"],
        )
        pending_reads: list[tuple[_OpenFile, int, int]] = []
        finished_index = self._find_finished(files, finished) if finished else None
        if finished_index is not None:
            if files[finished_index].content.size() > finished["size"]:
                pending_reads.append(
                    (files[finished_index], finished["generation"], finished["size"])
                )
            files = files[finished_index + 1 :]

        if position:
            matching_indices = [
                index
                for index, file in enumerate(files)
                if self.mark(file.content, position) == known["mark"]
            ]
            if matching_indices:
                files = files[matching_indices[0] :]
            else:
                yield {
                    "generation": generation,
                    "start": position,
                    "gap": "truncated or replaced",
                }
                generation, position = generation + 1, 0
        elif (
            finished and finished_index is None and any(file.rotated for file in files)
        ):
            yield {"generation": generation, "start": 0, "gap": "possibly rotated away"}
        pending_reads += [
            (file, generation + index, 0 if index else position)
            for index, file in enumerate(files)
        ]

        for file, file_generation, start in pending_reads:
            end = file.content.size()
            fingerprint = self.mark(file.content, end)
            if file.rotated and end:
                finished = {
                    "generation": file_generation,
                    "size": end,
                    "mark": fingerprint,
                    "modified": file.modified,
                }
            read_range = {
                "start": start,
                "end": end,
                "closed": file.rotated,
                "position": end,
                "mark": fingerprint,
            }
            yield {
                "generation": file_generation,
                "file_name": file.name,
                **read_range,
                "finished": finished,
            }
        if all(file.rotated for file in files):
            yield {
                "generation": generation + len(files),
                "position": 0,
                "finished": finished,
            }

    def _find_finished(self, files: list[_OpenFile], finished: dict) -> int | None:
        """Return the index of the finished generation's rotated file, if any. Fingerprint ties are broken by mtime, then size."""
        candidates = [
            (
                file.modified == finished["modified"],
                file.content.size() == finished["size"],
                index,
            )
            for index, file in enumerate(files)
            if file.rotated
            and self.mark(file.content, finished["size"]) == finished["mark"]
        ]
        return max(candidates)[-1] if candidates else None


def tail_rotating_logs(
    spark: SparkSession,
    folder: str,
    output: str,
    progress: str,
    pattern: str = "*.log",
    rotated_suffix: str = ".1",
    mark_bytes: int = 4096,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Tail logs by name across rotation and truncation, and record gaps where data may have been lost.

    Each successive file of a log is a ``generation``. Every unread generation that still exists under the
    log name plus ``rotated_suffix`` is ingested; a suffix ending in 1 continues with 2, 3 and so on. If
    no file matches the bytes already read, a row is written at the last known offset with a null ``line``
    and the reason in ``gap``.

    Files are fingerprinted by the first and last ``mark_bytes`` bytes read. With 0, all bytes read are
    hashed, which detects any replacement but rereads each changed log in full. Do not change it between runs.
    """
    policy = _RotationPolicy(SharedPath(spark, folder).uri, rotated_suffix, mark_bytes)
    positions_table = KeyedTable(
        spark, f"{progress}/positions", POSITION_SCHEMA, ["log_name"]
    )
    plans_table = BatchTable(spark, f"{progress}/plans")
    entries_table = BatchTable(spark, output)
    entries_table.create(ENTRY_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        state_df = batch.rows.distinct().join(
            positions_table.read_buckets(batch.rows), "log_name", "left"
        )
        state_df = distribute_files(
            state_df.select(
                col("log_name").alias("file_name"), struct("*").alias("known")
            )
        )
        # The files keep changing, so write the read plan first to ensure that a retry executes the same plan.
        plan_df = generate_rows(
            state_df.select("known.log_name", "known"),
            "known",
            policy.next_steps,
            READ_PLAN_SCHEMA,
        )
        plans_table.append(plan_df.drop("known"), batch.label)
        plan_df = plans_table.read(batch.label)
        entries_table.append(_execute_read_plan(plan_df, policy), batch.label)
        new_positions_df = plan_df.filter(
            col("position").isNotNull() & ~col("closed").eqNullSafe(True)
        )
        positions_table.put(new_positions_df, batch.label)

    changes_df = watch_folder(spark, folder, progress, f"{pattern}*", pace=pace)
    logs_df = changes_df.select(policy.log_name("file_name").alias("log_name"))
    matching_logs_df = logs_df.filter(
        col("log_name").rlike(r"\A" + fnmatch.translate(pattern))
    )
    for_each_batch(matching_logs_df, process_batch, progress, pace, stepwise=True)


def _execute_read_plan(plan_df: DataFrame, policy: _RotationPolicy) -> DataFrame:
    def matches_fingerprint(file: pa.NativeFile, chunk: dict) -> bool:
        return policy.mark(file, chunk["position"]) == chunk["mark"]

    ranges_df = plan_df.filter(col("file_name").isNotNull()).drop("finished")
    lines_df = read_lines(ranges_df, policy.folder, still_there=matches_fingerprint)
    gap_reason = when(col("line").isNull(), "changed before it was read")
    gaps_df = plan_df.filter(col("gap").isNotNull()).withColumnRenamed(
        "start", "start_byte"
    )
    entries_df = lines_df.withColumn("gap", gap_reason).unionByName(
        gaps_df, allowMissingColumns=True
    )
    return entries_df.select("log_name", "generation", "start_byte", "line", "gap")
