"""Helpers for writing small test tables."""

import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 6, 9, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def at(seconds: float, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds, microseconds=micros)


def write_table(path: Path, table: str, rows: list[tuple]) -> str:
    """Write rows as one Parquet file with the same schema as the raw sample table."""
    schema = pq.read_schema(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{table}.parquet"
    ).remove_metadata()
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted trailing columns are filled with nulls."""
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


class InputFolder:
    """A streaming source directory that tests add files to one at a time."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self._folder = folder
        self._opened = time.time()
        self.path = str(folder)

    def drop(self, table: str, rows: list[tuple]) -> None:
        """Atomically add a file with a modification time one second later than the previous file's."""
        file_index = len(list(self._folder.iterdir()))
        temp_path = write_table(self._folder / f".{file_index}.draft", table, rows)
        os.utime(temp_path, (self._opened + file_index, self._opened + file_index))
        os.rename(temp_path, self._folder / f"{file_index}.parquet")
