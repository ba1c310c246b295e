"""Tests for the folder watch source, which only lists the folder and leaves change detection to its tasks."""

import tracemalloc
from pathlib import Path

import pytest

from loglathe.sources import folder_watch
from loglathe.storage.task_files import ListedFile, files_in


@pytest.fixture
def sizes(monkeypatch) -> dict[str, int]:
    """Mock the watched folder and return its mutable mapping of file name to size."""
    file_sizes = {}

    def fake_files_in(uri: str, wanted):
        return (
            (ListedFile(*entry, 1) for entry in file_sizes.items())
            if uri == "watched"
            else files_in(uri, wanted)
        )

    monkeypatch.setattr(folder_watch, "files_in", fake_files_in)
    return file_sizes


def create_stream_reader(listings_dir: Path, **limits: str):
    options = {
        "folder": "watched",
        "listings": f"file:{listings_dir}",
        "shards": "2",
        "pattern": "*",
        "ignore": "",
    }
    return folder_watch.FolderWatchDataSource(
        {**options, "follow": "true", **limits}
    ).streamReader(None)


def read_offset_range(reader, start: dict, end: dict) -> list[tuple]:
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return [
        (row["file_name"], row["size_before"], row["size"])
        for batch in batches
        for row in batch.to_pylist()
    ]


def read_all_batches(reader, start: dict) -> list[list[tuple]]:
    batches = []
    while (end := reader.latestOffset()) != start:
        batches.append(read_offset_range(reader, start, end))
        start = end
    return batches


def test_large_folder_is_listed_with_bounded_memory(sizes, tmp_path):
    sizes.update({f"{i}.log": 5 for i in range(50_000)})
    reader = create_stream_reader(tmp_path)
    first_offset = reader.latestOffset()
    assert (
        len(read_offset_range(reader, reader.initialOffset(), first_offset)) == 50_000
    )
    sizes.update({"new.log": sizes.pop("1.log"), "2.log": 9})
    tracemalloc.start()
    try:
        second_offset = reader.latestOffset()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(read_offset_range(reader, first_offset, second_offset)) == [
        ("1.log", 5, None),
        ("2.log", 5, 9),
        ("new.log", None, 5),
    ]
    assert peak_bytes < 2 << 20
    stored_listings = set(tmp_path.iterdir())
    assert (
        reader.latestOffset() == second_offset
        and set(tmp_path.iterdir()) == stored_listings
    )


def test_multi_page_backlog_emits_each_file_once(sizes, tmp_path):
    sizes.update({f"{i}.log": 5 for i in range(10_000)})
    reader = create_stream_reader(tmp_path, max_files="1500")
    batches = read_all_batches(reader, reader.initialOffset())
    assert list(map(len, batches)) == [1500] * 6 + [1000]
    assert sorted(name for batch in batches for name, _, _ in batch) == sorted(sizes)


def test_restart_diffs_against_previously_emitted_files(sizes, tmp_path):
    sizes.update(dict.fromkeys("abcdefgh", 5))
    create_stream_reader(tmp_path, max_files="2").latestOffset()
    reader = create_stream_reader(tmp_path, max_files="2")
    last_offset = reader.latestOffset()
    first_batch = read_offset_range(reader, reader.initialOffset(), last_offset)
    (appended_file, _, _), (deleted_file, _, _) = first_batch
    unseen_file, *other_files = sorted(sizes.keys() - {appended_file, deleted_file})
    del sizes[deleted_file], sizes[unseen_file]
    sizes.update({appended_file: 7, other_files[0]: 8})

    reader = create_stream_reader(tmp_path, max_files="2")
    assert read_offset_range(reader, reader.initialOffset(), last_offset) == first_batch
    expected = [
        (appended_file, 5, 7),
        (deleted_file, 5, None),
        *((name, None, sizes[name]) for name in other_files),
    ]
    assert sorted(
        row for batch in read_all_batches(reader, last_offset) for row in batch
    ) == sorted(expected)


def test_batch_replay_is_independent_of_trigger_limits(sizes, tmp_path):
    sizes.update(dict.fromkeys("abcdefgh", 5))
    reader = create_stream_reader(tmp_path, max_files="2")
    offsets = reader.initialOffset(), reader.latestOffset()
    assert read_offset_range(reader, *offsets) == read_offset_range(
        create_stream_reader(tmp_path), *offsets
    )
