"""File access for Python workers, which cannot call Spark's Hadoop file system API."""

import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified directory URI in ``SharedPath.uri`` format."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class ListedFile(NamedTuple):
    name: str
    size: int
    modified: int


def files_in(
    uri: str, name_filter: Callable[[str], bool] = bool
) -> Iterator[ListedFile]:
    """List the files in a directory that match ``name_filter``, non-recursively and in arbitrary order.

    Local and mounted directories are scanned lazily. For other stores, Arrow only supports a full listing.
    """
    file_system, directory = resolve_filesystem(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        entries = (
            file_system.get_file_info(entry.path)
            for entry in os.scandir(directory)
            if name_filter(entry.name)
        )
    else:
        entries = (
            entry
            for entry in file_system.get_file_info(fs.FileSelector(directory))
            if name_filter(entry.base_name)
        )
    return (
        ListedFile(entry.base_name, entry.size, entry.mtime_ns)
        for entry in entries
        if entry.is_file
    )


def write_atomic(uri: str, name: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial file."""
    file_system, directory = resolve_filesystem(uri)
    temp_path = f"{directory}/.{name}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{directory}/{name}")


def write_json(uri: str, name: str, value: object) -> None:
    write_atomic(uri, name, json.dumps(value).encode())


def read_json(uri: str, name: str) -> object:
    file_system, directory = resolve_filesystem(uri)
    with file_system.open_input_file(f"{directory}/{name}") as file:
        return json.load(file)
