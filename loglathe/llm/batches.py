"""Vectorized operations on batches of texts, represented as flat arrays of bytes, words and hashes."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
LONG_SPAN_BYTES = 128
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise retain their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text``. A single text is never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // size
        )
        for start, end in pairwise([*np.flatnonzero(changes(slice_ids)), len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def apply_batch_udf(
    func: Callable[[pa.RecordBatch], dict], schema: str, **columns: Column
) -> Column:
    """Return a struct column computed by ``func`` over small batches of ``columns``, which must include ``text``."""
    names = list(columns)

    @arrow_udf(schema)
    def batch_udf(*arrays: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch(list(arrays), names=names)])
        return pa.concat_arrays(
            [pa.record_batch(func(batch)).to_struct_array() for batch in batches]
        )

    return batch_udf(*columns.values())


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(values)
    return np.diff(np.insert(prefix_sums, 0, 0)[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and the value of each element of a list column."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return offsets_to_group_ids(bounds_of(sizes)), lists.flatten()


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-group offsets of the runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def build_span_lists(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each group's runs of true values as a list of (``start``, ``length``) structs, and their total length."""
    starts, ends, run_offsets = find_runs(mask, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[offsets_to_group_ids(run_offsets)], ends - starts],
        ["start", "length"],
    )
    return pa.ListArray.from_arrays(run_offsets, spans), group_sums(
        ends - starts, run_offsets
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any of the half-open intervals."""
    order = np.argsort(starts)
    edges = np.maximum.accumulate(
        np.r_[0, np.column_stack([starts[order], ends[order]]).ravel(), size]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values.view(np.uint64)
    for shift in (32, 29):
        values = (values ^ (values >> shift)) * np.uint64(HASH_MULTIPLIER)
    return values ^ (values >> 32)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    lengths = ends - starts
    length_hashes = mix_hashes(np.arange(LONG_SPAN_BYTES + 1) + (seed + 1 << 32))
    hashes = mix_hashes(
        length_hashes.take(lengths, mode="clip")
        ^ (chunks[starts] & masks.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_SPAN_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - offset
        hashes[pending] = mix_hashes(
            hashes[pending]
            ^ (chunks[starts[pending] + offset] & masks.take(remaining, mode="clip"))
        )
        pending = pending[remaining > 8]
    for span in pending:
        digest = blake2b(
            data[starts[span] : ends[span]], digest_size=8, salt=bytes([seed])
        ).digest()
        hashes[span] = int.from_bytes(digest)
    return hashes


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` consecutive hashes at each start into one signed 64-bit hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined += hashes[offset:][starts]
        combined *= np.uint64(HASH_MULTIPLIER)
        combined ^= combined >> 32
    return combined.view(np.int64)


def distinct_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each group, and return them with their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = changes(values, offsets_to_group_ids(offsets))
    return values[is_first], bounds_of(group_sums(is_first, offsets))


class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace (space and U+0009 to U+000D)."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends, self.bounds = find_runs(in_word, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.text_no = offsets_to_group_ids(self.bounds)
        self.place = np.arange(len(self.starts)) - self.bounds[self.text_no]

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, seed)

    def opens_run(self, length: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``length`` words within a single text."""
        return self.place + length <= self.counts[self.text_no]
