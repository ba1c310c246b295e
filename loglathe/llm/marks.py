"""Find hash keys that occur more than once in a corpus.

An occurrence (or mark) has a hash ``key``, an optional secondary hash ``check``, a ``doc_id`` and an optional
position ``place``. There is roughly one occurrence per word, so they are packed into arrays for both shuffles:
first into buckets by key, where duplicates are detected, and then into buckets by document.

Partial aggregation forwards only the two earliest occurrences of each key to that key's bucket. The rest
are already known to be duplicates, so even a hot key covering a third of the corpus causes no task skew.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglathe.llm.batches import changes, mix_hashes, release_memory, slice_batches

MARKS_PER_BUCKET = 1 << 19
MIN_BUCKETS = 64
FIELD_TYPES = {"key": "long", "check": "long", "doc_id": "long", "place": "int"}

Occurrences = dict[str, np.ndarray]


def _take_occurrences(marks: Occurrences, rows: np.ndarray) -> Occurrences:
    return {name: values[rows] for name, values in marks.items()}


def _count_occurrences(marks: Occurrences) -> int:
    return len(marks["doc_id"])


def _rank_within_key(
    parts: Sequence[Occurrences],
) -> tuple[Occurrences, Occurrences, np.ndarray]:
    """Return the occurrences with a unique key, the rest sorted and deduplicated, and the latter's ranks per key."""
    occurrences = {
        name: np.concatenate([part[name] for part in parts])
        for name in FIELD_TYPES
        if name in parts[0]
    }
    order = np.argsort(occurrences["key"])
    is_key_start = changes(occurrences["key"][order])
    is_unique = is_key_start & np.roll(is_key_start, -1)
    repeated = _take_occurrences(occurrences, order[~is_unique])
    repeated = _take_occurrences(repeated, np.lexsort(list(repeated.values())[::-1]))
    repeated = _take_occurrences(repeated, changes(*repeated.values()))
    position = np.arange(_count_occurrences(repeated))
    key_start = np.maximum.accumulate(
        position * changes(repeated["key"], repeated.get("check", repeated["key"]))
    )
    return (
        _take_occurrences(occurrences, np.sort(order[is_unique])),
        repeated,
        position - key_start,
    )


def _prune_occurrences(parts: Sequence[Occurrences]) -> tuple[Occurrences, Occurrences]:
    """Split occurrences into the two earliest per key and the remaining known duplicates."""
    unique, repeated, rank = _rank_within_key(parts)
    earliest = {
        name: np.concatenate([unique[name], repeated[name][rank < 2]])
        for name in unique
    }
    return earliest, _take_occurrences(repeated, rank >= 2)


def _pack_by_group(
    marks: Occurrences, group: np.ndarray, label: str = "bucket"
) -> pa.RecordBatch:
    """Pack occurrences into one row per group, with an array column for each field."""
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(changes(group[order]))
    offsets = np.r_[starts, len(order)]
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in marks.items()
    }
    return pa.record_batch(
        {label: group[order[starts]].astype(np.int64), **list_columns}
    )


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix_hashes(values) % buckets).astype(np.min_scalar_type(2 * buckets))


def find_duplicate_occurrences(
    rows: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    fields: Sequence[str],
    expected_count: int,
    spare_first: bool = False,
) -> DataFrame:
    """Return each ``doc_id``'s occurrences of duplicated keys as ``marks``: positions if available, otherwise keys.

    ``extract`` returns the ``fields`` of the occurrences in a batch of ``rows``, about ``expected_count`` in total.
    With ``spare_first``, each key's earliest occurrence by document and position is excluded.
    """
    buckets = max(MIN_BUCKETS, expected_count // MARKS_PER_BUCKET)
    output_field = "place" if "place" in fields else "key"

    def prune_and_bucket(parts: Sequence[Occurrences]) -> Iterator[pa.RecordBatch]:
        earliest, duplicates = _prune_occurrences(parts)
        yield _pack_by_group(earliest, _bucket(earliest["key"], buckets))
        yield _pack_by_group(
            duplicates, _bucket(duplicates["doc_id"], buckets) + buckets
        )

    def bucket_by_document(marks: Occurrences) -> pa.RecordBatch:
        return _pack_by_group(
            {"doc_id": marks["doc_id"], "marks": marks[output_field]},
            _bucket(marks["doc_id"], buckets),
        )

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(extract(batch))
            if sum(map(_count_occurrences, buffer)) >= MARKS_PER_BUCKET:
                yield from prune_and_bucket(buffer)
                buffer = []
        if buffer:
            yield from prune_and_bucket(buffer)

    def detect_duplicates(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            {name: batch[name].flatten().to_numpy() for name in fields}
            for batch in batches
        )
        if group_key[0].as_py() >= buckets:
            yield from map(bucket_by_document, parts)
            return
        buffer = []
        for part in parts:
            buffer.append(part)
            if sum(map(_count_occurrences, buffer[1:])) >= MARKS_PER_BUCKET:
                earliest, duplicates = _prune_occurrences(buffer)
                yield bucket_by_document(duplicates)
                buffer = [earliest]
        _, repeated, rank = _rank_within_key(buffer)
        is_repeat = rank > 0
        yield bucket_by_document(
            _take_occurrences(
                repeated,
                is_repeat if spare_first else is_repeat | np.roll(is_repeat, -1),
            )
        )

    def collect_by_document(table: pa.Table) -> pa.Table:
        release_memory()
        doc_id, marks = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("doc_id", "marks")
        )
        order = np.lexsort([marks, doc_id])
        order = order[changes(doc_id[order], marks[order])]
        return pa.table(
            _pack_by_group({"marks": marks[order]}, doc_id[order], "doc_id")
        )

    fields_schema = ", ".join(
        f"`{name}` array<{FIELD_TYPES[name]}>" for name in FIELD_TYPES if name in fields
    )
    output_schema = f"marks array<{FIELD_TYPES[output_field]}>"
    return (
        rows.mapInArrow(extract_occurrences, f"bucket long, {fields_schema}")
        .groupBy("bucket")
        .applyInArrow(
            detect_duplicates, f"bucket long, doc_id array<long>, {output_schema}"
        )
        .groupBy("bucket")
        .applyInArrow(collect_by_document, f"doc_id long, {output_schema}")
    )
