"""Find repeated byte strings with enhanced suffix arrays, and remove all but their first occurrence.

A corpus-wide suffix array does not fit in memory, so it is built in buckets. Each substring of
``min_length`` bytes is keyed by its minimizer, the short seed inside it with the lowest hash, so equal
substrings get the same seed. Consecutive substrings that share a seed form a fragment. A bucket holds all
fragments of one seed, and therefore every occurrence of their substrings. Most seeds occur only once and
are filtered out before any text is shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from hashlib import md5
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglathe.llm.batches import (
    apply_batch_udf,
    to_binary_array,
    bounds_of,
    changes,
    coverage_mask,
    flatten_bytes,
    flatten_lists,
    offsets_to_group_ids,
    slice_batches,
    hash_spans,
    build_span_lists,
)
from loglathe.llm.marks import Occurrences, find_duplicate_occurrences
from loglathe.llm.steps import (
    attach,
    select_texts_with_id,
    stored,
    group_duplicate_texts,
    total_size,
    with_struct_fields,
    with_group_aggregates,
)
from loglathe.llm.suffix_array import (
    LEFT_DIVERSE,
    find_branching_suffixes,
    maximal_lcp_intervals,
)

BLOCK_BYTES = 1 << 16
ROWS_PER_BATCH = 10_000
CHUNK_SPLIT_FACTOR = 1 << 4
FRAGMENT_SCHEMA = (
    "bucket long, text binary, seed_at int, doc_id long, starts array<int>"
)
GROUP_SCHEMA = "group_id binary, length int, doc_id long, start int, is_first boolean"
CHUNK_SCHEMA = "bucket binary, piece binary, lengths array<int>"
REMOVAL_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, removed array<struct<start long, length long>>"


def _seed_length(min_length: int) -> int:
    """Return the largest power of two not exceeding half of ``min_length``, or 1 if there is none."""
    return 1 << max(min_length.bit_length() - 2, 0)


def _select_minimizers(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the minimizer position for each substring of ``min_length`` bytes. Ties resolve to the leftmost."""
    hashes, width = data.astype(np.uint32), 1
    while width < _seed_length(min_length):
        hashes = (hashes[:-width] * np.uint32(0x9E3779B1) + hashes[width:]) * np.uint32(
            0x85EBCA6B
        )
        hashes ^= hashes >> 15
        width *= 2
    window_min = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_candidates = min_length - width + 1
    n_compared = 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        n_compared += step
    return window_min.astype(np.int32)


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end, seed position and seed hash of every fragment in a batch."""
    n_substrings = max(len(data) - min_length + 1, 0)
    runs = [np.empty((2, 0), np.int64)]
    for block_start in range(0, n_substrings, BLOCK_BYTES):
        minimizers = _select_minimizers(
            data[block_start : block_start + BLOCK_BYTES + min_length - 1], min_length
        )
        run_starts = np.flatnonzero(changes(minimizers))
        runs.append(block_start + np.stack([run_starts, minimizers[run_starts]]))
    runs = np.concatenate(runs, axis=1)
    starts, seeds = runs[:, changes(runs[1])]
    text_idx = np.searchsorted(offsets, seeds, "right") - 1
    ends = np.minimum(
        np.r_[starts, n_substrings][1:] + min_length - 1, offsets[text_idx + 1]
    )
    starts = np.maximum(starts, offsets[text_idx])
    text_idx, starts, ends, seeds = np.stack([text_idx, starts, ends, seeds])[
        :, ends - starts >= min_length
    ]
    return (
        text_idx,
        starts,
        ends,
        seeds,
        hash_spans(data, seeds, seeds + _seed_length(min_length)).view(np.int64),
    )


def _seed_occurrences(batch: pa.RecordBatch, min_length: int) -> Occurrences:
    data, offsets = flatten_bytes(batch["text"])
    text_idx, _, _, seeds, hashes = _extract_fragments(data, offsets, min_length)
    positions = (seeds - offsets[text_idx]).astype(np.int32)
    return {
        "key": hashes,
        "doc_id": batch["doc_id"].to_numpy()[text_idx],
        "place": positions,
    }


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _map_buckets(
    df: DataFrame, func: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``bucket`` (the first column). Buckets are too small for one UDF call each."""

    def apply_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield from func(list(bucket_rows))

    return _map_rows(
        df.repartition("bucket").sortWithinPartitions("bucket"),
        apply_per_bucket,
        schema,
    )


def _extract_shared_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[tuple]:
    """Yield the fragments around ``seeds``. Duplicates within a text, common in periodic text, share one row."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        fragments = np.stack(_extract_fragments(data, offsets, min_length))
        text_idx, positions = flatten_lists(batch["seeds"])
        is_shared = np.isin(fragments[3], offsets[text_idx] + positions.to_numpy())
        text, text_starts, doc_ids, starts_by_fragment = (
            data.tobytes(),
            offsets.tolist(),
            batch["doc_id"].to_pylist(),
            defaultdict(list),
        )
        for row_idx, start, end, seed, bucket in zip(*fragments[:, is_shared].tolist()):
            starts_by_fragment[
                bucket, text[start:end], seed - start, doc_ids[row_idx]
            ].append(start - text_starts[row_idx])
        yield from (
            (*fragment, starts) for fragment, starts in starts_by_fragment.items()
        )


def _find_bucket_repeats(
    rows: list[tuple], min_length: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the length and all occurrences of each maximal repeat among one bucket's fragments."""
    positions_by_fragment = defaultdict(list)
    for _, fragment, seed_offset, doc_id, starts in rows:
        positions_by_fragment[fragment, seed_offset] += [
            (doc_id, start) for start in starts
        ]
    # Two entries are enough to detect a repeated fragment, so the second represents all remaining occurrences.
    entries = [
        (fragment, part)
        for fragment, positions in positions_by_fragment.items()
        for part in (positions[:1], positions[1:])
        if part
    ]
    for length, suffixes in maximal_lcp_intervals(
        find_branching_suffixes([entry[0] for entry in entries]), min_length
    ):
        occurrences = []
        for suffix, _, entry_idx in suffixes:
            (text, _), positions = entries[entry_idx]
            suffix_offset = len(text) - len(suffix)
            occurrences += [
                (doc_id, start + suffix_offset) for doc_id, start in positions
            ]
        yield length, occurrences


def _find_bucket_spans(
    rows: list[tuple], min_length: int, spare_first: bool
) -> list[tuple]:
    """Return the longest repeat at each position. LCP intervals are visited bottom-up, so it is the first one seen."""
    longest = {}
    for length, occurrences in _find_bucket_repeats(rows, min_length):
        excluded = min(occurrences) if spare_first else None
        for occurrence in occurrences:
            if occurrence != excluded:
                longest.setdefault(occurrence, length)
    return [(*occurrence, length) for occurrence, length in longest.items()]


def _fingerprint_substrings(batch: pa.RecordBatch, min_length: int) -> Occurrences:
    """Compute a 128-bit fingerprint for every substring of ``min_length`` bytes in each fragment occurrence."""
    data, offsets = flatten_bytes(batch["text"])
    row_idx, starts = flatten_lists(batch["starts"])
    substring_offsets = bounds_of(np.diff(offsets)[row_idx] - min_length + 1)
    occurrence_idx = offsets_to_group_ids(substring_offsets)
    relative_starts = np.arange(len(occurrence_idx)) - substring_offsets[occurrence_idx]
    byte_starts = offsets[row_idx[occurrence_idx]] + relative_starts
    key, check = (
        hash_spans(data, byte_starts, byte_starts + min_length, seed).view(np.int64)
        for seed in (0, 1)
    )
    positions = (starts.to_numpy()[occurrence_idx] + relative_starts).astype(np.int32)
    return {
        "key": key,
        "check": check,
        "doc_id": batch["doc_id"].to_numpy()[row_idx[occurrence_idx]],
        "place": positions,
    }


def _find_repeated_spans(
    docs: DataFrame,
    target_docs: DataFrame,
    min_length: int,
    max_bucket: int,
    spare_first: bool,
) -> DataFrame:
    """Return the repeated ``spans`` of each document in ``target_docs``, optionally excluding first occurrences.

    A repeat that extends beyond a fragment is returned as overlapping spans covering the same bytes. A bucket
    too large for one task is repartitioned by fingerprint, which yields the top level of its LCP interval tree.
    """
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = select_texts_with_id(docs)
    estimated_seeds = (
        2 * total_size(target_docs) // (min_length - _seed_length(min_length) + 2)
    )
    seeds = find_duplicate_occurrences(
        texts,
        partial(_seed_occurrences, min_length=min_length),
        ["key", "doc_id", "place"],
        estimated_seeds,
    )
    seeds = stored(
        seeds.join(target_docs, "doc_id", "left_semi").withColumnRenamed(
            "marks", "seeds"
        )
    )
    extract_fragments = partial(_extract_shared_fragments, min_length=min_length)
    fragments = stored(
        _map_rows(texts.join(seeds, "doc_id"), extract_fragments, FRAGMENT_SCHEMA)
    )
    bucket_sizes = fragments.groupBy("bucket").agg(
        F.count("*").alias("rows"), F.sum(size("starts")).alias("size")
    )
    oversized_buckets = stored(bucket_sizes.where(col("rows") > max_bucket))

    find_spans = partial(
        _find_bucket_spans, min_length=min_length, spare_first=spare_first
    )
    bucket_spans = _map_buckets(
        fragments.join(oversized_buckets, "bucket", "left_anti"),
        find_spans,
        "doc_id long, start int, length int",
    )
    fingerprint_matches = find_duplicate_occurrences(
        fragments.join(oversized_buckets, "bucket", "left_semi"),
        partial(_fingerprint_substrings, min_length=min_length),
        ["key", "check", "doc_id", "place"],
        total_size(oversized_buckets) * min_length,
        spare_first,
    )
    match_spans = transform(
        "marks",
        lambda start: struct(start.alias("start"), lit(min_length).alias("length")),
    )
    spans = fingerprint_matches.select("doc_id", match_spans.alias("spans"))
    spans = spans.union(bucket_spans.select("doc_id", array(struct("start", "length"))))
    return stored(
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(flatten(collect_list("spans")).alias("spans"))
    )


def _extract_suffix_segments(
    batches: Iterator[pa.RecordBatch], known: int, reach: int
) -> Iterator[tuple]:
    """Yield the first ``reach`` bytes of the suffix at each of ``starts``, keyed by a hash of its first ``known`` bytes."""
    for batch in slice_batches(batches):
        for doc_id, text, starts in zip(*batch.to_pydict().values()):
            for start in starts:
                bucket = md5(
                    text[start : start + known], usedforsecurity=False
                ).digest()
                yield bucket, text[start : start + reach], (
                    text[start - 1] if start else LEFT_DIVERSE
                ), doc_id, start


def _find_segment_repeats(rows: list[tuple], known: int) -> Iterator[tuple]:
    for length, suffixes in maximal_lcp_intervals(
        [(row[1], row[2], row_idx) for row_idx, row in enumerate(rows)], known
    ):
        occurrences = [rows[row_idx][3:] for _, _, row_idx in suffixes]
        group_id, first = md5(
            suffixes[0][0][:length], usedforsecurity=False
        ).digest(), min(occurrences)
        yield from [
            (group_id, length, *occurrence, occurrence == first)
            for occurrence in occurrences
        ]


def _find_chunk_repeat_lengths(rows: list[tuple], width: int) -> list[tuple]:
    """Return, for each distinct chunk in a bucket, the offsets within it at which a maximal repeat ends.

    A leading sentinel byte represents the bucket's common prefix. Full-``width`` matches are deferred to the next chunk.
    """
    entries = [
        (b"\0" + chunk, prev_byte, row_idx)
        for row_idx, (_, chunk, prev_byte, count) in enumerate(rows)
        for _ in range(min(count, 2))
    ]
    lengths_by_row = defaultdict(set)
    for length, suffixes in maximal_lcp_intervals(entries, 1):
        if length <= width:
            for _, _, row_idx in suffixes:
                lengths_by_row[row_idx].add(length - 1)
    return [
        (*rows[row_idx][:2], sorted(lengths))
        for row_idx, lengths in lengths_by_row.items()
    ]


def _split_chunks(chunks: DataFrame, width: int, step: int) -> DataFrame:
    """Split chunks of ``width`` bytes into chunks of ``step`` bytes, each bucketed by a hash of its full prefix."""
    offsets = sequence(lit(0), least(F.length("piece"), lit(width - 1)), lit(step))
    offset = col("offset")
    chunk_cols = {
        "bucket": unhex(F.md5(concat("bucket", substring("piece", 1, offset)))),
        "piece": substring("piece", offset + 1, step),
        "depth": col("depth") + offset,
    }
    return (
        chunks.withColumn("offset", explode(offsets))
        .withColumns(chunk_cols)
        .drop("offset")
    )


def _find_oversized_bucket_repeats(
    suffixes: DataFrame, known: int, reach: int, max_bucket: int
) -> DataFrame:
    """Compute the same result as ``_find_segment_repeats`` for buckets too large for one task.

    Whether a repeat ends inside a chunk of a segment depends only on the segments that share that chunk's prefix.
    Chunks are therefore deduplicated before scanning. A bucket with too many distinct chunks is split into narrower
    ones, down to single bytes, which have only 256 possible values. The occurrences are joined back afterwards.
    """
    left_context = when(F.min("before") == F.max("before"), F.min("before")).otherwise(
        LEFT_DIVERSE
    )
    chunk_cols = {"piece": substring("stretch", known + 1, reach), "depth": lit(known)}
    chunks = suffixes.withColumns(chunk_cols).drop("stretch")
    repeat_ends = []
    # A power of two splits evenly, so a chunk is shorter than the width only at the end of its segment.
    width = 1 << (reach - known).bit_length()
    while True:
        distinct_chunks = stored(
            chunks.groupBy("bucket", "piece").agg(
                left_context.alias("before"), F.count("*").alias("copies")
            )
        )
        candidates = with_group_aggregates(
            distinct_chunks,
            ["bucket"],
            size=F.count("*"),
            holders=F.sum("copies"),
            left=left_context,
        )
        candidates = stored(
            candidates.where((col("holders") > 1) & (col("left") == LEFT_DIVERSE))
        )
        fits_in_task = (col("size") <= max_bucket) | lit(width == 1)
        find_lengths = partial(_find_chunk_repeat_lengths, width=width)
        chunk_repeats = _map_buckets(
            candidates.where(fits_in_task).select(*distinct_chunks.columns),
            find_lengths,
            CHUNK_SCHEMA,
        )
        repeat_ends.append(
            chunks.join(chunk_repeats, ["bucket", "piece"]).select(
                "doc_id", "start", "depth", "lengths"
            )
        )
        if candidates.where(~fits_in_task).isEmpty():
            break
        step = max(width // CHUNK_SPLIT_FACTOR, 1)
        pending_chunks = chunks.join(
            candidates.where(~fits_in_task), ["bucket", "piece"], "left_semi"
        )
        chunks = stored(_split_chunks(pending_chunks, width, step))
        width = step

    lengths = transform("lengths", lambda length: col("depth") + length)
    repeats = (
        reduce(DataFrame.union, repeat_ends)
        .join(suffixes, ["doc_id", "start"])
        .withColumn("length", explode(lengths))
    )
    group_id = unhex(F.md5(substring("stretch", 1, col("length"))))
    position = struct("doc_id", "start")
    repeats = stored(
        repeats.select(group_id.alias("group_id"), "length", "doc_id", "start")
    )
    with_first = with_group_aggregates(repeats, ["group_id"], first=F.min(position))
    return with_first.withColumn("is_first", position == col("first")).drop("first")


def find_maximal_repeats(
    docs: DataFrame, min_length: int = 100, max_bucket: int = 4096
) -> DataFrame:
    """Return every occurrence of every maximal repeat: a substring of at least ``min_length`` bytes that occurs
    at least twice and cannot be extended left or right by the same byte in all of its occurrences.

    The columns are ``group_id`` (the substring's MD5), ``length``, ``doc_id``, ``start`` (in bytes), ``is_first`` and
    ``is_maximal`` (always true). Each pass sorts the suffixes that are still tied by a prefix four times as long.
    ``max_bucket`` is the size above which a bucket is split, and does not affect the result.
    """
    texts = (
        select_texts_with_id(docs)
        .dropDuplicates(["doc_id"])
        .withColumn("text", col("text").cast("binary"))
    )
    spans = _find_repeated_spans(
        docs, group_duplicate_texts(docs), min_length, max_bucket, spare_first=False
    )
    starts = spans.select("doc_id", array_distinct("spans.start").alias("starts"))
    prefix_length = min_length
    results = []
    while not results or not starts.isEmpty():
        segment_length = 4 * prefix_length
        extract_segments = partial(
            _extract_suffix_segments, known=prefix_length, reach=segment_length
        )
        schema = "bucket binary, stretch binary, before int, doc_id long, start int"
        suffixes = stored(
            _map_rows(texts.join(starts, "doc_id"), extract_segments, schema)
        )
        oversized_buckets = stored(
            suffixes.groupBy("bucket").count().where(col("count") > max_bucket)
        )
        find_repeats = partial(_find_segment_repeats, known=prefix_length)
        groups = _map_buckets(
            suffixes.join(oversized_buckets, "bucket", "left_anti"),
            find_repeats,
            GROUP_SCHEMA,
        )
        if not oversized_buckets.isEmpty():
            skewed_suffixes = suffixes.join(oversized_buckets, "bucket", "left_semi")
            groups = groups.unionByName(
                _find_oversized_bucket_repeats(
                    skewed_suffixes, prefix_length, segment_length, max_bucket
                )
            )
        groups = stored(groups)
        results.append(groups.where(col("length") < segment_length))
        tied = groups.where(col("length") == segment_length)
        starts = tied.groupBy("doc_id").agg(collect_set("start").alias("starts"))
        prefix_length = segment_length
    return reduce(DataFrame.unionByName, results).withColumn("is_maximal", lit(True))


def _remove_byte_spans(batch: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(batch["text"])
    text_idx, repeats = flatten_lists(batch["repeats"])
    starts = offsets[text_idx] + repeats.field("start").to_numpy()
    removed = coverage_mask(
        starts, starts + repeats.field("length").to_numpy(), len(data)
    )
    spans, n_removed = build_span_lists(removed, offsets)
    remaining = to_binary_array(data[~removed], bounds_of(np.diff(offsets) - n_removed))
    return {
        "kept": remaining,
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "removed": spans,
    }


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, max_bucket: int = 4096
) -> DataFrame:
    """Remove each UTF-8 byte covered by a substring of ``min_length`` bytes that also starts earlier in the input.

    "Earlier" means a smaller ``doc_id``, or a smaller offset in the same text; occurrences may overlap. Adds the
    remaining bytes as ``kept`` (binary, since a removal may split a multi-byte character, and empty for a null
    text), ``n_bytes``, ``n_removed`` and the ``removed`` spans. ``max_bucket`` limits the number of fragments
    per suffix array and does not affect the result.
    """
    text_groups = group_duplicate_texts(docs)
    is_duplicate = col("doc_id") != col("original_id")
    repeated_spans = _find_repeated_spans(
        docs, text_groups.where(~is_duplicate), min_length, max_bucket, spare_first=True
    )
    full_span = array(struct(lit(0).alias("start"), col("size").alias("length")))
    duplicate_docs = text_groups.where(
        is_duplicate & (col("size") >= min_length)
    ).select("doc_id", full_span)
    with_repeats, repeat_info = attach(docs, repeated_spans.union(duplicate_docs))
    removal_result = apply_batch_udf(
        _remove_byte_spans,
        REMOVAL_RESULT_SCHEMA,
        text=col("text"),
        repeats=repeat_info["spans"],
    )
    return with_struct_fields(with_repeats, removal_result, keep=docs)
