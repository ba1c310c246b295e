"""Pack tokenized documents into training sequences with minimal padding.

Only a histogram of chunk lengths is collected to the driver. The packing patterns computed from it are
assigned by rank: the n-th chunk of a given length fills the plan's n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from loglathe.llm.batches import (
    to_binary_array,
    bounds_of,
    flatten_bytes,
    offsets_to_group_ids,
    slice_batches,
)
from loglathe.llm.cutting_stock import Pattern, solve_cutting_stock
from loglathe.llm.steps import columns_of, stored
from loglathe.llm.tokens import ID_BYTES, broadcast_encoder
from loglathe.operators.local import create_local_df
from loglathe.operators.ordered import with_window_measures, row_number

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_SCHEMA = "length long, first_rank long, places long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split the ids into chunks of up to ``capacity`` tokens.

    A document that fits in one sequence is never split, and a null or empty text yields only ``end_id``.
    Every row is processed, including duplicates and rows with a null id. Returns only ``doc_id``, ``start``,
    ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian unsigned 32-bit integers).
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 << 20):
            data, split_offsets, text_offsets = encoder.value.split(batch["text"])
            encoded, byte_offsets = flatten_bytes(
                encoder.value.encode(to_binary_array(data, split_offsets))
            )
            id_offsets = byte_offsets[text_offsets] // ID_BYTES
            ids = np.insert(encoded.view("<u4"), id_offsets[1:], end_id)
            doc_tokens = np.diff(id_offsets) + 1
            chunk_offsets = bounds_of(-(-doc_tokens // capacity))
            row_idx = offsets_to_group_ids(chunk_offsets)
            starts = (np.arange(len(row_idx)) - chunk_offsets[row_idx]) * capacity
            lengths = np.minimum(doc_tokens[row_idx] - starts, capacity)
            chunks = {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": starts,
                "length": lengths,
            }
            chunks |= {
                "doc_tokens": doc_tokens[row_idx],
                "ids": to_binary_array(ids, bounds_of(lengths) * ID_BYTES),
            }
            yield pa.record_batch(chunks)

    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        chunk_batches, CHUNK_SCHEMA
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[tuple]:
    """Yield one row per pattern and chunk length, mapping a range of ranks to sequence ids and offsets."""
    sequence_id, next_rank = 0, Counter()
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, next_rank[
                length
            ], n_sequences * count, count, sequence_id, offset
            next_rank[length] += n_sequences * count
            offset += length * count
        sequence_id += n_sequences


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    order_by: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each chunk a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Chunks of equal ``length`` are ranked by ``order_by``; ties get consecutive ranks. Raises ``ValueError``
    if a length is null or outside 1 to ``capacity``. Sequences with the same pattern have consecutive
    ids, so shuffle them before training.
    """
    chunks = chunks.drop("sequence_id", "offset")
    order_cols = [f"order_{i}" for i in range(len(order_by))]
    keyed = stored(
        chunks.select(
            col("length").cast("long").alias("length"),
            *(col(column).alias(name) for column, name in zip(order_by, order_cols)),
            struct(*columns_of(chunks)).alias("piece"),
        )
    )
    histogram = dict(
        keyed.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = create_local_df(
        chunks.sparkSession,
        _iter_placements(solve_cutting_stock(histogram, capacity)),
        PLACEMENT_SCHEMA,
    )

    ranked = with_window_measures(
        keyed, ["length"], order_cols, rank=row_number()
    ).join(broadcast(placements), "length")
    with_slot = ranked.withColumn("place", col("rank") - 1 - col("first_rank"))
    return with_slot.filter(col("place").between(0, col("places") - 1)).select(
        "piece.*",
        expr("first_sequence + place div per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
