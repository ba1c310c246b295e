"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Candidates are hash-partitioned into shards, each with one sorted list per dimension. A query scans each
list in the direction given by the sign of its own component. A candidate's unread values lie between the
list's current and last entries, which gives a lower and an upper bound on every score. The scan stops
once no other candidate's upper bound reaches the k best lower bounds, and exact scores are computed
only for those k. Each block of queries is searched against every shard, and the results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from loglathe.llm.batches import flatten_lists
from loglathe.llm.steps import stored

# Fraction of each sorted list that has been scanned at each check of the stopping condition.
SCAN_DEPTHS = (1 / 16, 1 / 2, 7 / 8, 31 / 32, 255 / 256, 1)
QUERY_BATCH_SIZE = 256


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Null, non-finite and 64-bit overflowing values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of a score exactly."""
    max_abs_score = (
        np.abs(queries).sum(axis=1, dtype=float).max() * np.abs(vectors).max()
    )
    return (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else object
    )


def _iter_value_bounds(
    vectors: np.ndarray, dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lower and upper bounds of every component at each depth in ``SCAN_DEPTHS``.

    All lists are scanned in descending order. The lists for the original values come first, followed by
    those for the negated values.
    """
    values = np.concatenate([vectors.T, -vectors.T])
    sort_order = np.argsort(-values, axis=1)
    sorted_values = np.take_along_axis(values, sort_order, axis=1).astype(dtype)
    lower_bounds = np.repeat(sorted_values[:, -1:], len(vectors), axis=1)
    seen = np.zeros(values.shape, bool)
    prev_depth = 0
    for fraction in SCAN_DEPTHS:
        depth = int(np.ceil(fraction * len(vectors)))
        np.put_along_axis(
            lower_bounds,
            sort_order[:, prev_depth:depth],
            sorted_values[:, prev_depth:depth],
            axis=1,
        )
        np.put_along_axis(seen, sort_order[:, prev_depth:depth], True, axis=1)
        prev_depth = depth
        yield lower_bounds, np.where(
            seen, lower_bounds, sorted_values[:, depth - 1 : depth]
        )


def shard_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each query's top ``k`` vectors and the fraction of the lists it scanned.

    Ties are broken by the lowest row index.
    """
    k = min(k, len(vectors))
    dtype = _select_exact_dtype(queries, vectors)
    weights = np.maximum(np.concatenate([queries, -queries], axis=1), 0).astype(dtype)
    top_indices = np.zeros((len(queries), k), np.int64)
    scan_fractions = np.zeros(len(queries))
    for fraction, (min_values, max_values) in zip(
        SCAN_DEPTHS, _iter_value_bounds(vectors, dtype)
    ):
        pending = np.flatnonzero(scan_fractions == 0)
        for start in range(0, len(pending), QUERY_BATCH_SIZE):
            rows = pending[start : start + QUERY_BATCH_SIZE]
            lower = weights[rows] @ min_values
            upper = weights[rows] @ max_values
            cutoff = np.partition(lower, -k, axis=1)[:, [-k]]
            is_candidate = upper >= cutoff
            if fraction == 1:
                is_tied = lower == cutoff
                remaining_slots = k - (lower > cutoff).sum(axis=1, keepdims=True)
                is_candidate &= ~is_tied | (is_tied.cumsum(axis=1) <= remaining_slots)
            is_resolved = np.count_nonzero(is_candidate, axis=1) == k
            top_indices[rows[is_resolved]] = np.flatnonzero(
                is_candidate[is_resolved]
            ).reshape(-1, k) % len(vectors)
            scan_fractions[rows[is_resolved]] = fraction
        if scan_fractions.all():
            break
    return top_indices, scan_fractions


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    row_idx, values = flatten_lists(lists.combine_chunks())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[
        row_idx,
        np.arange(len(row_idx))
        - np.searchsorted(row_idx, np.arange(len(lists)))[row_idx],
    ] = values.to_numpy()
    return matrix


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = stored(
        vectors.selectExpr(
            "cast(vec_id as long) as vec_id", "cast(vector as array<long>) as vector"
        )
    )
    valid_df = typed_df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return stored(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the
    smaller id, and shorter vectors are zero-padded. Rows are dropped if the id, vector or any component is
    null, or if the squared norm overflows 64 bits. Duplicate ids keep only their lexicographically smallest
    vector. Each task holds about ``block_values`` components from each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _get_valid_vectors(queries), _get_valid_vectors(candidates)
    shapes = [
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    width = max(max_length or 1 for _, max_length in shapes)
    num_blocks, num_shards = (
        num_rows * width // block_values + 1 for num_rows, _ in shapes
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        partitioned_df = df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        )
        return partitioned_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
            )
        shard = shard.sort_by("vec_id")
        query_matrix = _to_matrix(block["vector"], width)
        shard_matrix = _to_matrix(shard["vector"], width)
        top_indices, _ = shard_top_k(query_matrix, shard_matrix, k + exclude_self)
        scores = np.column_stack(
            [
                np.einsum("qd,qd->q", query_matrix, shard_matrix[indices])
                for indices in top_indices.T
            ]
        )
        query_ids = np.repeat(block["vec_id"].to_numpy(), top_indices.shape[1])
        vec_ids = shard["vec_id"].take(top_indices.ravel())
        return pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores.ravel()}
        )

    scored_df = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    if exclude_self:
        scored_df = scored_df.filter(col("query_id") != col("vec_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
