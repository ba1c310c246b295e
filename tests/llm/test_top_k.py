import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loglathe.llm.top_k import quantize, shard_top_k, top_k_by_inner_product
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 80),
    st.integers(1, 5),
    st.sampled_from([1, 300, 10**6, 10**9]),
)
def test_shard_top_k_matches_brute_force(seed, num_vectors, dim, max_abs):
    queries, vectors = np.split(
        np.random.default_rng(seed).integers(
            -max_abs, max_abs + 1, (num_vectors + 5, dim)
        ),
        [5],
    )
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :3]
    assert (shard_top_k(queries, vectors, 3)[0] == np.sort(expected, axis=1)).all()


def test_scan_terminates_early_once_top_k_is_determined():
    vectors = np.random.default_rng(0).integers(0, 10, (1000, 4))
    vectors[[5, 6]] = [100, 100, -100, 100]
    top_indices, scanned_fractions = shard_top_k(np.array([[1, 2, -1, 1]]), vectors, 2)
    assert top_indices.tolist() == [[5, 6]] and scanned_fractions[0] < 0.1


@pytest.mark.parametrize("k, block_values", [(5, 40), (500, 10_000)])
def test_top_k_across_blocks_and_shards_with_edge_case_rows(spark, k, block_values):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(60, 3)).tolist()))
    rows += [(100 + i, [0.5, 0.5, 0.5]) for i in range(30)] + [
        (-4, [1.0]),
        (-8, []),
        rows[0],
    ]
    invalid_rows = [
        (200, None),
        (204, [1.0, None]),
        (208, [math.nan]),
        (212, [-math.inf]),
        (216, [1e30]),
        (None, [9.0]),
    ]
    raw_df = with_conflicting_columns(
        create_local_df(spark, rows + invalid_rows, "vec_id long, raw array<double>")
    )
    vectors_df = raw_df.withColumn("vector", quantize(col("raw")))

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 4 == 0):
        scores = [
            (
                -sum(map(int.__mul__, quantized[query_id], quantized[neighbor_id])),
                neighbor_id,
            )
            for neighbor_id in quantized
            if neighbor_id != query_id
        ]
        expected += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    queries_df = vectors_df.filter(col("vec_id") % 4 == 0)
    assert_rows_equal(
        top_k_by_inner_product(queries_df, vectors_df, k, block_values=block_values),
        expected,
    )
