"""Tests for the built-in report queries on sample and empty tables."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from loglathe.llm import queries
from tests.comparing import assert_matches_sql_result, assert_rows_equal, rows_of
from tests.llm.brute_force import (
    find_matching_windows,
    load_public_tokenizer,
    find_repeated_positions,
    spans_of,
)
from tests.llm.corpora import load_sample_texts

WITH_SQL = ["passage_dedup", "near_duplicate_classes", "nearest_vectors"]
QUERIES_WITHOUT_SQL = [
    "quality_scores",
    "benchmark_contamination",
    "sequence_packing",
    "repeated_bytes_dedup",
    "token_counts",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, larger_sample_dir, name):
    result_df = getattr(queries, name)(spark, larger_sample_dir)
    assert_matches_sql_result(
        result_df, getattr(queries, f"{name.upper()}_SQL"), larger_sample_dir
    )


@pytest.mark.parametrize("name", WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, name):
    for table in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert rows_of(getattr(queries, name)(spark, str(tmp_path))) == []


def test_repeated_bytes_dedup_matches_brute_force(spark, sample_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    expected = []
    for doc_id, removed in find_repeated_positions(texts, 100).items():
        retained_bytes = bytes(
            byte for pos, byte in enumerate(texts[doc_id]) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(texts[doc_id]),
                len(removed),
                len(spans_of(removed)),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_bytes_dedup(spark, sample_dir), expected)


def test_contamination_flags_all_verbatim_matches_without_false_positives(
    spark, sample_dir
):
    texts = load_sample_texts(sample_dir)
    items = load_sample_texts(sample_dir, "benchmark").values()
    flagged_ids = {
        row[0]
        for row in rows_of(queries.benchmark_contamination(spark, sample_dir))
        if row[1]
    }
    assert (
        flagged_ids
        and {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        <= flagged_ids
    )
    assert all(
        any(find_matching_windows(texts[doc_id], item, 13, 2) for item in items)
        for doc_id in flagged_ids
    )


def test_token_counts_and_packing(spark, larger_sample_dir):
    texts = load_sample_texts(larger_sample_dir)
    tokenizer = load_public_tokenizer()
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 1024)
        for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert_rows_equal(queries.token_counts(spark, larger_sample_dir), expected)

    sequence_lengths = Counter()
    doc_lengths = Counter()
    for chunk in (
        queries.sequence_packing(spark, larger_sample_dir).orderBy("offset").collect()
    ):
        token_ids = np.array(tokens_by_doc[chunk.doc_id] + [0], "<u4")
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
            len(token_ids),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
