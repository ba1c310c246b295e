import random

import numpy as np
import pytest

from loglathe.llm import jaccard
from loglathe.llm.components import connected_components
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.brute_force import jaccard_links, roots_of, shingle_set
from tests.llm.corpora import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def sliding_window_texts() -> dict[int, str]:
    """Return a chain of texts where only adjacent ones are similar, some exactly at the threshold."""
    words = [f"s{i}" for i in range(200)]
    return {
        5000 - step: " ".join(words[3 * step : 3 * step + 40]) for step in range(12)
    }


@pytest.mark.parametrize(
    "size, threshold, part_weight", [(4, 0.85, jaccard.PART_WEIGHT), (5, 0.8, 2000)]
)
def test_clusters_and_degrees_match_brute_force(
    spark, no_broadcast, monkeypatch, size, threshold, part_weight
):
    monkeypatch.setattr(jaccard, "PART_WEIGHT", part_weight)
    texts = edge_case_texts() | sliding_window_texts()
    shingle_sets = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    edges = jaccard_links(shingle_sets, threshold)
    roots = roots_of(list(shingle_sets), edges)
    expected = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            roots[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]
    assert_rows_equal(
        jaccard.assign_similarity_clusters(
            create_docs_df(spark, texts.items()), size, threshold
        ).drop("text"),
        expected,
    )


def test_pairs_and_membership_preserve_all_edges(spark):
    texts = edge_case_texts()
    pairs_df, membership_df = jaccard.find_similar_pairs(
        create_docs_df(spark, texts.items()), 2, 0.5
    )
    canonical_ids = {canonical_id for _, canonical_id in rows_of(membership_df)}
    shingle_sets = {doc_id: shingle_set(texts[doc_id], 2) for doc_id in canonical_ids}
    assert all(
        shingle_set(texts[doc_id], 2) == shingle_sets[canonical_id]
        for doc_id, canonical_id in rows_of(membership_df)
    )
    assert_rows_equal(pairs_df.drop("similarity"), jaccard_links(shingle_sets, 0.5))


def test_each_ordering_selects_a_distinct_prefix():
    shingles = np.arange(100)
    doc_freqs = np.full(100, 2)
    prefixes = {
        frozenset(jaccard._select_prefix(shingles, doc_freqs, 20, order))
        for order in range(jaccard.ORDERS)
    }
    assert len(prefixes) == jaccard.ORDERS


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    text = generate_text(1, 60)
    retained_rows = [
        (None, text),
        (1, text),
        (1, "other"),
        (2, text),
        (2, text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [*retained_rows, (3, text + " more"), (3, text + " more")]
        )
    )
    result_df = jaccard.drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), retained_rows)


def test_connected_components_on_path_and_star_graphs(spark, no_broadcast):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7, 7),
        (path[1], path[0]),
    ]
    result_df = connected_components(create_local_df(spark, edges, "a long, b long"))
    assert_rows_equal(
        result_df,
        [(node, 0) for node in range(1, 100)]
        + [(node, 200) for node in (*range(201, 400), 500)],
    )
