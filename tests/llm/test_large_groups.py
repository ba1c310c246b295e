"""Tests for near-duplicate detection on large groups that span many tiles."""

import random
from collections import Counter
from itertools import chain

import pytest

from loglathe.llm import jaccard
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import jaccard_links, roots_of, shingle_set
from tests.llm.corpora import create_docs_df, apply_random_edits, generate_text


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Limit partitions to about eight shingle sets and record how many sets each pass sends to tiles."""
    row_counts, original_tiles = [], jaccard._tiles

    def spy_tiles(sets_df, assignments_df):
        row_counts.append(
            sum(row["last"] - row["first"] + 1 for row in assignments_df.collect())
        )
        return original_tiles(sets_df, assignments_df)

    monkeypatch.setattr(jaccard, "PART_WEIGHT", 8 * jaccard.MIN_SET_WEIGHT)
    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    return row_counts


def test_tile_rows_scale_linearly_with_near_duplicates(spark, tile_rows):
    base_text = " ".join(f"w{i}" for i in range(60))
    docs_df = create_docs_df(
        spark, [(doc_id, f"{base_text} end{doc_id}") for doc_id in range(200)]
    )
    assert_rows_equal(jaccard.drop_near_duplicates(docs_df).select("doc_id"), [(0,)])
    assert sum(tile_rows) <= 3 * 200


def test_finds_edges_between_distant_partitions(spark, tile_rows):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(24)]
    texts = {doc_id: " ".join(rng.sample(words, 18)) for doc_id in range(120)}
    edges = jaccard_links(
        {doc_id: shingle_set(text, 1) for doc_id, text in texts.items()}, 0.8
    )
    deduped_df = jaccard.drop_near_duplicates(
        create_docs_df(spark, texts.items()), shingle_words=1
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(root,) for root in set(roots_of(list(texts), edges).values())],
    )
    assert len(tile_rows) == 2


def assert_duplicate_classes(
    spark, texts: dict[int, str], size: int, threshold: float
) -> None:
    shingle_sets = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    edges = jaccard_links(shingle_sets, threshold)
    roots = roots_of(list(shingle_sets), edges)
    degrees = Counter(chain(*edges))
    result_df = jaccard.assign_similarity_clusters(
        create_docs_df(spark, texts.items()), size, threshold
    ).drop("text")
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_counts_near_duplicate_edges_without_pairwise_comparison(spark, tile_rows):
    base_text = generate_text(1, 300)
    close_variants = [
        apply_random_edits(base_text, seed, 1 + seed % 2) for seed in range(160)
    ]
    distant_variants = [
        apply_random_edits(base_text, 1000 + num_edits, num_edits)
        for num_edits in range(4, 9)
    ]
    assert_duplicate_classes(
        spark,
        dict(enumerate(distant_variants + close_variants + close_variants[:10])),
        4,
        0.85,
    )
    assert sum(tile_rows) <= 3 * 160


def test_degrees_are_exact_at_any_distance_from_consensus_set(
    spark, no_broadcast, tile_rows
):
    rng = random.Random(3)
    core_words = [f"w{i}" for i in range(36)]
    extra_words = [f"x{i}" for i in range(30)]
    texts = [
        rng.sample(core_words, 36 - rng.randrange(6))
        + rng.sample(extra_words, rng.randrange(6))
        for _ in range(150)
    ]
    assert_duplicate_classes(spark, dict(enumerate(map(" ".join, texts))), 1, 0.8)
