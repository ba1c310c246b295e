"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global orderings.

When every set is sorted by the same global shingle ordering, two sets that meet the threshold must share a
shingle within their short prefixes. This holds for any ordering, so a candidate pair is verified only if its
prefixes overlap under each of several orderings.

Every ordering starts with the shingles that are unique to one set. Most prefixes contain only those, so
their documents are pruned immediately. Identical sets are deduplicated before the join. The rest are grouped
into blocks using the first ordering. A large block is split into parts, and each pair of parts forms a tile
of bounded size.

In a large block, the sets close enough to its consensus provably form a clique, so their edges are counted
with a sum. Only pairs involving a more distant set need tiles. Deduplication needs no edge counts, so it
processes only the tiles that can still merge two components.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loglathe.llm.batches import (
    TokenizedBatch,
    apply_batch_udf,
    to_binary_array,
    bounds_of,
    distinct_per_group,
    group_sums,
    mix_hashes,
    offsets_to_group_ids,
    hash_ngrams,
)
from loglathe.llm.components import connected_components
from loglathe.llm.marks import Occurrences, find_duplicate_occurrences
from loglathe.llm.steps import (
    attach,
    columns_of,
    group_duplicates,
    select_texts_with_id,
    stored,
    total_size,
    with_struct_fields,
    with_group_aggregates,
)

ORDERS = 3
# Minimum weight of a set, in shingles. This also bounds the number of sets in a tile.
MIN_SET_WEIGHT = 256
PART_WEIGHT = 150_000
# In a block with at most this many parts, all parts are adjacent to each other.
SMALL_BLOCK_PARTS = 2


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and their offsets."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    hashes = words.hashes()
    starts = np.flatnonzero(words.opens_run(size) | (words.place == 0))
    lengths = np.minimum(words.counts, size)[words.text_no[starts]]
    shingles = np.empty(len(starts), np.int64)
    for length in np.flatnonzero(np.bincount(lengths)):
        shingles[lengths == length] = hash_ngrams(
            hashes, starts[lengths == length], length
        )
    return distinct_per_group(shingles, np.searchsorted(starts, words.bounds))


def _compute_set_digests(batch: pa.RecordBatch, size: int) -> dict:
    shingles, offsets = _hash_shingles(batch["text"], size)
    sums = np.column_stack(
        [
            group_sums(hashes, offsets)
            for hashes in (shingles.view(np.uint64), mix_hashes(shingles))
        ]
    )
    return {
        "size": np.diff(offsets),
        "digest": to_binary_array(sums.ravel(), np.arange(len(offsets)) * 16),
    }


def _shingle_occurrences(batch: pa.RecordBatch, size: int) -> Occurrences:
    shingles, offsets = _hash_shingles(batch["text"], size)
    return {
        "key": shingles,
        "doc_id": batch["doc_id"].to_numpy()[offsets_to_group_ids(offsets)],
    }


def _group_identical_sets(docs: DataFrame, size: int) -> DataFrame:
    if size < 1:
        raise ValueError("a shingle needs at least one word")
    digests = apply_batch_udf(
        partial(_compute_set_digests, size=size),
        "size long, digest binary",
        text=col("text"),
    )
    return group_duplicates(with_struct_fields(select_texts_with_id(docs), digests))


def _find_candidate_sets(
    docs: DataFrame, set_groups: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other sets to possibly meet the threshold.

    Each row has the shared ``shingles`` (rarest first), the number of sets containing each (``holders``),
    and how many of them fall in the set's ``prefix``.
    """
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    representatives = set_groups.filter(col("doc_id") == col("original_id")).select(
        "doc_id", "size", "copies"
    )
    extract = partial(_shingle_occurrences, size=size)
    shared = stored(
        find_duplicate_occurrences(
            select_texts_with_id(docs),
            extract,
            ["key", "doc_id"],
            total_size(set_groups),
        )
    )
    shared = stored(
        shared.join(representatives, "doc_id")
        .filter(F.size("marks") >= min_overlap)
        .select("doc_id", "marks")
    )

    doc_shingles = shared.select("doc_id", explode("marks").alias("shingle"))
    with_frequency = with_group_aggregates(
        doc_shingles, ["shingle"], holders=count("*")
    ).filter(col("holders") > 1)
    by_frequency = sort_array(collect_list(struct("holders", "shingle"))).alias(
        "ranked"
    )
    ranked = (
        with_frequency.repartition("doc_id")
        .groupBy("doc_id")
        .agg(by_frequency)
        .join(representatives, "doc_id")
    )
    prefix_length = (F.size("ranked") - min_overlap + 1).cast("int")
    columns = {
        "shingles": col("ranked.shingle"),
        "holders": col("ranked.holders"),
        "prefix": prefix_length,
    }
    return stored(ranked.withColumns(columns).drop("ranked").filter(col("prefix") > 0))


def _build_blocks(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group the sets that share a prefix shingle under the first ordering into blocks.

    A shingle's block id is the smallest document id within two hops of it, so near-duplicates end up in
    very few blocks rather than one per prefix shingle. Returns the sets with their ``blocks``, and the
    members of each ``block`` with their ``weight`` and the block's number of ``parts``.
    Members with the same ``root`` are never compared; initially each member is its own root.
    """
    prefixes = sets.select(
        "doc_id", explode(F.slice("shingles", 1, col("prefix"))).alias("shingle")
    )
    shared = with_group_aggregates(
        prefixes, ["shingle"], first=F.min("doc_id"), n=count("*")
    ).filter(col("n") > 1)
    shared = stored(
        shared.select(
            "doc_id",
            "shingle",
            F.min("first").over(Window.partitionBy("doc_id")).alias("nearest"),
        )
    )
    labelled = with_group_aggregates(shared, ["shingle"], block=F.min("nearest"))
    sets = stored(
        sets.join(
            labelled.groupBy("doc_id").agg(collect_set("block").alias("blocks")),
            "doc_id",
        )
    )

    weight = greatest(F.size("shingles"), lit(MIN_SET_WEIGHT))
    members = sets.select(
        "doc_id", weight.alias("weight"), explode("blocks").alias("block")
    )
    members = stored(
        with_group_aggregates(
            members, ["block"], parts=ceil(F.sum("weight") / PART_WEIGHT)
        )
    )
    return sets, members.withColumn("root", col("doc_id"))


def _is_large_block() -> Column:
    return col("parts") > SMALL_BLOCK_PARTS


def _attach_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    doc_roots = roots.select(col("node").alias("doc_id"), "root")
    return (
        members.drop("root")
        .join(doc_roots, "doc_id", "left")
        .withColumn("root", coalesce("root", "doc_id"))
    )


def _find_cliques(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find cliques of similar sets. Return each ``node``, its clique's ``root`` and its degree there (``partners``).

    Each set is tested in its largest block, whose core is the shingles found in a majority of the sets there.
    Two sets containing a and b of the core's c shingles share at least a + b - c. The threshold condition is
    linear in each set, so if it holds for each set paired with itself, it holds for every pair.
    """
    largest_blocks = members.groupBy("doc_id").agg(
        F.max(struct("parts", "block"))["block"].alias("block")
    )
    block_sets = sets.join(
        stored(with_group_aggregates(largest_blocks, ["block"], n=count("*"))), "doc_id"
    )
    shingle_counts = (
        block_sets.select("block", "n", explode("shingles").alias("shingle"))
        .groupBy("block", "n", "shingle")
        .count()
    )
    # The majority requirement bounds the core at twice the average set size.
    cores = (
        shingle_counts.filter(2 * col("count") > col("n"))
        .groupBy("block")
        .agg(collect_list("shingle").alias("core"))
    )
    overlap_bound = 2 * F.size(array_intersect("shingles", "core")).cast(
        "long"
    ) - F.size("core")
    is_near_core = threshold.denominator * overlap_bound >= threshold.numerator * (
        2 * col("size") - overlap_bound
    )
    clique_members = stored(
        block_sets.join(stored(cores), "block")
        .filter(is_near_core)
        .select("doc_id", "block", "copies")
    )
    cliques = with_group_aggregates(
        clique_members, ["block"], root=F.min("doc_id"), total=F.sum("copies")
    )
    return stored(
        cliques.selectExpr("doc_id as node", "root", "total - copies as partners")
    )


def _hash_partition_id(parts: Column) -> Column:
    return pmod(xxhash64("doc_id"), parts)


def _assign_tiles(
    members: DataFrame, part: Column, first: Column, last: Column
) -> DataFrame:
    """Assign each member to a ``part`` of its block, to be compared with parts ``first`` through ``last``."""
    return members.select(
        "doc_id",
        "block",
        "root",
        part.alias("part"),
        first.alias("first"),
        last.alias("last"),
    )


def _assign_all_pair_tiles(members: DataFrame) -> DataFrame:
    return _assign_tiles(
        members, _hash_partition_id(col("parts")), lit(0), col("parts") - 1
    )


def _assign_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to at most three tiles, which is enough to connect a cluster of near-duplicates."""
    part = _hash_partition_id(col("parts"))
    return _assign_tiles(
        members, part, greatest(part - 1, lit(0)), least(part + 1, col("parts") - 1)
    )


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles covering all pairs in a block except those within its largest component (``root``) by weight."""
    weighted = stored(
        with_group_aggregates(members, ["block", "root"], held=F.sum("weight"))
    )
    with_totals = with_group_aggregates(
        weighted,
        ["block"],
        largest=F.max(struct("held", "root")),
        total=F.sum("weight"),
    )
    largest_parts = ceil(col("largest.held") / PART_WEIGHT)
    other_parts = ceil((col("total") - col("largest.held")) / PART_WEIGHT)
    in_largest = col("root") == col("largest.root")
    part = when(in_largest, other_parts + _hash_partition_id(largest_parts)).otherwise(
        _hash_partition_id(other_parts)
    )
    return stored(
        _assign_tiles(
            with_totals.filter(other_parts > 0),
            part,
            lit(0),
            when(in_largest, other_parts).otherwise(other_parts + largest_parts) - 1,
        )
    )


def _tiles(sets: DataFrame, seats: DataFrame) -> GroupedData:
    replicated = sets.join(seats, "doc_id").withColumn(
        "facing", explode(sequence("first", "last"))
    )
    tiles = replicated.withColumns(
        {"low": least("part", "facing"), "high": greatest("part", "facing")}
    )
    return tiles.drop("first", "last", "facing").groupBy("block", "low", "high")


def _bit_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    words_per_row = width // 64 + 1
    matrix = np.zeros(height * words_per_row, "<u8")
    np.add.at(
        matrix,
        rows * words_per_row + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return matrix.reshape(height, words_per_row)


def _build_overlap_matrix(lists: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bit matrix of which pairs of lists share a value, using an inverted index."""
    offsets = bounds_of([len(values) for values in lists])
    distinct, value_ids = np.unique(np.concatenate(lists), return_inverse=True)
    postings = _bit_matrix(
        value_ids, offsets_to_group_ids(offsets), len(distinct), len(lists)
    )
    return np.stack(
        [
            np.bitwise_or.reduce(postings[ids])
            for ids in np.split(value_ids, offsets[1:-1])
        ]
    )


def _select_prefix(
    shingles: np.ndarray, holders: np.ndarray, length: int, ordering: int
) -> np.ndarray:
    """Return the prefix under one global ordering. Later orderings use coarser frequencies and their own tie-break hash."""
    if ordering == 0:
        return shingles[:length]
    frequency_bin = np.frexp(holders)[1].astype(np.uint64) >> 2 * ordering - 1
    return shingles[
        np.argsort(
            frequency_bin << 58 | mix_hashes(shingles ^ ordering) >> 6, kind="stable"
        )[:length]
    ]


def _iter_tile_edges(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each tile row that matches later rows, yield its index, their indices and the intersection sizes."""
    shingles, holders, blocks = (
        tile[name].to_numpy() for name in ("shingles", "holders", "blocks")
    )
    sizes, prefix_lengths, parts, roots = (
        tile[name].to_numpy() for name in ("size", "prefix", "part", "root")
    )
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))

    # A pair that shares several blocks is compared only in the one with the smallest id.
    candidates = ~_build_overlap_matrix(
        [row_blocks[row_blocks < block] for row_blocks in blocks]
    )
    for ordering in range(ORDERS):
        candidates &= _build_overlap_matrix(
            [
                _select_prefix(*row, ordering)
                for row in zip(shingles, holders, prefix_lengths)
            ]
        )

    distinct, shingle_ids = np.unique(np.concatenate(shingles), return_inverse=True)
    bitsets = _bit_matrix(
        offsets_to_group_ids(bounds_of([len(values) for values in shingles])),
        shingle_ids,
        len(tile),
        len(distinct),
    )
    for row in range(len(tile) - 1):
        others = np.flatnonzero(
            np.unpackbits(candidates[row].view(np.uint8), bitorder="little")
        )
        others = others[(others > row) & (roots[others] != roots[row])]
        others = others[(parts[others] != parts[row]) | (low == high)]
        overlap = np.bitwise_count(bitsets[others] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = threshold.denominator * overlap >= threshold.numerator * (
            sizes[row] + sizes[others] - overlap
        )
        if is_similar.any():
            yield row, others[is_similar], overlap[is_similar]


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct shingle sets, and a mapping from documents to sets.

    Pairs are defined as in ``assign_similarity_clusters`` and have a ``doc_id``, a greater ``other_id`` and their
    ``similarity``. Each set is identified by its smallest document id, the ``original_id`` in the mapping.
    """
    min_similarity = _to_fraction(threshold)

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        ids = tile["doc_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        for row, others, overlap in _iter_tile_edges(tile, min_similarity):
            endpoints = np.minimum(ids[row], ids[others]), np.maximum(
                ids[row], ids[others]
            )
            similarity = overlap / (sizes[row] + sizes[others] - overlap)
            yield pa.record_batch(
                [*endpoints, similarity], ["doc_id", "other_id", "similarity"]
            )

    set_groups = _group_identical_sets(docs, shingle_words)
    sets, members = _build_blocks(
        _find_candidate_sets(docs, set_groups, shingle_words, min_similarity)
    )
    tiles = _tiles(sets, _assign_all_pair_tiles(members))
    pairs = stored(
        tiles.applyInArrow(
            find_tile_pairs, "doc_id long, other_id long, similarity double"
        )
    )
    return pairs, set_groups.filter(col("size") > 0).select("doc_id", "original_id")


def _compute_tile_components(tiles: GroupedData, threshold: Fraction) -> DataFrame:
    """Reduce each tile's edges to one row per ``node``: its smallest reachable id there and its degree (``partners``)."""

    def label_components(tile: pa.Table) -> pa.Table:
        roots = tile["doc_id"].to_numpy().copy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        for row, neighbours, _ in _iter_tile_edges(tile, threshold):
            degrees[row] += copies[neighbours].sum()
            degrees[neighbours] += copies[row]
            merged_roots = np.unique(roots[np.r_[row, neighbours]])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
        return pa.table(
            {"node": tile["doc_id"], "root": roots, "partners": degrees}
        ).filter(degrees > 0)

    return stored(
        tiles.applyInArrow(label_components, "node long, root long, partners long")
    )


def _find_component_roots(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute ``connected_components`` of the similarity graph without comparing all pairs in large clusters."""

    def find_edges(seats: DataFrame) -> DataFrame:
        return _compute_tile_components(_tiles(sets, seats), threshold).select(
            "node", "root"
        )

    roots = connected_components(find_edges(_assign_adjacent_tiles(members)))
    large_blocks = members.filter(_is_large_block())
    if (
        large_blocks.isEmpty()
        or (
            assignments := _assign_cross_component_tiles(
                _attach_roots(large_blocks, roots)
            )
        ).isEmpty()
    ):
        return roots
    return connected_components(roots.union(find_edges(assignments)))


def _count_edges(sets: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``_compute_tile_components`` rows that count each edge exactly once, by clique size or else in a tile."""
    large_blocks = members.filter(_is_large_block())
    if large_blocks.isEmpty():
        return _compute_tile_components(
            _tiles(sets, _assign_all_pair_tiles(members)), threshold
        )
    cliques = _find_cliques(sets, large_blocks, threshold)
    with_roots = _attach_roots(members, cliques)
    assignments = _assign_all_pair_tiles(with_roots.filter(~_is_large_block())).union(
        _assign_cross_component_tiles(with_roots.filter(_is_large_block()))
    )
    return _compute_tile_components(_tiles(sets, stored(assignments)), threshold).union(
        cliques
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    min_similarity = _to_fraction(threshold)
    set_groups = _group_identical_sets(docs, shingle_words)
    sets, members = _build_blocks(
        _find_candidate_sets(docs, set_groups, shingle_words, min_similarity)
    )
    edges = _count_edges(sets, members, min_similarity)
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = stored(
        degrees.join(connected_components(edges.select("node", "root")), "node", "left")
    )
    is_empty = col("size") == 0
    components = set_groups.join(
        nodes, col("original_id") == col("node"), "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_empty, col("doc_id"))
        .otherwise(coalesce("root", "original_id"))
        .alias("component_id"),
        when(is_empty, 0)
        .otherwise(col("copies") - 1 + coalesce("partners", lit(0)))
        .alias("n_links"),
    )
    return stored(components)


def assign_similarity_clusters(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``.

    A document's set contains its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace and
    with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity
    is at least ``threshold``. A text with no words has no links. A row without a usable id forms
    its own component, with null ``n_shingles``.
    """
    joined, matched = attach(docs, _compute_components(docs, shingle_words, threshold))
    fields = struct(
        matched["n_shingles"].alias("n_shingles"),
        coalesce(matched["component_id"], col("doc_id")).alias("component_id"),
        coalesce(matched["n_links"], lit(0)).alias("n_links"),
    )
    return with_struct_fields(joined, fields, keep=docs)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each component of ``assign_similarity_clusters``.

    Edges are not counted, so the cost of a near-duplicate cluster is linear rather than quadratic in its size.
    """
    min_similarity = _to_fraction(threshold)
    set_groups = _group_identical_sets(docs, shingle_words)
    near_duplicates = _find_component_roots(
        *_build_blocks(
            _find_candidate_sets(docs, set_groups, shingle_words, min_similarity)
        ),
        min_similarity,
    )
    exact_duplicates = set_groups.filter(
        (col("size") > 0) & (col("doc_id") != col("original_id"))
    )
    duplicate_ids = stored(
        exact_duplicates.select("doc_id").union(near_duplicates.select("node"))
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(*columns_of(docs))
