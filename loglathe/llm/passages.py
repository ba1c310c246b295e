"""Deduplicate word-level passages using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every residue.
For any two occurrences of a window, there is therefore an offset smaller than the period at which both
are on a cover position. Hashing a short anchor n-gram only at cover positions (4 in every 13 words for a
window of 20) thus finds every repeat. Only duplicate anchors are extended to full windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from loglathe.llm.batches import (
    TokenizedBatch,
    apply_batch_udf,
    to_binary_array,
    bounds_of,
    coverage_mask,
    flatten_lists,
    group_sums,
    hash_ngrams,
    find_runs,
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
)

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often match by chance.
MIN_ANCHOR_WORDS = 8
REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, length long>>"


def choose_cover_period(window: int) -> int:
    """Return the largest period whose anchors (``window - period + 1`` words) are long enough to be selective."""
    return max(
        period
        for period in DIFFERENCE_COVERS
        if window - period + 1 >= min(MIN_ANCHOR_WORDS, window)
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: TokenizedBatch,
    starts: np.ndarray,
    **hashes: np.ndarray
) -> Occurrences:
    doc_id = batch["doc_id"].fill_null(0).to_numpy()[words.text_no[starts]]
    return {**hashes, "doc_id": doc_id, "place": words.place[starts].astype(np.int32)}


def _extract_anchors(batch: pa.RecordBatch, window: int) -> Occurrences:
    period = choose_cover_period(window)
    words = TokenizedBatch(batch["text"])
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])[
        words.place % period
    ]
    starts = np.flatnonzero(in_cover & words.opens_run(anchor_length))
    return _build_occurrences(
        batch, words, starts, key=hash_ngrams(words.hashes(), starts, anchor_length)
    )


def _extend_anchors(batch: pa.RecordBatch, window: int) -> Occurrences:
    """Compute a 128-bit fingerprint for every window that contains a duplicate anchor.

    Identical windows are then grouped by fingerprint, which avoids comparing an anchor's occurrences pairwise.
    """
    words = TokenizedBatch(batch["text"])
    text_idx, positions = flatten_lists(batch["anchors"])
    text_starts = words.bounds[text_idx]
    anchors = text_starts + positions.to_numpy()
    is_candidate = coverage_mask(
        np.maximum(anchors - choose_cover_period(window) + 1, text_starts),
        anchors + 1,
        len(words.starts),
    )
    starts = np.flatnonzero(is_candidate & words.opens_run(window))
    key, check = (hash_ngrams(words.hashes(seed), starts, window) for seed in (0, 1))
    return _build_occurrences(batch, words, starts, key=key, check=check)


def _remove_word_spans(batch: pa.RecordBatch, window: int) -> dict:
    words = TokenizedBatch(batch["text"])
    text_idx, positions = flatten_lists(batch["repeats"])
    starts = words.bounds[text_idx] + positions.to_numpy()
    fully_removed = batch["is_copy"].fill_null(False).to_numpy(zero_copy_only=False) & (
        words.counts >= window
    )
    removed = (
        coverage_mask(starts, starts + window, len(words.starts))
        | fully_removed[words.text_no]
    )
    spans, n_removed = build_span_lists(removed, words.bounds)

    run_starts, run_ends, run_offsets = find_runs(removed, words.bounds)
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.r_[words.starts, len(words.data)][run_ends],
        words.byte_bounds[words.text_no[run_starts] + 1],
    )
    sizes = np.diff(words.byte_bounds) - group_sums(
        byte_ends - byte_starts, run_offsets
    )
    remaining = to_binary_array(
        words.data[~coverage_mask(byte_starts, byte_ends, len(words.data))],
        bounds_of(sizes),
    )
    text = pc.if_else(batch["text"].is_valid(), remaining.view(pa.string()), None)
    return {
        "text": text,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": spans,
    }


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every passage of ``window`` words that also starts earlier in the input.

    "Earlier" means a smaller ``doc_id``, or a smaller offset in the same text. Words are split on
    ASCII whitespace and compared exactly. Each removed word is dropped with its trailing whitespace and
    everything else is preserved, so null, empty and short texts are unchanged. Adds ``n_words``,
    ``n_removed`` and the ``removed`` spans, all measured in words of the input text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text_groups = group_duplicate_texts(docs)
    is_duplicate = col("doc_id") != col("original_id")
    estimated_words = total_size(text_groups) // 6
    period = choose_cover_period(window)

    extract_anchors = partial(_extract_anchors, window=window)
    estimated_anchors = estimated_words * len(DIFFERENCE_COVERS[period]) // period
    duplicate_anchors = find_duplicate_occurrences(
        select_texts_with_id(docs),
        extract_anchors,
        ["key", "doc_id", "place"],
        estimated_anchors,
    )
    duplicate_anchors = stored(
        duplicate_anchors.join(text_groups.filter(~is_duplicate), "doc_id", "left_semi")
    )

    with_anchors, anchor_info = attach(docs, duplicate_anchors)
    text = when(anchor_info.isNotNull(), col("text"))
    candidates = with_anchors.select(
        anchor_info["doc_id"].alias("doc_id"),
        text.alias("text"),
        anchor_info["marks"].alias("anchors"),
    )
    extend_anchors = partial(_extend_anchors, window=window)
    repeats = find_duplicate_occurrences(
        candidates,
        extend_anchors,
        ["key", "check", "doc_id", "place"],
        estimated_words,
        spare_first=True,
    )
    duplicate_docs = text_groups.filter(is_duplicate).select(
        "doc_id", lit(True).alias("is_copy")
    )

    with_repeats, repeat_info = attach(
        docs, stored(repeats.unionByName(duplicate_docs, allowMissingColumns=True))
    )
    inputs = {
        "text": col("text"),
        "repeats": repeat_info["marks"],
        "is_copy": repeat_info["is_copy"],
    }
    return with_struct_fields(
        with_repeats,
        apply_batch_udf(
            partial(_remove_word_spans, window=window), REMOVAL_RESULT_SCHEMA, **inputs
        ),
        keep=docs,
    )
