"""Build inverted and forward indexes from documents.

Postings have one row per term and document, so a common term never produces a single oversized row.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from loglathe.functions.text import extract_terms, tokenize
from loglathe.operators.joins import lookup
from loglathe.plans.layout import spread
from loglathe.plans.reuse import materialize_stats

TERMS_PER_BATCH = 1 << 16


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches of about ``TERMS_PER_BATCH`` terms, never splitting a document."""
    for batch in batches:
        sub_batch_ids = (
            batch.column(1).value_lengths().fill_null(0).to_numpy().cumsum()
            // TERMS_PER_BATCH
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert rows of (document ID, list of terms) into postings.

    Sorting needs many times the memory of the terms themselves, so it runs on one sub-batch at a time.
    """
    for batch in _split_batches(batches):
        doc_ids, term_lists = batch.columns
        terms = term_lists.flatten()
        lengths = term_lists.value_lengths().fill_null(0).to_numpy()
        doc_indices = np.repeat(np.arange(len(term_lists)), lengths)
        positions = (
            np.arange(len(terms)) - (lengths.cumsum() - lengths)[doc_indices]
        ).astype(np.int32)

        posting_keys = (
            doc_indices * len(terms) + terms.dictionary_encode().indices.to_numpy()
        )
        sort_order = np.argsort(posting_keys, kind="stable")
        offsets = np.append(
            np.flatnonzero(np.diff(posting_keys[sort_order], prepend=-1)), len(terms)
        )
        first_indices = sort_order[offsets[:-1]]
        position_lists = pa.ListArray.from_arrays(offsets, positions[sort_order])
        columns = [
            terms.take(first_indices),
            doc_ids.take(doc_indices[first_indices]),
            np.diff(offsets),
            position_lists,
        ]
        yield pa.record_batch(
            columns, ["term", batch.schema.names[0], "tf", "positions"]
        )


def build_postings(documents: DataFrame, doc_id: str, text_col: str) -> DataFrame:
    """Return one row per ``term`` and document, with term frequency ``tf`` and zero-based ``positions``.

    A document's terms are already in one row, so they are grouped within the partition. Exploding them
    and grouping by term and document would shuffle every token in the corpus, at three times the cost.
    """
    tokens = spread(documents.select(doc_id, text_col)).select(
        doc_id, tokenize(text_col).alias("terms")
    )
    id_type = documents.schema[doc_id].dataType.simpleString()
    return tokens.mapInArrow(
        _invert, f"term string, {doc_id} {id_type}, tf long, positions array<int>"
    )


def scan_hits(
    documents: DataFrame, doc_id: str, text_col: str, terms: Collection[str]
) -> DataFrame:
    """Scan for a small set of terms and return each matching document's ordered ``hits`` (``term``, ``position``).

    Each document stays in one row, so no shuffle is needed to group hits. Texts that contain none of the
    terms as a substring are not tokenized.
    """

    def to_hit(term: Column, position: Column) -> Column:
        return when(
            term.isin(list(terms)),
            struct(term.alias("term"), position.alias("position")),
        )

    lowercased = spread(documents.select(doc_id, text_col)).select(
        doc_id, lower(text_col).alias("text")
    )
    has_substring = reduce(
        or_, (col("text").contains(term) for term in terms), lit(False)
    )
    hits = array_compact(transform(when(has_substring, extract_terms("text")), to_hit))
    # The explode blocks predicate pushdown, which would tokenize the text a second time for the filter.
    return lowercased.select(doc_id, explode(array(hits)).alias("hits")).filter(
        size("hits") > 0
    )


def dictionary_of(postings: DataFrame) -> DataFrame:
    """Return the document frequency and total number of occurrences of each term."""
    return postings.groupBy("term").agg(
        count("*").alias("doc_freq"), F.sum("tf").alias("total_freq")
    )


def count_terms(documents: DataFrame, text_col: str) -> DataFrame:
    """Compute the ``dictionary_of`` result directly from documents, shuffling only per-task term counts."""
    terms = spread(documents.select(text_col)).select(tokenize(text_col).alias("all"))
    terms = terms.withColumn("distinct", array_distinct("all"))
    concatenated = terms.select(
        size("distinct").alias("leading"), concat("distinct", "all").alias("listed")
    )
    entries = concatenated.select(
        "leading", posexplode_outer("listed").alias("place", "term")
    )
    in_distinct_prefix = col("place") < col("leading")
    return (
        entries.groupBy("term")
        .agg(
            count_if(in_distinct_prefix).alias("doc_freq"),
            count_if(~in_distinct_prefix).alias("total_freq"),
        )
        .filter(col("term").isNotNull())
    )


def build_forward_index(documents: DataFrame, doc_id: str, text_col: str) -> DataFrame:
    """Return each document's ``term_count`` and its distinct ``terms`` in order of first appearance."""
    tokens = spread(documents.select(doc_id, text_col)).select(
        doc_id, tokenize(text_col).alias("all")
    )
    return tokens.select(
        doc_id,
        coalesce(array_size("all"), lit(0)).cast("long").alias("term_count"),
        coalesce(array_distinct("all"), array()).alias("terms"),
    )


def extract_field_terms(
    records: DataFrame,
    id_cols: Sequence[str],
    whole: Sequence[str],
    texts: Sequence[str] = (),
) -> DataFrame:
    """Return a (``field``, ``term``) row per non-null value in the ``whole`` columns and per token in ``texts``."""

    def make_entry(field: str, term: Column) -> Column:
        return struct(lit(field).alias("field"), term.alias("term"))

    def make_token_entries(field: str) -> Column:
        return transform(
            tokenize(coalesce(field, lit(""))), lambda term: make_entry(field, term)
        )

    value_entries = array(
        *(make_entry(field, col(field).cast("string")) for field in whole)
    )
    entries = concat(value_entries, *map(make_token_entries, texts))
    return records.select(inline(entries), *id_cols).filter(col("term").isNotNull())


def build_field_index(
    records: DataFrame, doc_id: str, fields: Sequence[str]
) -> DataFrame:
    """Build postings for untokenized field values, with each value's record count as ``doc_freq``."""
    postings = extract_field_terms(records, [doc_id], fields)
    frequencies = postings.groupBy("field", "term").agg(count("*").alias("doc_freq"))
    return lookup(postings, materialize_stats(frequencies), ["field", "term"], "inner")
