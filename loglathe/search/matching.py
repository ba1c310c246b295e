"""Keyword, phrase and field search over a stored inverted index or a direct scan of the documents."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
)

from loglathe.functions.text import tokenize
from loglathe.operators.joins import lookup
from loglathe.operators.local import create_local_df
from loglathe.plans.layout import spread
from loglathe.plans.reuse import materialized, materialize_stats
from loglathe.search.postings import scan_hits


def contains_term(text_col: str, term: str) -> Column:
    """Check whether the text contains a lowercase ``term``. A substring check skips tokenization for most rows."""
    return lower(text_col).contains(term) & array_contains(tokenize(text_col), term)


def tokenize_queries(
    spark: SparkSession, queries: Sequence[str]
) -> dict[str, list[str]]:
    """Tokenize queries with the same tokenizer used for the documents."""
    return dict(
        create_local_df(spark, zip(queries), "query string")
        .select("query", tokenize("query"))
        .collect()
    )


class Searcher:
    """Keyword and phrase search, backed by a function that returns the postings for a set of terms."""

    def __init__(
        self,
        spark: SparkSession,
        get_postings: Callable[[Collection[str]], DataFrame],
        doc_id: str,
    ):
        self._spark = spark
        self._look_up = get_postings
        self._doc_id = doc_id

    @staticmethod
    def scanning(documents: DataFrame, doc_id: str, text_col: str) -> "Searcher":
        """Create a searcher for unindexed documents that runs one full scan per search."""
        return _DocumentScanner(
            documents.sparkSession,
            lambda terms: scan_hits(documents, doc_id, text_col, terms),
            doc_id,
        )

    def keywords(self, query: str, require_all: bool = False) -> DataFrame:
        """Return documents matching any (or all) query terms, with ``hits``, ``keywords_found`` and ``first_pos``."""
        terms = set(tokenize_queries(self._spark, [query])[query])
        matches = self._counts(terms)
        return (
            matches.filter(col("keywords_found") == len(terms))
            if require_all
            else matches
        )

    def phrases(self, phrases: Sequence[str]) -> DataFrame:
        """Return ``occurrences`` (including overlapping ones) and ``first_pos`` per ``phrase`` and document."""
        terms_by_phrase = tokenize_queries(self._spark, phrases)

        def get_candidate_starts(offset: int, term: str) -> Column:
            return transform(self._positions(term), lambda position: position - offset)

        def find_starts(terms: list[str]) -> Column:
            common_starts = get_candidate_starts(0, terms[0] if terms else "")
            for offset, term in enumerate(terms[1:], start=1):
                common_starts = array_intersect(
                    common_starts, get_candidate_starts(offset, term)
                )
            return common_starts

        matches = [
            struct(lit(p).alias("phrase"), find_starts(terms).alias("starts"))
            for p, terms in terms_by_phrase.items()
        ]
        return (
            self._documents(
                {term for terms in terms_by_phrase.values() for term in terms}
            )
            .select(self._doc_id, inline(array(*matches)))
            .filter(size("starts") > 0)
            .select(
                "phrase",
                self._doc_id,
                size("starts").cast("long").alias("occurrences"),
                array_min("starts").cast("long").alias("first_pos"),
            )
        )

    def _counts(self, terms: Collection[str]) -> DataFrame:
        return (
            self._look_up(terms)
            .groupBy(self._doc_id)
            .agg(
                F.sum("tf").alias("hits"),
                count("*").cast("int").alias("keywords_found"),
                F.min(get("positions", 0)).cast("long").alias("first_pos"),
            )
        )

    def _documents(self, terms: Collection[str]) -> DataFrame:
        """Return one row per document containing any of the terms, in the schema ``_positions`` expects."""
        positions = map_from_entries(collect_list(struct("term", "positions")))
        return (
            self._look_up(terms).groupBy(self._doc_id).agg(positions.alias("positions"))
        )

    def _positions(self, term: str) -> Column:
        return try_element_at("positions", lit(term))


class _DocumentScanner(Searcher):
    """Searcher backed by ``scan_hits``, which already returns one row per document."""

    def _counts(self, terms: Collection[str]) -> DataFrame:
        return self._look_up(terms).select(
            self._doc_id,
            size("hits").cast("long").alias("hits"),
            size(array_distinct("hits.term")).alias("keywords_found"),
            get("hits.position", 0).cast("long").alias("first_pos"),
        )

    def _documents(self, terms: Collection[str]) -> DataFrame:
        return self._look_up(terms)

    def _positions(self, term: str) -> Column:
        return F.filter("hits", lambda hit: hit["term"] == term)["position"]


def match_fields(
    postings: DataFrame, doc_id: str, terms_by_field: Mapping[str, Collection[str]]
) -> DataFrame:
    """Intersect posting lists to find the records that match at least one term in every given field."""
    predicates = (
        ((col("field") == field) & col("term").isin(list(terms)))
        for field, terms in terms_by_field.items()
    )
    field_counts = (
        postings.filter(reduce(or_, predicates))
        .groupBy(doc_id)
        .agg(count_distinct("field").alias("fields"))
    )
    return field_counts.filter(col("fields") == len(terms_by_field)).select(doc_id)


def match_saved_searches(
    searches: DataFrame, search_id: str, documents: DataFrame, doc_id: str
) -> DataFrame:
    """Match each search to the documents that contain all its terms. Both inputs need a ``text`` column.

    Returns the search's number of ``keywords`` and their total ``hits`` in the document. Joining on
    every keyword would approach a cross join because of common words like "the". Instead, candidates
    are limited to documents containing the search's rarest keyword, which drops no matches. Searches
    with the same keywords are deduplicated and evaluated once.
    """
    search_terms = searches.select(
        search_id, sort_array(array_distinct(tokenize("text"))).alias("terms")
    )
    search_terms = search_terms.withColumn(
        "query", unhex(sha2(array_join("terms", " "), 256))
    )
    queries = search_terms.select("query", "terms").distinct()
    keywords = materialize_stats(
        queries.select(
            "query", size("terms").alias("keywords"), explode("terms").alias("term")
        )
    )

    tokens = spread(documents.select(doc_id, "text")).select(
        doc_id, explode(tokenize("text")).alias("term")
    )
    keyword_tokens = lookup(
        tokens, keywords.select("term").distinct(), ["term"], "left_semi"
    )
    postings = materialized(
        keyword_tokens.groupBy("term", doc_id).agg(count("*").alias("tf"))
    )

    doc_freqs = lookup(
        keywords, materialize_stats(postings.groupBy("term").count()), ["term"]
    )
    rarest_terms = materialize_stats(
        doc_freqs.groupBy("query").agg(
            F.min(struct("count", "term"))["term"].alias("term")
        )
    )
    # A lookup that cannot broadcast samples its input first, so materialize it to avoid computing it twice.
    candidates = materialized(
        lookup(postings, rarest_terms, ["term"], "inner").select("query", doc_id)
    )

    candidate_terms = lookup(candidates, keywords, ["query"], "inner")
    matches = (
        candidate_terms.join(postings, ["term", doc_id])
        .groupBy("query", doc_id, "keywords")
        .agg(count("*").alias("found"), F.sum("tf").alias("hits"))
        .filter(col("found") == col("keywords"))
    )
    search_matches = lookup(
        materialized(matches),
        search_terms.select("query", search_id),
        ["query"],
        "inner",
    )
    return search_matches.select(
        search_id, doc_id, col("found").alias("keywords"), "hits"
    )
