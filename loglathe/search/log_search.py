"""Field and phrase searches over the stored index of request logs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, concat_ws, lit, size

from loglathe.functions.text import tokenize
from loglathe.operators.local import create_local_df
from loglathe.search.matching import tokenize_queries


@dataclass(frozen=True)
class LogSearch:
    """A query that requires one of the ``wanted`` terms in each listed field, and ``phrase`` in sequence in the path.

    Documents with a field exactly equal to an ``excluded`` value are filtered out; a null field is never excluded.
    """

    wanted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    phrase: str = ""
    excluded: Mapping[str, Sequence[str]] = field(default_factory=dict)


def find_hits(
    index: DataFrame,
    documents: DataFrame,
    id_cols: Sequence[str],
    searches: Mapping[str, LogSearch],
) -> DataFrame:
    """Return the documents that match each search, labelled by ``search_name``.

    All searches share one scan of the index, filtered to their terms. The index stores no positions, so
    phrase order is verified on the candidate documents that contain all of the phrase's terms.
    """
    if not searches:
        raise ValueError("there is no search to answer")
    phrase_tokens = tokenize_queries(
        index.sparkSession, [search.phrase for search in searches.values()]
    )
    query_rows, match_condition = [], lit(False)
    for name, search in searches.items():
        clauses = [
            *search.wanted.items(),
            *(("path", [term]) for term in phrase_tokens[search.phrase]),
        ]
        if not clauses:
            raise ValueError(f"the search {name!r} asks for no term")
        for clause_id, (field_name, terms) in enumerate(clauses):
            query_rows += [
                (name, len(clauses), clause_id, field_name, term) for term in terms
            ]
        match_condition |= (col("search_name") == name) & _build_match_condition(
            search, phrase_tokens[search.phrase]
        )

    schema = "search_name string, clauses int, clause int, field string, term string"
    postings = index.filter(col("term").isin(sorted({row[-1] for row in query_rows})))
    term_matches = postings.join(
        broadcast(create_local_df(index.sparkSession, query_rows, schema)),
        ["field", "term"],
    )
    clause_counts = term_matches.groupBy("search_name", "clauses", *id_cols).agg(
        size(collect_set("clause")).alias("met")
    )
    candidates = clause_counts.filter(col("met") == col("clauses")).select(
        "search_name", *id_cols
    )
    return candidates.join(documents, list(id_cols)).filter(match_condition)


def _build_match_condition(search: LogSearch, phrase_terms: Sequence[str]) -> Column:
    normalized_path = concat_ws(" ", lit(""), tokenize("path"), lit(""))
    condition = (
        normalized_path.contains(f" {' '.join(phrase_terms)} ")
        if phrase_terms
        else lit(True)
    )
    for field_name, values in search.excluded.items():
        condition &= ~col(field_name).isin(list(values)).eqNullSafe(True)
    return condition
