import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, lit, repeat, sort_array
from pyspark.sql.types import LongType

from loglathe.jobs import indexing
from loglathe.operators.local import create_local_df
from loglathe.plans.inspection import physical_plan
from loglathe.queries import search
from loglathe.schemas import table_path
from loglathe.search.index import DocumentIndex, IncrementalIndex
from loglathe.search.matching import Searcher
from loglathe.search.postings import (
    TERMS_PER_BATCH,
    _invert,
    build_postings,
    build_field_index,
)
from loglathe.tables.batches import BatchTable
from tests.building import at
from tests.comparing import assert_matches_sql_result, assert_rows_equal, rows_of
from tests.odd_tables import APP_EVENTS

DOCUMENTS = [
    (1, "To be, or not\nto BE"),
    (2, "be be be"),
    (3, "or to"),
    (4, ""),
    (5, None),
]


@pytest.fixture(scope="module")
def documents(spark):
    return create_local_df(spark, DOCUMENTS, "doc_id long, text string")


@pytest.fixture(scope="module")
def index(spark, documents, tmp_path_factory) -> DocumentIndex:
    index = DocumentIndex(spark, str(tmp_path_factory.mktemp("index")))
    index.build(documents)
    return index


@pytest.fixture(params=["stored index", "scan"])
def searcher(request, index, documents) -> Searcher:
    return (
        index.searcher()
        if request.param == "stored index"
        else Searcher.scanning(documents, "doc_id", "text")
    )


def test_each_field_is_indexed_separately(spark):
    people = [
        (1, "Kate", 24, "Female"),
        (2, "John", 24, "Male"),
        (3, "Bill", 29, "Male"),
    ]
    postings = build_field_index(
        create_local_df(spark, people, "id long, name string, age int, sex string"),
        "id",
        ["age", "sex"],
    )
    posting_lists = postings.groupBy("field", "term", "doc_freq").agg(
        sort_array(collect_list("id"))
    )
    age_rows = [("age", "24", 2, [1, 2]), ("age", "29", 1, [3])]
    assert_rows_equal(
        posting_lists,
        [*age_rows, ("sex", "Female", 1, [1]), ("sex", "Male", 2, [2, 3])],
    )


def test_invert_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(count: int) -> int:
        batch = pa.record_batch(
            {
                "doc_id": range(count),
                "terms": [[f"t{n % 400}" for n in range(1000)]] * count,
            }
        )
        tracemalloc.start()
        try:
            assert sum(map(len, _invert([batch]))) == 400 * count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_peak = measure_peak_bytes(200)
    large_peak = measure_peak_bytes(2000)
    assert large_peak < 1.5 * small_peak


def test_document_exceeding_batch_term_limit_keeps_all_positions():
    terms = [
        None,
        ["a", "b"] * TERMS_PER_BATCH,
        [],
        ["b"],
        ["c"] * TERMS_PER_BATCH,
        None,
        ["a", "c", "a"],
    ]
    batch = pa.record_batch({"doc_id": range(len(terms)), "terms": terms})
    postings = (
        pa.Table.from_batches(_invert([batch.slice(0, 0), batch]))
        .sort_by("term")
        .sort_by("doc_id")
    )
    assert [tuple(posting.values()) for posting in postings.to_pylist()] == [
        ("a", 1, TERMS_PER_BATCH, list(range(0, 2 * TERMS_PER_BATCH, 2))),
        ("b", 1, TERMS_PER_BATCH, list(range(1, 2 * TERMS_PER_BATCH, 2))),
        ("b", 3, 1, [0]),
        ("c", 4, TERMS_PER_BATCH, list(range(TERMS_PER_BATCH))),
        ("a", 6, 2, [0, 2]),
        ("c", 6, 1, [1]),
    ]


@pytest.mark.parametrize("kind", ["stored", "live"])
def test_long_documents_are_sent_to_python_in_small_arrow_batches(
    spark, output, monkeypatch, kind
):
    def invert_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 6 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from _invert([batch])

    monkeypatch.setattr("loglathe.search.postings._invert", invert_with_size_limit)
    monkeypatch.setattr("loglathe.search.postings.spread", lambda df: df.repartition(1))
    term = "x" * 999
    docs_df = spark.range(12).select(
        col("id").alias("doc_id"), repeat(lit(f"{term} "), 1000).alias("text")
    )
    if kind == "stored":
        index = DocumentIndex(spark, output)
        index.build(docs_df)
    else:
        index = IncrementalIndex(spark, output, LongType())
        index.apply(
            docs_df.selectExpr("string(doc_id) AS doc_key", "1L AS version", "text"),
            "first",
        )
    assert_rows_equal(index.postings().select("term", "tf"), [(term, 1000)] * 12)


def test_term_dictionary_counts_documents_and_occurrences(index):
    assert_rows_equal(
        index.dictionary(), [("to", 2, 3), ("be", 2, 5), ("or", 2, 2), ("not", 1, 1)]
    )


def test_term_lookup_prunes_shards_and_pushes_down_filter(index):
    postings = index.postings(["be"])
    assert_rows_equal(postings, [("be", 1, 2, [1, 5]), ("be", 2, 3, [0, 1, 2])])
    assert "PartitionFilters: [isnotnull(shard" in physical_plan(postings)
    assert "EqualTo(term,be)" in physical_plan(postings)


def test_keyword_search_matches_any_or_all_terms(searcher):
    assert_rows_equal(
        searcher.keywords("BE, or be"), [(1, 3, 2, 1), (2, 3, 1, 0), (3, 1, 1, 0)]
    )
    assert_rows_equal(searcher.keywords("BE, or be", require_all=True), [(1, 3, 2, 1)])
    assert_rows_equal(searcher.keywords("?!"), [])


def test_phrase_search_requires_term_order_and_allows_overlaps(searcher):
    matches = searcher.phrases(
        ["to be", "Be be", "not to", "to or", "absent word", "..."]
    )
    assert_rows_equal(
        matches, [("to be", 1, 2, 0), ("Be be", 2, 2, 0), ("not to", 1, 1, 3)]
    )


def test_saved_searches_match_sql_without_broadcast(spark, odd_dir, no_broadcast):
    assert_matches_sql_result(
        search.saved_search_matches(spark, odd_dir),
        search.SAVED_SEARCH_MATCHES_SQL,
        odd_dir,
    )


def test_incremental_index_matches_full_rebuild(spark, output):
    index = IncrementalIndex(spark, output, LongType())
    batches = [
        [
            ("kept", 1, "first text"),
            ("changed", 1, "old words"),
            ("deleted", 1, "doomed text"),
        ],
        [
            ("changed", 3, "new text text"),
            ("changed", 2, "passing"),
            ("deleted", 5, None),
            ("unborn", 5, None),
        ],
        [
            ("deleted", 4, "late revival"),
            ("unborn", 1, "late birth"),
            ("changed", 2, "passing"),
        ],
    ]
    for batch_id, changes in enumerate(batches):
        index.apply(
            create_local_df(
                spark, changes, "doc_key string, version long, text string"
            ),
            f"batch-{batch_id}",
        )
    current_df = create_local_df(
        spark,
        [("kept", "first text"), ("changed", "new text text")],
        "doc_key string, text string",
    )
    assert_rows_equal(
        index.postings(), rows_of(build_postings(current_df, "doc_key", "text"))
    )
    assert_rows_equal(
        index.searcher().keywords("text"), [("kept", 1, 1, 1), ("changed", 2, 1, 1)]
    )


def test_user_logs_are_indexed_or_quarantined_exactly_once(
    spark, inbox, output, progress
):
    for offset, value in enumerate([b"c - GET /a/A 200 -", b"cut line", None], start=1):
        inbox.drop(
            "topic_messages", [(offset, "user_log", 0, offset, at(0, 1), None, value)]
        )
        indexing.index_user_logs(spark, inbox.path, output, progress)
    docs_df = BatchTable(spark, f"{output}/documents", file_format="json").read()
    assert_rows_equal(
        docs_df, [(0, 1, at(0, 1), "c", None, "GET", "/a/A", "200", None)]
    )
    assert_rows_equal(
        BatchTable(spark, f"{output}/quarantine").read().select("msg_value"),
        [(b"cut line",), (None,)],
    )
    postings = BatchTable(spark, f"{output}/index").read().select("field", "term", "tf")
    assert_rows_equal(
        postings,
        [
            ("client", "c", 1),
            ("method", "GET", 1),
            ("status", "200", 1),
            ("path", "a", 2),
        ],
    )


def test_values_that_are_not_json_objects_are_quarantined(spark, odd_dir, output):
    indexing.flatten_json_messages(spark, table_path(odd_dir, "topic_messages"), output)
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("msg_value"),
        list(zip(APP_EVENTS[3:] * 2)),
    )


def test_each_user_log_batch_is_immediately_searchable(spark, inbox, output, progress):
    searches = json.dumps(
        {
            "finds": {
                "phrase": "Find q",
                "excluded": {"user": ["bot"]},
                "wanted": {"method": ["GET"]},
            }
        }
    )
    batches = [
        [
            b"a - GET /find?q=1 200 5",
            b"a bot GET /find?q=1 200 5",
            b"a - GET /q/find 200 5",
            b"a - PUT /find/q 200 5",
        ],
        [b"- kim GET /FIND/q/find/q 200 -"],
    ]
    for batch_no, values in enumerate(batches, start=1):
        inbox.drop(
            "topic_messages",
            [
                (0, "user_log", batch_no, n, at(n), None, value)
                for n, value in enumerate(values)
            ],
        )
        indexing.index_user_logs(spark, inbox.path, output, progress)
        assert_rows_equal(
            indexing.search_user_logs(spark, output, searches),
            [("finds", at(0), batch_no, 1, 5)],
        )
