import pytest

from loglathe.llm import marks
from loglathe.llm.passages import (
    DIFFERENCE_COVERS,
    choose_cover_period,
    remove_repeated_passages,
)
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.brute_force import find_repeated_positions, spans_of, words_of
from tests.llm.corpora import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def test_difference_covers_include_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert [choose_cover_period(window) for window in (1, 8, 20, 50)] == [1, 1, 13, 31]


@pytest.mark.parametrize("window", [3, 20, 50])
def test_removed_passages_match_brute_force(spark, no_broadcast, window):
    texts = edge_case_texts()
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}
    removed_by_doc = find_repeated_positions(words, window)
    actual = rows_of(
        remove_repeated_passages(create_docs_df(spark, texts.items()), window)
    )
    assert sorted(row[0] for row in actual) == sorted(texts)
    for doc_id, text, n_words, n_removed, spans in actual:
        removed = removed_by_doc[doc_id]
        assert (n_words, n_removed, list(spans)) == (
            len(words[doc_id]),
            len(removed),
            spans_of(removed),
        )
        assert list(words_of(text)) == [
            word for pos, word in enumerate(words[doc_id]) if pos not in removed
        ]
        assert removed or text == texts[doc_id]


def test_deduplicates_hot_passage_shared_by_all_documents(spark, monkeypatch):
    monkeypatch.setattr(marks, "MARKS_PER_BUCKET", 50)
    passage = generate_text(0, 20)
    docs_df = create_docs_df(
        spark,
        [
            (doc_id, f"{'pad ' * (doc_id % 13)}a{doc_id} {passage}")
            for doc_id in range(600)
        ],
    )
    result_df = remove_repeated_passages(docs_df.repartition(20)).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(
        result_df, [(doc_id, 20 if doc_id else 0) for doc_id in range(600)]
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    text = generate_text(1, 25)
    other_text = generate_text(2, 25)
    rows = [
        (None, text),
        (1, text),
        (1, other_text),
        (2, text),
        (2, text),
        *[(3, f"new\n{text}\tend")] * 2,
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    expected = [(*row, 25, "mine") for row in rows[:5]] + [
        (3, "new\nend", 27, "mine")
    ] * 2
    assert_rows_equal(result_df.select("doc_id", "text", "n_words", "marks"), expected)
