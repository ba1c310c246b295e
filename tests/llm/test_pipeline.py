from collections import Counter

import corpus_pipeline
from loglathe.llm.steps import stored
from loglathe.operators.local import create_local_df
from loglathe.schemas import SCHEMAS, read_table
from tests.comparing import rows_of
from tests.llm.brute_force import (
    jaccard_links,
    load_public_tokenizer,
    find_repeated_positions,
    roots_of,
    shingle_set,
    words_of,
)
from tests.llm.corpora import load_sample_texts, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs_df, stage_outputs = read_table(spark, sample_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, with_conflicting_columns(docs_df), sample_dir))
        assert docs_df.dtypes == read_table(spark, sample_dir, "documents").dtypes
        assert all(
            len(text) == n_chars
            for text, n_chars in rows_of(docs_df.select("text", "n_chars"))
        )
        stage_outputs.append(dict(rows_of(docs_df.select("doc_id", "text"))))
    filtered, deduped, trimmed, decontaminated = stage_outputs

    assert filtered.items() < load_sample_texts(sample_dir).items() and len(
        filtered
    ) > 0.8 * len(load_sample_texts(sample_dir))
    edges = jaccard_links(
        {doc_id: shingle_set(text, 5) for doc_id, text in filtered.items()}, 0.8
    )
    assert deduped == {
        root: filtered[root] for root in roots_of(list(filtered), edges).values()
    }
    words = {doc_id: words_of(text) for doc_id, text in deduped.items()}
    remaining_word_counts = {
        doc_id: len(words[doc_id]) - len(removed)
        for doc_id, removed in find_repeated_positions(words, 20).items()
    }
    assert {
        doc_id: len(words_of(text)) for doc_id, text in trimmed.items()
    } == +Counter(remaining_word_counts)
    items = load_sample_texts(sample_dir, "benchmark").values()
    assert decontaminated.items() < trimmed.items() and not any(
        item in text for text in decontaminated.values() for item in items
    )

    tokenizer = load_public_tokenizer()
    packed_df = corpus_pipeline.run(spark, sample_dir)
    token_counts = dict(rows_of(packed_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in decontaminated.items()
    }


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir):
    rows = [
        (None,) * 5,
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        *[(-3, "two words", "en", "a", 9)] * 2,
    ]
    edge_case_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["documents"])
    )
    for _, stage in corpus_pipeline.STAGES:
        assert len(rows_of(stage(spark, edge_case_df, sample_dir))) == len(rows)
        assert rows_of(stage(spark, edge_case_df.limit(0), sample_dir)) == []
