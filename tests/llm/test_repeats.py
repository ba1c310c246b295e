import random
from hashlib import md5

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglathe.llm.repeats import find_maximal_repeats, remove_repeated_bytes
from loglathe.llm.suffix_array import LEFT_DIVERSE, maximal_lcp_intervals
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import maximal_strings, find_repeated_positions, spans_of
from tests.llm.corpora import (
    create_docs_df,
    edge_case_texts,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


@given(
    st.lists(st.text("ab\x00", max_size=14).map(str.encode), max_size=4),
    st.integers(1, 4),
)
def test_maximal_lcp_intervals_match_brute_force(texts, min_length):
    positions = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
    ]
    suffixes = [
        (
            texts[doc_id][start:],
            texts[doc_id][start - 1] if start else LEFT_DIVERSE,
            index,
        )
        for index, (doc_id, start) in enumerate(positions)
    ]
    actual = [
        (members[0][0][:length], sorted(positions[index] for _, _, index in members))
        for length, members in maximal_lcp_intervals(suffixes, min_length)
    ]
    assert sorted(actual) == sorted(
        maximal_strings(dict(enumerate(texts)), min_length).items()
    )


@pytest.mark.parametrize("min_length, max_bucket", [(100, 4096), (100, 3), (9, 20)])
def test_removed_bytes_match_brute_force(spark, no_broadcast, min_length, max_bucket):
    rng = random.Random(0)
    texts = edge_case_texts() | {
        2000 + i: "".join(rng.choices("ab", k=60)) for i in range(9)
    }
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            bytes(
                byte for pos, byte in enumerate(encoded[doc_id]) if pos not in removed
            ),
            len(removed),
            spans_of(removed),
        )
        for doc_id, removed in find_repeated_positions(encoded, min_length).items()
    ]
    result_df = remove_repeated_bytes(
        create_docs_df(spark, texts.items()), min_length, max_bucket
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept", "n_removed", "removed"), expected
    )


def test_repeats_are_maximal_and_list_all_occurrences(spark):
    base_text = generate_text(1, 40)
    texts = dict(
        enumerate(
            [
                base_text,
                base_text,
                apply_random_edits(base_text, 1, 1),
                apply_random_edits(base_text, 2, 3),
                "ab" * 30,
                f"<{base_text[50:99]}>",
                "",
            ]
        )
    )
    expected = [
        (
            md5(substring).digest(),
            len(substring),
            *occurrence,
            occurrence == occurrences[0],
            True,
        )
        for substring, occurrences in maximal_strings(
            {doc_id: text.encode() for doc_id, text in texts.items()}, 20
        ).items()
        for occurrence in occurrences
    ]
    assert_rows_equal(
        find_maximal_repeats(
            create_docs_df(spark, [*texts.items(), (2, texts[2])]), min_length=20
        ),
        expected,
    )


def test_repeats_in_oversized_buckets_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    base_text = generate_text(1, 12)
    texts = (
        [base_text] * 4
        + [f"<{base_text[:end]}" for end in range(6, 40)]
        + ["ab" * 25, "\0" * 40, "é" * 12, ""]
    )
    texts += ["".join(rng.choices("ab", k=60)) for _ in range(12)]
    expected = [
        (
            md5(substring).digest(),
            len(substring),
            *occurrence,
            occurrence == occurrences[0],
            True,
        )
        for substring, occurrences in maximal_strings(
            dict(enumerate(map(str.encode, texts))), 7
        ).items()
        for occurrence in occurrences
    ]
    assert_rows_equal(
        find_maximal_repeats(
            create_docs_df(spark, list(enumerate(texts))), min_length=7, max_bucket=3
        ),
        expected,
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
        (3, f"<{text}>"),
        (3, f"<{text}>"),
    ]
    result_df = remove_repeated_bytes(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    expected = [
        (doc_id, retained_text.encode(), "mine") for doc_id, retained_text in rows[:5]
    ] + [(3, b"<>", "mine")] * 2
    assert_rows_equal(result_df.select("doc_id", "kept", "bucket"), expected)
