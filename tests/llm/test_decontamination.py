from itertools import combinations

import pytest

from loglathe.llm import decontamination
from loglathe.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import find_matching_windows
from tests.llm.corpora import (
    create_docs_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = " ".join(f"t{i}" for i in range(13))


def create_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("broadcast_seeds", [0, 100_000])
def test_overlaps_match_brute_force(spark, no_broadcast, monkeypatch, broadcast_seeds):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_seeds)
    substitution_sets = [
        substituted
        for count in range(4)
        for substituted in combinations(range(13), count)
    ]
    variants = [
        " ".join("zz" if pos in substituted else f"t{pos}" for pos in range(13))
        for substituted in substitution_sets
    ]
    texts = edge_case_texts() | dict(enumerate(variants, start=2000))
    items = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (2, generate_text(1, 40)),
        (3, "la " * 14),
        (4, None),
        (5, "short"),
        (None, generate_text(2, 15)),
    ]
    expected = [
        (doc_id, item_id, *window)
        for doc_id, text in texts.items()
        for item_id, item in set(items)
        for window in find_matching_windows(text, item, 13, 2)
    ]
    assert_rows_equal(
        find_overlaps(
            create_docs_df(spark, texts.items()), create_items_df(spark, items)
        ).drop("text_hash"),
        expected,
    )


def test_flags_rows_by_text_despite_null_or_duplicate_ids(spark):
    reformatted_text = "Quiz: " + BENCHMARK_TEXT.upper().replace(" ", ",\n")
    contaminated_rows = [
        (None, BENCHMARK_TEXT),
        (1, reformatted_text),
        (2, BENCHMARK_TEXT),
        (2, BENCHMARK_TEXT),
    ]
    clean_rows = [(None, "fine"), (1, BENCHMARK_TEXT[3:]), (3, None)]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, contaminated_rows + clean_rows)
    )
    items_df = create_items_df(spark, [(1, BENCHMARK_TEXT)])
    expected = [(*row, True, 1, 1) for row in contaminated_rows] + [
        (*row, False, 0, 0) for row in clean_rows
    ]
    flagged_df = flag_contaminated(docs_df, items_df)
    assert_rows_equal(
        flagged_df.select("doc_id", "text", "contaminated", "n_items", "n_windows"),
        expected,
    )
    assert_rows_equal(
        drop_contaminated(docs_df, items_df).select("doc_id", "text", "seed"),
        [(*row, "mine") for row in clean_rows],
    )


def test_items_shorter_than_window_are_matched_in_full(spark):
    items = {size: [f"s{size}w{pos}" for pos in range(size)] for size in range(7, 13)}
    texts, expected = [], []
    for size, item in items.items():
        for substituted in (
            substituted
            for count in range(3)
            for substituted in combinations(range(size), count)
        ):
            variant = [
                "zz" if pos in substituted else token for pos, token in enumerate(item)
            ]
            for left_pad, right_pad in ((0, 0), (9, 0), (2, 9)):
                if size >= 8 and len(substituted) <= max(size - 11, 0):
                    expected.append((len(texts), size, left_pad, 0, len(substituted)))
                texts.append(["pad"] * left_pad + variant + ["pad"] * right_pad)
        texts += [["pad"] * 9 + item[:-1], item[1:] + ["pad"] * 9]
    docs_df = create_docs_df(spark, list(enumerate(map(" ".join, texts))))
    items_df = create_items_df(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    assert_rows_equal(find_overlaps(docs_df, items_df).drop("text_hash"), expected)


@pytest.mark.parametrize("settings", [{"masks": ("111111",)}, {"min_item_tokens": 6}])
def test_rejects_config_that_could_miss_overlaps(settings):
    with pytest.raises(ValueError, match="would miss"):
        MatchConfig(**settings)
