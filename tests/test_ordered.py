"""Tests that compare order-dependent operators with pure Python references on heavily skewed keys."""

import random
from collections import Counter
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit

from loglathe.operators.local import create_local_df
from loglathe.operators.ordered import (
    RangePartitioner,
    cogroup,
    asof_join,
    collect_ordered,
    with_window_measures,
    previous_value,
    row_number,
    running_max,
    running_sum,
    total,
)
from tests.comparing import assert_rows_equal, rows_of

SCHEMA = "key string, turn long, value long"


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 6 + [None] * 2 + ["a", "b"]
    values = [None, -5, 0, 1, 2, 900]
    sequence_numbers = rng.sample(range(count), count)
    return [
        (rng.choice(keys + [f"cold-{seq}"]), seq, rng.choice(values))
        for seq in sequence_numbers
    ]


def build_window_measures() -> dict:
    return {
        "place": row_number(),
        "so_far": running_sum("value"),
        "overall": total("value"),
        "peak": running_max("value"),
        "before": previous_value("value"),
    }


def compute_expected_measures(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: row[1])
    values = [row[2] for row in rows]
    sums = list(accumulate(value or 0 for value in values))
    maxima = accumulate(
        values,
        lambda *pair: max((value for value in pair if value is not None), default=None),
    )
    columns = zip(rows, sums, maxima, [None, *values])
    return [
        (*row, row_num, cumsum, sums[-1], *rest)
        for row_num, (row, cumsum, *rest) in enumerate(columns, start=1)
    ]


def compute_expected_measures_per_key(rows: list[tuple]) -> list[tuple]:
    keys = {row[0] for row in rows}
    return [
        result
        for key in keys
        for result in compute_expected_measures([row for row in rows if row[0] == key])
    ]


def test_window_measures_per_key_match_sequential_reference(spark):
    rows = generate_skewed_rows(2000)
    assert_rows_equal(
        with_window_measures(
            create_local_df(spark, rows, SCHEMA),
            ["key"],
            ["turn"],
            **build_window_measures(),
        ),
        compute_expected_measures_per_key(rows),
    )


def test_window_measures_without_keys_span_the_whole_table(spark):
    rows = generate_skewed_rows(1000)
    assert_rows_equal(
        with_window_measures(
            create_local_df(spark, rows, SCHEMA),
            [],
            ["turn"],
            **build_window_measures(),
        ),
        compute_expected_measures(rows),
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "a", "zz", None]), st.integers(-50, 350), st.none()
        ),
        max_size=80,
    )
)
def test_window_measures_are_independent_of_range_boundaries(spark, sample_rows):
    rows = generate_skewed_rows(300)
    sample_df = create_local_df(spark, sample_rows, SCHEMA)
    result = with_window_measures(
        create_local_df(spark, rows, SCHEMA),
        ["key"],
        ["turn"],
        sample_of=sample_df,
        **build_window_measures(),
    )
    assert_rows_equal(result, compute_expected_measures_per_key(rows))


def test_hot_key_is_split_into_small_ranges_despite_many_duplicates(spark):
    df = (
        spark.range(60_000)
        .select(col("id") % 3 == 0, greatest("id", lit(20_000)))
        .toDF("key", "turn")
    )
    sizes = Counter(
        rows_of(
            RangePartitioner(df, ["key", "turn"]).assign(df.distinct()).select("_range")
        )
    )
    assert max(sizes.values()) < 0.1 * sizes.total()


def test_asof_join_finds_preceding_segment_for_each_offset(spark):
    segments = create_local_df(
        spark,
        [(0, "first"), (170_410, "second"), (239_430, "third")],
        "base long, name string",
    )
    offsets = create_local_df(
        spark,
        zip([0, 170_410, 170_411, 170_418, 170_418, 239_431, None]),
        "offset long",
    )
    interior_rows = [
        (170_411, 170_410, "second"),
        *[(170_418, 170_410, "second")] * 2,
        (239_431, 239_430, "third"),
    ]
    null_row = (None, None, None)
    exclusive_df = asof_join(offsets, segments, [], "offset", "base")
    assert_rows_equal(
        exclusive_df, [*interior_rows, null_row, (0, None, None), (170_410, 0, "first")]
    )
    inclusive_df = asof_join(offsets, segments, [], "offset", "base", inclusive=True)
    assert_rows_equal(
        inclusive_df,
        [*interior_rows, null_row, (0, 0, "first"), (170_410, 170_410, "second")],
    )


def test_collect_ordered_preserves_order_nulls_and_duplicates(spark):
    rows = generate_skewed_rows(1500)
    sorted_rows = sorted(rows, key=lambda row: row[1])
    expected = [
        (key, [row[2] for row in sorted_rows if row[0] == key])
        for key in {row[0] for row in rows}
    ]
    assert_rows_equal(
        collect_ordered(
            create_local_df(spark, rows, SCHEMA), ["key"], ["turn"], "value"
        ),
        expected,
    )


def test_cogroup_matches_null_keys_and_keeps_unmatched_keys(spark):
    left = create_local_df(
        spark,
        [(1, "b"), (1, "a"), (1, None), (None, "n"), (2, "only")],
        "key long, text string",
    )
    right = create_local_df(
        spark, [(1, 5), (1, 5), (None, 6), (3, 7)], "key long, number long"
    )
    assert_rows_equal(
        cogroup(left, right, ["key"]).select("key", "left.text", "right.number"),
        [
            (1, [None, "a", "b"], [5, 5]),
            (None, ["n"], [6]),
            (2, ["only"], []),
            (3, [], [7]),
        ],
    )
