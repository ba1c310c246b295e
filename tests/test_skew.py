"""Check that skew-aware joins and aggregations match the standard results and balance work across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from loglathe.operators import aggregates
from loglathe.operators.expansion import repeat_rows
from loglathe.operators.joins import (
    SUPPORTED_JOIN_TYPES,
    JOIN_STRATEGIES,
    isolated_join,
    lookup,
    salted_join,
)
from loglathe.operators.local import collect_bounded, create_local_df
from loglathe.operators.skew import find_skewed_keys, skew_report
from loglathe.plans.inspection import physical_plan
from loglathe.plans.settings import session_settings
from tests.comparing import assert_rows_equal, rows_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 50% of rows have key 0, 20% have a null key, and the rest span many keys."""
    bucket = col("id") % 10
    return spark.range(6000, numPartitions=4).select(
        when(bucket < 5, 0).when(bucket > 6, col("id") % 997).alias("key"),
        (col("id") % 600).alias("value"),
    )


@pytest.fixture
def names(spark):
    rows = [
        (0, "zero"),
        (0, "nought"),
        (None, "nothing"),
        *((key, f"key {key}") for key in range(1, 500)),
    ]
    return create_local_df(spark, rows, "key long, name string")


def largest_partition_fraction(df) -> float:
    with session_settings(df.sparkSession, NO_COALESCE_CONF):
        sizes = Counter(rows_of(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def test_salt_count_scales_with_key_frequency(facts):
    salt_counts = dict(rows_of(find_skewed_keys(facts, ["key"])))
    assert set(salt_counts) == {0, None} and salt_counts[0] > salt_counts[None] > 1


@pytest.mark.parametrize("how", SUPPORTED_JOIN_TYPES)
@pytest.mark.parametrize("join", [lookup, salted_join, isolated_join])
def test_skew_joins_match_standard_join(facts, names, join, how):
    expected = facts.join(names, "key", how)
    result = join(facts, names, ["key"], how)
    assert result.columns == expected.columns
    assert_rows_equal(result, rows_of(expected))


@pytest.mark.parametrize("join", [lookup, isolated_join])
def test_join_balances_partitions_without_broadcast(facts, names, join, no_broadcast):
    baseline = facts.join(names, "key", "left")
    result = join(facts, names, ["key"], "left")
    assert_rows_equal(result, rows_of(baseline))
    assert largest_partition_fraction(result) < 0.6 * largest_partition_fraction(
        baseline
    )


def test_salted_join_rejects_join_type_that_duplicates_unmatched_right_rows(
    facts, names
):
    with pytest.raises(ValueError, match="how must be"):
        salted_join(facts, names, ["key"], "full")


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [
        ("lookup", "BroadcastHashJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
        ("sort_merge", "SortMergeJoin"),
    ],
)
def test_join_strategy_uses_expected_physical_operator(
    facts, names, strategy, operator
):
    assert operator in physical_plan(
        JOIN_STRATEGIES[strategy](facts, names, ["key"], "inner")
    )


@pytest.mark.parametrize(
    "aggregate", [aggregates.salted_aggregate, aggregates.isolated_aggregate]
)
def test_two_phase_aggregation_matches_standard_aggregation(facts, aggregate):
    agg_names = ["count", "sum", "min", "max", "mean"]
    result = aggregate(
        facts,
        ["key"],
        **{name: getattr(aggregates, f"{name}_of")("value") for name in agg_names},
    )
    assert_rows_equal(
        result,
        rows_of(
            facts.groupBy("key").agg(*(getattr(F, name)("value") for name in agg_names))
        ),
    )


def test_lower_median_of_a_histogram(spark):
    bins = [
        ("even", 1, 2),
        ("even", 9, 2),
        ("odd", 1, 2),
        ("odd", 9, 3),
        ("odd", None, 50),
        ("none", None, 1),
    ]
    histogram = create_local_df(spark, bins, "key string, value long, weight long")
    medians = histogram.groupBy("key").agg(aggregates.lower_median("value", "weight"))
    assert_rows_equal(medians, [("even", 1), ("odd", 9), ("none", None)])


def test_skew_report_flags_only_the_outliers(facts):
    flagged = (
        skew_report(facts, "key").filter("verdict <> 'normal'").select("key", "verdict")
    )
    assert_rows_equal(flagged, [(0, "skewed"), (None, "null_key")])


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    expanded = repeat_rows(
        create_local_df(
            spark, [(100_001,), (256,), (257,), (0,), (None,)], "count int"
        ),
        "count",
        "unit",
    )
    stats = expanded.groupBy("count").agg(
        F.count("*"), count_distinct("unit"), F.min("unit"), F.max("unit")
    )
    assert_rows_equal(
        stats, [(count, count, count, 1, count) for count in (100_001, 256, 257)]
    )
    assert largest_partition_fraction(expanded) < 0.2


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3)
