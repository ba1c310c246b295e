import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from loglathe.operators.sampling import sample_fraction, sample_size
from tests.comparing import rows_of


@pytest.mark.parametrize("with_replacement", [False, True])
@pytest.mark.parametrize(
    ("draw", "amount"), [(sample_fraction, 0.1), (sample_size, 200)]
)
def test_sample_depends_on_seed_but_not_on_partitioning(
    spark, draw, amount, with_replacement
):
    source = spark.range(2000, numPartitions=2)

    def sample(df, seed: int) -> set[tuple]:
        return set(rows_of(draw(df, ["id"], amount, seed, with_replacement)))

    assert (
        sample(source, 1)
        == sample(source.repartition(5).sortWithinPartitions(desc("id")), 1)
        != sample(source, 2)
    )


def test_sampling_with_replacement_follows_poisson_distribution(spark):
    num_rows, mean = 50_000, 2.5
    histogram = Counter(
        draws
        for _, draws in rows_of(
            sample_fraction(spark.range(num_rows), ["id"], mean, 3, True)
        )
    )
    for k in range(1, 8):
        assert histogram[k] / num_rows == pytest.approx(
            math.exp(-mean) * mean**k / math.factorial(k), abs=0.01
        )


def test_sample_size_larger_than_row_count(spark):
    assert sorted(rows_of(sample_size(spark.range(3), ["id"], 90, 1))) == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    draw_counts = dict(
        rows_of(sample_size(spark.range(3), ["id"], 90, 1, with_replacement=True))
    )
    assert set(draw_counts) == {0, 1, 2} and sum(draw_counts.values()) == 90


def test_sample_fraction_rejects_invalid_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        sample_fraction(spark.range(3), ["id"], 1.5, 1)
