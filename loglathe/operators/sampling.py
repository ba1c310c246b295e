"""Deterministic random sampling that depends only on the rows and the seed, not on partitioning.

``identity`` lists the columns that uniquely identify a row. Each sampled row appears once, with
the number of times it was drawn in ``times``.
"""

import math
import random
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, from_json, lit

from loglathe.functions.numbers import uniform
from loglathe.operators.keys import top_n_rows


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ... until it is indistinguishable from 1 in double precision."""
    counts = range(math.ceil(mean + 9 * math.sqrt(mean) + 9))
    return list(
        accumulate(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
        )
    )


def sample_fraction(
    df: DataFrame,
    identity: Sequence[str],
    fraction: float,
    seed: int,
    with_replacement: bool = False,
) -> DataFrame:
    """Sample each row ``fraction`` times on average, in one pass without a shuffle."""
    if fraction <= 0 or (fraction > 1 and not with_replacement):
        raise ValueError("fraction must be positive, and at most 1 without replacement")
    uniform_hash = uniform(seed, lit(with_replacement), *identity)
    if not with_replacement:
        return df.filter(uniform_hash < fraction).withColumn("times", lit(1))
    cdf = _poisson_cdf(fraction)
    draw_count = F.size(F.filter(lit(cdf), lambda threshold: threshold <= uniform_hash))
    return df.filter(uniform_hash >= cdf[0]).withColumn("times", draw_count)


def sample_size(
    df: DataFrame,
    identity: Sequence[str],
    size: int,
    seed: int,
    with_replacement: bool = False,
) -> DataFrame:
    """Sample exactly ``size`` draws. Without replacement, return all rows if there are fewer than ``size``.

    The rows with the lowest hashes form a random sample. With replacement, ``size`` independent
    draws of a row index first determine how many distinct rows are selected and how often each is drawn.
    """
    row_count = df.count()
    if with_replacement and row_count:
        rng = random.Random(seed)
        draw_counts = list(
            Counter(rng.randrange(row_count) for _ in range(size)).values()
        )
    else:
        draw_counts = [1] * min(size, row_count)

    uniform_hash = uniform(seed, lit(with_replacement), *identity)
    # Prefilter to low hashes so that the final merge does not receive a full top-N list from every
    # task. The probability that this margin leaves too few candidates is below 1e-80.
    candidates_df = df.filter(uniform_hash < (2 * size + 200) / max(row_count, 1))
    draw_counts_by_rank = from_json(lit(str(draw_counts)), "array<int>")
    sample_df = top_n_rows(candidates_df, [uniform_hash, *identity], len(draw_counts))
    return sample_df.withColumn(
        "times", element_at(draw_counts_by_rank, col("place"))
    ).drop("place")
