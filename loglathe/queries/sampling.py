"""Reproducible random samples of the consumer reads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglathe.operators.sampling import sample_fraction, sample_size
from loglathe.schemas import read_table

SEED = 42


def _sample_with_and_without_replacement(
    sample_fn: Callable[[bool], DataFrame],
) -> DataFrame:
    without_replacement_df = sample_fn(False).withColumn("replacement", lit("without"))
    with_replacement_df = sample_fn(True)
    samples_df = without_replacement_df.unionByName(
        with_replacement_df.withColumn("replacement", lit("with"))
    )
    return samples_df.select("replacement", "read_id", "group_name", "times")


def fraction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10% of the reads, once without and once with replacement."""
    reads_df = read_table(spark, data_dir, "consumer_reads")
    return _sample_with_and_without_replacement(
        lambda replace: sample_fraction(reads_df, ["read_id"], 0.1, SEED, replace)
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 500 reads, once without and once with replacement."""
    reads_df = read_table(spark, data_dir, "consumer_reads")
    return _sample_with_and_without_replacement(
        lambda replace: sample_size(reads_df, ["read_id"], 500, SEED, replace)
    )
