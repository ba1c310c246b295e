"""Readers for the formats written by ``loglathe.sinks.files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from loglathe.sinks.files import FORMAT_OPTIONS


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, splitting on line feeds and preserving carriage returns."""
    return (
        spark.read.options(**FORMAT_OPTIONS["text"])
        .text(path)
        .select(col("value").alias("line"))
    )


def read_with_file_positions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files, adding ``file_no`` (the part-file number) and the one-based ``row_no`` within the file."""
    file_no = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    df = spark.read.schema(schema).parquet(path)
    return df.select(
        "*", file_no.alias("file_no"), (col("_metadata.row_index") + 1).alias("row_no")
    )


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of SequenceFiles into a string ``key`` column and a binary ``value`` column."""
    return spark.createDataFrame(
        spark.sparkContext.sequenceFile(path), "key string, value binary"
    )


def read_object_files(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Load pickled records and validate them against ``schema``.

    Unpickling can execute arbitrary code, so only read trusted files.
    """
    return spark.createDataFrame(spark.sparkContext.pickleFile(path), schema)
