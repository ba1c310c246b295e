"""File sinks. Each writes to a new directory and fails if it already exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, raise_error

from loglathe.functions.text import to_tsv_line
from loglathe.plans.settings import session_settings

# Spark's default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Options that make row-based formats round-trip losslessly. Readers must use the same options.
FORMAT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "text": {"lineSep": "\n"},
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_by``, with one file per task in each partition directory."""
    with session_settings(df.sparkSession, PARQUET_SETTINGS):
        writer = df.write.format(file_format).options(
            **FORMAT_OPTIONS.get(file_format, {})
        )
        writer.partitionBy(*partition_by).save(path)


def write_text(df: DataFrame, path: str) -> None:
    """Write each row as exactly one tab-separated line, escaped as described in ``to_tsv_line``."""
    write_files(df.select(to_tsv_line(*df.columns)), path, "text")


def write_sequence_files(
    df: DataFrame, key_col: str, value_col: str, path: str
) -> None:
    """Write SequenceFiles with ``Text`` keys and ``BytesWritable`` values. Null keys or values raise an error."""

    def cast_non_null(col_name: str, data_type: str) -> Column:
        return coalesce(
            col(col_name).cast(data_type),
            raise_error(f"a sequence file cannot hold a null {col_name}"),
        )

    pairs = df.select(
        cast_non_null(key_col, "string"), cast_non_null(value_col, "binary")
    )
    pairs.rdd.map(lambda pair: (pair[0], bytearray(pair[1]))).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text",
        valueClass="org.apache.hadoop.io.BytesWritable",
    )


def write_object_files(df: DataFrame, path: str, batch_size: int = 1000) -> None:
    """Write each row as a pickled dictionary, for other Python programs to load."""
    df.rdd.map(lambda row: row.asDict(recursive=True)).saveAsPickleFile(
        path, batch_size
    )
