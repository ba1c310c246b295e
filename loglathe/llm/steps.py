"""DataFrame transformations shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from loglathe.plans.reuse import materialized
from loglathe.plans.settings import session_settings

# Keep Arrow batches small: the JVM and the Python worker hold several off-heap copies of each one.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
STEP_SETTINGS = {
    **ARROW_BATCH_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss.

    Skew join optimization is enabled regardless of the session config, and shuffle files are cleaned up immediately.
    """
    with session_settings(df.sparkSession, STEP_SETTINGS):
        return materialized(df)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but without moving a whole key to one task.

    Also grouping by the key hash forces Spark to reshuffle the aggregates before the join. Without
    that shuffle, it cannot split the skewed partition of a hot key.
    """
    agg_df = df.groupBy(*keys, xxhash64(*keys)).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return df.join(agg_df.select(*keys, *aggregates), list(keys))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"), "text"
    )


def group_duplicates(digests: DataFrame) -> DataFrame:
    """Group documents by digest and return each id with its ``original_id`` and number of ``copies``.

    The input has ``doc_id``, ``size`` and ``digest`` columns. The original is the smallest id with the
    same digest. Ids with conflicting digests are dropped.
    """
    by_id_df = digests.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.min("digest").alias("digest"),
        F.max("digest").alias("other"),
    )
    valid_df = stored(by_id_df.filter(col("digest") == col("other")).drop("other"))
    return stored(
        with_group_aggregates(
            valid_df, ["digest"], original_id=F.min("doc_id"), copies=count("*")
        ).drop("digest")
    )


def group_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Apply ``group_duplicates`` to the SHA-256 digest of each full text, with ``size`` in bytes."""
    text = coalesce("text", lit(""))
    size = octet_length(text)
    digest = unhex(sha2(text, 256))
    return group_duplicates(
        select_texts_with_id(docs).select(
            "doc_id", size.alias("size"), digest.alias("digest")
        )
    )


def total_size(duplicate_groups: DataFrame) -> int:
    return duplicate_groups.agg(F.sum("size")).first()[0] or 0


def _unused_column_name(df: DataFrame) -> str:
    return "_" * max(map(len, df.columns)) + "facts"


def columns_of(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def attach(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column] | None = None
) -> tuple[DataFrame, Column]:
    """Left-join ``lookup_df`` as a uniquely named struct column, and return the joined DataFrame and that column.

    ``on`` maps each join key in ``lookup_df`` to an expression over ``df``; the default key is ``doc_id``.
    """
    struct_name = _unused_column_name(df)
    join_keys = {
        f"{struct_name}_{key}": value
        for key, value in (on or {"doc_id": col("doc_id")}).items()
    }
    struct_col = col(struct_name)
    conditions = [
        col(key).eqNullSafe(struct_col[key.removeprefix(f"{struct_name}_")])
        for key in join_keys
    ]
    return (
        df.withColumns(join_keys)
        .join(lookup_df.select(struct("*").alias(struct_name)), conditions, "left")
        .drop(*join_keys),
        struct_col,
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, keep: DataFrame | None = None
) -> DataFrame:
    """Add a struct's fields to the columns of ``keep`` (default: ``df``), replacing columns of the same name.

    The struct is wrapped in ``explode`` so that predicate pushdown cannot make Spark evaluate it twice.
    """
    struct_name = _unused_column_name(df)
    exploded_df = df.select(
        *columns_of(df if keep is None else keep),
        explode(array(struct_col)).alias(struct_name),
    )
    return exploded_df.withColumns(
        {
            field: col(struct_name)[field]
            for field in exploded_df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)
