"""Cache, checkpoint or materialize a DataFrame to avoid recomputing it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from loglathe.plans.inspection import fits_broadcast
from loglathe.sinks.files import write_files
from loglathe.storage.workspace import new_scratch_path, get_shared_folder


@contextmanager
def persisted(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` inside the ``with`` block and unpersist it on exit. Lost cache blocks are recomputed."""
    try:
        yield df.persist(level)
    finally:
        df.unpersist()


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage and preserving its partitioning.

    Spark computes a checkpointed plan twice, so it is cached until the checkpoint completes.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    with persisted(df.select("*")) as cached_df:
        return cached_df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and accurate size stats.
    """
    path = new_scratch_path(df.sparkSession, "step")
    write_files(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_stats(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate so the optimizer can use its actual size to decide on a broadcast join.

    Spark estimates an aggregate to be about as large as its input. If that estimate is already
    within the broadcast threshold, the DataFrame is returned unchanged.
    """
    return agg_df if fits_broadcast(agg_df) else materialized(agg_df)
