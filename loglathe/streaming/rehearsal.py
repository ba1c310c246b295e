"""Helpers for replaying a stored table through a streaming query, with simulated crashes and outages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from loglathe.sinks.files import write_files
from loglathe.storage.paths import SharedPath
from loglathe.storage.workspace import new_scratch_path

INJECTED_FAILURE_MESSAGE = "rehearsed failure"


def deliveries(
    df: DataFrame,
    landing_dir: str,
    num_chunks: int = 2,
    order_by: str = "_metadata.row_index",
) -> Iterator[int]:
    """Replay a stored table's rows, unchanged, into a query's ``landing_dir`` in ``num_chunks`` chunks.

    Each iteration delivers one chunk. Rows are split into ranges of the integer column ``order_by``. It
    defaults to the stored row order, so rows that originally arrived late are also late in the replay.
    """
    spark = df.sparkSession
    position = col(order_by).cast("double")
    min_position, max_position = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    chunk_col = least(
        floor(
            (position - min_position) * num_chunks / (max_position - min_position + 1)
        ),
        lit(num_chunks - 1),
    )
    staging_dir = SharedPath(spark, new_scratch_path(spark, "deliveries"))
    target_dir = SharedPath(spark, landing_dir)
    write_files(
        df.withColumn("delivery", chunk_col), staging_dir.uri, partition_by=["delivery"]
    )
    target_dir.make_folder()
    for chunk_id in range(num_chunks):
        if (staging_dir / f"delivery={chunk_id}").exists():
            (staging_dir / f"delivery={chunk_id}").rename(
                target_dir / f"delivery-{chunk_id}"
            )
        yield chunk_id


def failing_sink(rows: DataFrame, label: str) -> None:
    """Simulate a sink outage by always raising ``ConnectionError``."""
    raise ConnectionError(f"{INJECTED_FAILURE_MESSAGE} at batch {label}")


@contextmanager
def expecting_crash() -> Iterator[None]:
    """Suppress a query failure injected by ``failing_sink``. Any other failure is re-raised."""
    try:
        yield
    except StreamingQueryException as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
