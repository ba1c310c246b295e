"""Deduplication for at-least-once streams."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from loglathe.tables.history import HistoryTable


def _deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so every copy of a heavily duplicated message would be shuffled to the same task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(keys).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Emit the first row to arrive for each key.

    Keys stay in state indefinitely or, if ``state_ttl`` is set (e.g. '6 hours'), for at least that long
    after they first arrive. The watermark uses processing time rather than event time, so late rows are
    never dropped; a duplicate that arrives after its key has been evicted is emitted again.
    """
    prededuped_df = _deduplicate_within_batches(stream, list(keys))
    if state_ttl is None:
        return prededuped_df.dropDuplicates(list(keys))
    watermarked_df = prededuped_df.withColumn(
        "_arrived_at", current_timestamp()
    ).withWatermark("_arrived_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived_at")


def insert_if_absent(
    table: HistoryTable, keys: Sequence[str], df: DataFrame, label: str
) -> DataFrame:
    """Append one row for each non-null key that is not in the table yet, and return the inserted rows.

    Rows are deduplicated against the table itself, so there is no streaming state to lose. The
    table's sort column must be one of the keys.
    """
    existing_keys_df = table.around(df).select(*keys)
    return table.append(
        df.dropDuplicates(list(keys)).join(existing_keys_df, list(keys), "left_anti"),
        label,
    )
