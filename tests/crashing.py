"""Fault injection for streaming job recovery tests."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter


def crash_before_commit(run_job: Callable[[], object]) -> None:
    """Run a job and fail it after its first micro-batch is processed, but before Spark commits the batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_then_fail(batch_df, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise InterruptedError("made-up crash")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run_job()
