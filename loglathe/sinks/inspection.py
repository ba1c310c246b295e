"""Sinks for debugging a flow and collecting metrics without persisting any data."""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Observation

from loglathe.operators.user_functions import foreach_partition

log = logging.getLogger(__name__)


def log_events(events: DataFrame, max_events: int = 20) -> None:
    """Write the first ``max_events`` events to the application log."""
    for row in events.take(max_events):
        log.info("event %s", row.asDict(recursive=True))


def observe_counters(
    df: DataFrame, **counters: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the first action on the returned DataFrame.

    Apply this after the last shuffle, where Spark counts each partition once regardless of task retries.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(counter.alias(name) for name, counter in counters.items())
        ),
        observation,
    )


def write_noop(
    df: DataFrame,
    partition_visitor: Callable[[Iterator[dict]], None] | None = None,
    **counters: Column
) -> dict[str, object]:
    """Consume and discard all rows, and return the ``counters`` observed in that single pass.

    ``partition_visitor`` is called on the executors with the rows of each partition, for its side
    effects. Wrap a per-row function in ``make_partition_visitor``.
    """
    observed_df, observation = observe_counters(df, **counters)
    if partition_visitor:
        foreach_partition(observed_df, partition_visitor)
    else:
        observed_df.write.format("noop").mode("append").save()
    return observation.get
