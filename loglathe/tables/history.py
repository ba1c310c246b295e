"""An append-only history table that streaming jobs check each new batch against."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, xxhash64
from pyspark.sql.types import StructType

from loglathe.tables.versioned import TableVersion, VersionedTable

NUM_INTERVALS = 1024
BATCHES_PER_MERGE = 64

RangeBound = int | datetime | None


def span_of(df: DataFrame, column: str) -> tuple[RangeBound, RangeBound]:
    """Return the min and max of an integer or timestamp column, or ``(None, None)`` if there are no rows."""
    bounds = df.agg(F.min(column), F.max(column)).toArrow()
    return bounds[0][0].as_py(), bounds[1][0].as_py()


def _bound_to_number(point: int | datetime) -> float:
    return point.timestamp() if isinstance(point, datetime) else point


def _recent(version: TableVersion) -> list[str]:
    """Return the appended parts that have not been merged or compacted yet."""
    return [part for part in version.notes.get("recent", ()) if part in version.parts]


class HistoryTable:
    """A versioned table that tracks the min/max range of one column per batch for data skipping.

    Choose a non-null column that increases over the stream, such as a timestamp or an ID. A lookup
    then scans only the few batches that overlap its range, regardless of table size.

    Every version lists all of its directories. To keep that list short, every ``merge_every`` batches are
    compacted, once, into a single sorted directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ordered_by: str,
        merge_every: int = BATCHES_PER_MERGE,
    ):
        self._table = VersionedTable(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._merge_every = merge_every
        self.ordered_by = ordered_by

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch and return its stored rows. Retrying the last ``label`` skips the write."""
        base = self._current()
        if base.notes.get("label") == label:
            return self._table.read(base.with_parts(base.notes["last_batch"]))
        base = self._merge_recent(base)
        staged = self._table.stage(
            base, df.to(self._schema).sortWithinPartitions(self.ordered_by)
        )
        stored_df = self._table.read(staged)
        low, high = span_of(stored_df, self.ordered_by)
        if low is not None:
            ranges = {part: base.notes["spans"].get(part) for part in base.parts}
            ranges |= dict.fromkeys(
                staged.parts, (_bound_to_number(low), _bound_to_number(high))
            )
            recent = [*_recent(base), *staged.parts]
            self._table.publish(
                staged,
                base.parts,
                label=label,
                last_batch=staged.parts,
                spans=ranges,
                recent=recent,
            )
        return stored_df

    def read(self) -> DataFrame:
        return self._table.read(self._current())

    def between(self, low: RangeBound, high: RangeBound = None) -> DataFrame:
        """Return rows from ``low`` to the optional ``high``, both inclusive. Empty if ``low`` is None."""
        column = col(self.ordered_by)
        ranges = (
            []
            if low is None
            else [
                (
                    _bound_to_number(low),
                    math.inf if high is None else _bound_to_number(high),
                )
            ]
        )
        return self._overlapping(ranges).filter(
            column >= low if high is None else column.between(low, high)
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Read the stored batches that may contain an ``ordered_by`` value found in ``df``.

        The range of ``df`` is split into ``NUM_INTERVALS`` intervals and only non-empty ones are used, so a
        single late row does not force a scan of every batch between it and the other rows.
        """
        low, high = (
            span_of(df, self.ordered_by) if self._current().parts else (None, None)
        )
        if low is None:
            return self._overlapping([])
        column = col(self.ordered_by)
        width = (_bound_to_number(high) - _bound_to_number(low)) / NUM_INTERVALS or 1
        interval_index = floor((column.cast("double") - _bound_to_number(low)) / width)
        by_interval = df.filter(column.isNotNull()).groupBy(interval_index)
        _, lows, highs = by_interval.agg(F.min(column), F.max(column)).toArrow().columns
        ranges = list(
            zip(
                map(_bound_to_number, lows.to_pylist()),
                map(_bound_to_number, highs.to_pylist()),
            )
        )
        return self._overlapping(ranges).filter(column.between(low, high))

    def _merge_recent(self, base: TableVersion) -> TableVersion:
        recent = _recent(base)
        if len(recent) < self._merge_every:
            return base
        recent_df = self._table.read(base.with_parts(recent))
        # Add a hash to the sort key to spread skewed values across several write tasks.
        staged = self._table.stage(
            base, recent_df.orderBy(self.ordered_by, xxhash64(*recent_df.columns))
        )
        ranges = dict(base.notes["spans"])
        lows, highs = zip(*map(ranges.pop, recent))
        ranges |= dict.fromkeys(staged.parts, (min(lows), max(highs)))
        return self._table.publish(
            staged,
            [part for part in base.parts if part not in recent],
            spans=ranges,
            recent=[],
        )

    def _overlapping(self, ranges: list[tuple[float, float]]) -> DataFrame:
        version = self._current()

        def may_overlap(part: str) -> bool:
            # A part with no recorded range was written by compaction and may contain any value.
            part_min, part_max = version.notes["spans"].get(part) or (
                -math.inf,
                math.inf,
            )
            return any(part_max >= low and part_min <= high for low, high in ranges)

        return self._table.read(version.with_parts(filter(may_overlap, version.parts)))

    def _current(self) -> TableVersion:
        version = self._table.current()
        return (
            version if version.number else TableVersion(schema=self._schema.jsonValue())
        )
