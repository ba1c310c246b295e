"""A table that supports replacing and upserting rows by key, for per-batch streaming updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loglathe.operators.keys import latest_per_key, null_safe_join
from loglathe.plans.settings import get_parallelism
from loglathe.tables.versioned import TableVersion, VersionedTable, partition_of

BUCKET_COLUMN = "key_bucket"


class KeyedTable:
    """A table keyed by ``keys`` and backed by a regular ``VersionedTable``. Keys need not be unique.

    The table is partitioned by a hash of ``bucket_by`` (all key columns by default), so an update reads and
    rewrites only the affected buckets. The number of ``buckets`` is fixed by the first write and
    defaults to the session's shuffle parallelism at that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ):
        self._table = VersionedTable(spark, path)
        self._schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._empty = TableVersion(
            schema=self._schema.jsonValue(),
            notes={"buckets": buckets or get_parallelism(spark)},
        )
        self._bucket_by = list(bucket_by or keys)
        self.keys = list(keys)

    def exists(self) -> bool:
        return self._table.current().number > 0

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self._rows(self._current())

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Return all current rows in the buckets that the rows of ``keys_df`` hash to."""
        return self._rows(self._touched(self._current(), keys_df))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        return null_safe_join(
            self.read_buckets(keys_df),
            keys_df.select(*self.keys),
            self.keys,
            "left_semi",
        )

    def replace(self, keys_df: DataFrame, df: DataFrame, label: str) -> None:
        """Atomically delete the rows matching ``keys_df`` and insert ``df``. Retrying the last ``label`` is a no-op."""
        base = self._current()
        if base.notes.get("label") != label:
            affected = self._touched(base, keys_df)
            unchanged_df = null_safe_join(
                self._rows(affected), keys_df.select(*self.keys), self.keys, "left_anti"
            )
            self._rewrite(
                base, affected, unchanged_df.union(df.to(self._schema)), label
            )

    def put(self, df: DataFrame, label: str) -> None:
        """Write ``df``, replacing all existing rows with the same keys."""
        self.replace(df, df, label)

    def upsert(self, df: DataFrame, version_columns: Sequence[str], label: str) -> None:
        """Upsert ``df``, keeping the latest row per key by ``version_columns`` among existing and new rows."""
        base = self._current()
        if base.notes.get("label") != label:
            affected = self._touched(base, df)
            combined_df = self._rows(affected).union(df.to(self._schema))
            self._rewrite(
                base,
                affected,
                latest_per_key(combined_df, self.keys, version_columns),
                label,
            )

    def _current(self) -> TableVersion:
        version = self._table.current()
        return version if version.number else self._empty

    def _rows(self, version: TableVersion) -> DataFrame:
        return self._table.read(version).drop(BUCKET_COLUMN)

    def _bucket(self, version: TableVersion) -> Column:
        typed_columns = (
            col(name).cast(self._schema[name].dataType) for name in self._bucket_by
        )
        return pmod(xxhash64(*typed_columns), lit(version.notes["buckets"])).cast("int")

    def _touched(self, version: TableVersion, df: DataFrame) -> TableVersion:
        if not version.parts:
            return version
        bucket_dirs = {
            f"{BUCKET_COLUMN}={bucket}"
            for (bucket,) in df.select(self._bucket(version)).distinct().collect()
        }
        return version.with_parts(
            part for part in version.parts if partition_of(part) in bucket_dirs
        )

    def _rewrite(
        self, base: TableVersion, affected: TableVersion, df: DataFrame, label: str
    ) -> None:
        # Rebalancing splits skewed buckets across write tasks; sorting enables data skipping on the first column.
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket(base)).hint(
            "rebalance", BUCKET_COLUMN
        )
        staged = self._table.stage(
            base,
            bucketed_df.sortWithinPartitions(BUCKET_COLUMN, self._schema.names[0]),
            [BUCKET_COLUMN],
        )
        self._table.publish(
            staged, sorted(set(base.parts) - set(affected.parts)), label=label
        )
