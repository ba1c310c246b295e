"""Persistent full-text indexes: one built in batch, and one updated incrementally from a stream."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import DataType, StructType

from loglathe.operators.keys import latest_per_key
from loglathe.plans.reuse import persisted
from loglathe.plans.settings import get_parallelism, session_settings
from loglathe.search.matching import Searcher
from loglathe.search.postings import build_postings, dictionary_of
from loglathe.tables.keyed import KeyedTable
from loglathe.tables.versioned import VersionedTable

# Cap the Arrow batch size: a Python worker holds whole batches of tokenized documents while it builds postings.
TERM_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _shard_id(term: Column, num_shards: int) -> Column:
    return pmod(F.hash(term), lit(num_shards))


class DocumentIndex:
    """Postings and term dictionary for documents with ``doc_id`` and ``text`` columns.

    Postings are partitioned into shards by term hash and sorted by term. A term lookup reads
    one partition and uses Parquet statistics for data skipping within it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, path)

    def build(self, documents: DataFrame, num_shards: int | None = None) -> None:
        """Index the documents into ``num_shards`` shards, by default the session's shuffle partition count.

        The new postings and dictionary atomically replace those of the previous build.
        """
        num_shards = num_shards or get_parallelism(self._spark)
        # Rebalancing gives each shard one task, and splits a shard skewed by a hot term across several.
        postings = build_postings(documents, "doc_id", "text").hint(
            "rebalance", num_shards, "term"
        )
        sharded_postings = postings.withColumn(
            "shard", _shard_id(col("term"), num_shards)
        )
        sorted_postings = sharded_postings.sortWithinPartitions(
            "shard", "term", "doc_id"
        )
        with session_settings(documents.sparkSession, TERM_BATCH_SETTINGS):
            staged_version = self._table.stage(
                self._table.current(), sorted_postings, ["shard"]
            )
        dictionary = dictionary_of(
            self._table.read(staged_version)
        ).sortWithinPartitions("term")
        self._table.publish(
            self._table.attach(staged_version, "dictionary", dictionary),
            shards=num_shards,
        )

    def postings(self, terms: Collection[str] | None = None) -> DataFrame:
        """Return all postings, or only those for the given terms."""
        version = self._table.current()
        postings_df = self._table.read(version)
        if terms is not None:
            shard_ids = [
                _shard_id(lit(term), version.notes["shards"]) for term in terms
            ]
            postings_df = postings_df.filter(
                col("shard").isin(shard_ids) & col("term").isin(list(terms))
            )
        return postings_df.drop("shard")

    def dictionary(self) -> DataFrame:
        return self._table.read(self._table.current().attachments["dictionary"])

    def searcher(self) -> Searcher:
        return Searcher(self._spark, self.postings, "doc_id")


class IncrementalIndex:
    """An index that supports out-of-order document inserts, updates and deletes.

    In addition to its postings, each document has one row with a null term that records its ``version``.
    That row remains as a tombstone after a delete, so a late-arriving older version cannot restore the document.
    """

    def __init__(self, spark: SparkSession, path: str, version_type: DataType):
        self._spark = spark
        postings_schema = StructType.fromDDL(
            "term string, doc_key string, tf long, positions array<int>"
        )
        self._table = KeyedTable(
            spark, path, postings_schema.add("version", version_type), ["doc_key"]
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        """Upsert rows of ``doc_key``, ``version`` and ``text``; a null text deletes the document."""
        existing_df = self._table.read_buckets(changes)
        indexed_versions = existing_df.filter(col("term").isNull()).select(
            "doc_key", col("version").alias("indexed")
        )
        latest_changes = latest_per_key(
            changes.select("doc_key", "version", "text"), ["doc_key"], ["version"]
        )
        is_newer = col("indexed").isNull() | (col("version") > col("indexed"))
        with persisted(
            latest_changes.join(indexed_versions, "doc_key", "left").filter(is_newer)
        ) as updates:
            version_rows = updates.select("doc_key", "version")
            index_rows = build_postings(updates, "doc_key", "text").unionByName(
                version_rows, allowMissingColumns=True
            )
            with session_settings(self._spark, TERM_BATCH_SETTINGS):
                self._table.replace(updates, index_rows, label)

    def postings(self, terms: Collection[str] | None = None) -> DataFrame:
        """Return all postings, or only those for the given terms."""
        term_filter = (
            col("term").isNotNull() if terms is None else col("term").isin(list(terms))
        )
        return self._table.read().filter(term_filter).drop("version")

    def searcher(self) -> Searcher:
        return Searcher(self._spark, self.postings, "doc_key")
