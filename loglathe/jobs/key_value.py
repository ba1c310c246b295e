"""A table-backed key-value store: an image (snapshot) of its entries plus a log of later commands.

Commands are applied in ``seq`` order. Keys and values are compared exactly, and a key with a
null value still exists.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from loglathe.operators.keys import latest_per_key, top_n_rows
from loglathe.operators.local import collect_bounded
from loglathe.operators.ordered import with_window_measures, previous_value
from loglathe.plans.reuse import materialized
from loglathe.schemas import read_with_table_schema
from loglathe.sinks.inspection import observe_counters
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable

KEY_COLUMNS = ["entry_key"]


def _is_valid_command() -> Column:
    return col("entry_key").isNotNull() & coalesce(
        lower("op").isin("set", "delete"), lit(False)
    )


def _is_set_command() -> Column:
    return lower("op") == "set"


def get_latest_commands(commands: DataFrame) -> DataFrame:
    """Return the latest valid command (set or delete) for each key."""
    return latest_per_key(commands.filter(_is_valid_command()), KEY_COLUMNS, ["seq"])


def apply_commands(image: DataFrame, commands: DataFrame) -> DataFrame:
    """Replay ``commands`` on ``image`` and return the entries, each with the ``last_seq`` that set it."""
    latest_commands = get_latest_commands(
        commands.select("entry_key", "seq", "op", "entry_value")
    )
    merged = (
        image.alias("old")
        .join(latest_commands.alias("new"), KEY_COLUMNS, "full")
        .filter(col("op").isNull() | _is_set_command())
    )
    is_updated = col("seq").isNotNull()
    return merged.select(
        "entry_key",
        when(is_updated, col("new.entry_value"))
        .otherwise(col("old.entry_value"))
        .alias("entry_value"),
        (
            coalesce("seq", "last_seq") if "last_seq" in image.columns else col("seq")
        ).alias("last_seq"),
    )


def build_change_feed(image: DataFrame, commands: DataFrame) -> DataFrame:
    """Return one row per command that 'created', 'changed' or 'deleted' a key, with old and new values. No-ops are skipped."""
    valid_commands = commands.filter(_is_valid_command())
    # Wrap the value in a struct to distinguish a missing key from a key with a null value.
    entry = struct("entry_value")
    updates = valid_commands.select(
        "entry_key", "seq", _is_set_command().alias("is_set"), "entry_value"
    ).distinct()
    updates = updates.select(
        "entry_key", "seq", when(col("is_set"), entry).alias("new")
    )
    history = updates.unionByName(
        image.select("entry_key", entry.alias("new")), allowMissingColumns=True
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "created").when(new.isNull(), "deleted").otherwise("changed")
    )
    return (
        with_window_measures(
            materialized(history), KEY_COLUMNS, ["seq"], old=previous_value("new")
        )
        .filter(col("seq").isNotNull() & ~old.eqNullSafe(new))
        .select(
            "seq",
            "entry_key",
            change_kind.alias("change_kind"),
            old["entry_value"].alias("old_value"),
            new["entry_value"].alias("new_value"),
        )
    )


class KeyRanking(NamedTuple):
    """Rows of ``place``, ``entry_key`` and ``commands`` in rank order, plus the top row if there is one."""

    rows: list[Row]
    first: Row | None


def rank_keys(commands: DataFrame, count: int, max_rows: int = 10_000) -> KeyRanking:
    """Collect the top ``count`` keys by command count to the driver. Raises if the result exceeds ``max_rows``."""
    keyed_commands = commands.filter(col("entry_key").isNotNull())
    counts = keyed_commands.groupBy("entry_key").agg(
        count_distinct("seq").alias("commands")
    )
    rows = sorted(
        collect_bounded(
            top_n_rows(counts, [desc("commands"), "entry_key"], count), max_rows
        )
    )
    return KeyRanking(rows, rows[0] if rows else None)


def classify_restored_entries(restored: DataFrame, undone: DataFrame) -> DataFrame:
    """Compare each restored entry with the rolled-back version and set ``effect`` to 'revived', 'reverted' or 'same'."""
    undone_entries = undone.select("entry_key", struct("entry_value").alias("later"))
    effect = (
        when(col("later").isNull(), "revived")
        .when(col("later.entry_value").eqNullSafe(col("entry_value")), "same")
        .otherwise("reverted")
    )
    return restored.join(undone_entries, KEY_COLUMNS, "left").select(
        "entry_key", "entry_value", effect.alias("effect")
    )


def rewrite_command_log(spark: SparkSession, log: str, quarantine: str) -> None:
    """Compact a command log, stored as a versioned table, to the fewest commands that rebuild the same state.

    Invalid commands are moved to ``quarantine``. The old version stays current until the new one is fully written.
    """
    table = VersionedTable(spark, log)
    base_version = table.current()
    commands = table.read(base_version)
    reason = when(col("entry_key").isNull(), "no key").otherwise("unknown operation")
    invalid_commands = commands.filter(~_is_valid_command()).withColumn(
        "reason", reason
    )
    BatchTable(spark, quarantine).append(
        invalid_commands, f"version-{base_version.number}"
    )
    table.publish(
        table.stage(
            base_version,
            get_latest_commands(commands)
            .filter(_is_set_command())
            .sortWithinPartitions("seq"),
        )
    )


def merge_edits(
    spark: SparkSession,
    snapshot: str,
    commands: str,
    image: str,
    through_seq: int | None = None,
) -> None:
    """Merge the commands up to and including ``through_seq`` (default: all) into a new image and publish it.

    The first image is built from ``snapshot``, and each later one from the last published image, which records
    its high-water mark in ``covered_seq``. If late commands have arrived at or below it, that part of the log is
    replayed too. Each key's ``last_seq``, also kept in tombstones for deleted keys, determines which commands apply.
    """
    table = VersionedTable(spark, image)
    log = read_with_table_schema(spark, commands, "kv_commands")
    base_version, seq = table.current(), col("seq")
    covered_seq = base_version.notes.get("covered_seq")
    requested_seq = (
        log.agg(F.max("seq")).first()[0] if through_seq is None else through_seq
    )
    through_seq = max(
        (cutoff for cutoff in (requested_seq, covered_seq) if cutoff is not None),
        default=None,
    )

    def fingerprint(cutoff: int | None) -> Column:
        return F.sum(when(seq <= cutoff, xxhash64("seq").cast("decimal(28,0)"))).cast(
            "string"
        )

    covered_fingerprint, new_fingerprint = log.agg(
        fingerprint(covered_seq), fingerprint(through_seq)
    ).first()
    edits = log.filter(seq <= through_seq).select(
        "entry_key", "seq", "op", "entry_value"
    )
    base_image = (
        table.read(base_version)
        if base_version.number
        else read_with_table_schema(spark, snapshot, "kv_snapshot")
    )
    if covered_seq is not None and covered_fingerprint == base_version.notes.get(
        "covered_commands"
    ):
        if through_seq == covered_seq:
            return
        edits = edits.filter(seq > covered_seq)
    elif base_version.number:
        applied_set_commands = base_image.select(
            "entry_key", "last_seq", lit("set"), "entry_value"
        ).filter("last_seq IS NOT NULL")
        edits = edits.union(applied_set_commands)
    if "deletes" in base_version.attachments:
        edits = edits.union(table.read(base_version.attachments["deletes"]))

    checksum = bit_xor(xxhash64("entry_key", "entry_value", "last_seq"))
    entries, observation = observe_counters(
        apply_commands(base_image, edits), entries=F.count("*"), checksum=checksum
    )
    staged_version = table.stage(base_version, entries)
    staged_metrics = table.read(staged_version).agg(
        count_distinct("entry_key").alias("entries"), checksum.alias("checksum")
    )
    if staged_metrics.first().asDict() != observation.get:
        raise RuntimeError(
            "the new image repeats a key or differs from what was computed; it was not published"
        )
    staged_version = table.attach(
        staged_version, "deletes", get_latest_commands(edits).filter(~_is_set_command())
    )
    table.publish(
        staged_version,
        covered_seq=through_seq,
        covered_commands=new_fingerprint,
        **observation.get,
    )
