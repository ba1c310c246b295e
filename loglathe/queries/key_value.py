"""Queries over the key-value store's command log, snapshots and change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from loglathe.jobs.key_value import (
    apply_commands,
    build_change_feed,
    merge_edits,
    classify_restored_entries,
    rewrite_command_log,
)
from loglathe.queries import sql
from loglathe.queries.setting import MIDNIGHT
from loglathe.schemas import read_table, table_path
from loglathe.storage.workspace import new_scratch_path
from loglathe.tables.versioned import VersionedTable

VALID_COMMANDS_SQL = """(
    SELECT DISTINCT seq, issued_at, lower(op) AS op, entry_key, entry_value
    FROM kv_commands WHERE entry_key IS NOT NULL AND lower(op) IN ('set', 'delete')
)"""
COMMAND_HISTORY_SQL = f"(FROM {VALID_COMMANDS_SQL} UNION ALL BY NAME SELECT *, 'set' AS op FROM kv_snapshot)"
LATEST_OP_IS_SET_SQL = "row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC NULLS LAST) = 1 AND op = 'set'"


def command_log_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the command log to the fewest commands that rebuild the same state."""
    base_dir = new_scratch_path(spark, "command-log")
    table = VersionedTable(spark, f"{base_dir}/log")
    table.overwrite(read_table(spark, data_dir, "kv_commands"))
    rewrite_command_log(spark, f"{base_dir}/log", f"{base_dir}/quarantine")
    return table.read().select("entry_key", "seq", "entry_value")


COMMAND_LOG_REWRITE_SQL = f"SELECT entry_key, seq, entry_value FROM {VALID_COMMANDS_SQL} QUALIFY {LATEST_OP_IS_SET_SQL}"


def snapshot_edit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the commands into the snapshot in two batches, split at the approximate median sequence number."""
    output_dir = new_scratch_path(spark, "image")
    seq_cutoffs = (
        read_table(spark, data_dir, "kv_commands")
        .agg(percentile_approx("seq", 0.5), F.max("seq"))
        .first()
    )
    for max_seq in seq_cutoffs:
        merge_edits(
            spark,
            table_path(data_dir, "kv_snapshot"),
            table_path(data_dir, "kv_commands"),
            output_dir,
            max_seq,
        )
    return VersionedTable(spark, output_dir).read()


SNAPSHOT_EDIT_MERGE_SQL = f"SELECT entry_key, entry_value, seq AS last_seq FROM {COMMAND_HISTORY_SQL} QUALIFY {LATEST_OP_IS_SET_SQL}"


def point_in_time_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the store to its midnight snapshot and report the effect of the restore on each key."""
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    commands = read_table(spark, data_dir, "kv_commands")
    table = VersionedTable(spark, new_scratch_path(spark, "store"))
    for label, commands_df in {
        "midnight": commands.filter(col("issued_at") < MIDNIGHT),
        "latest": commands,
    }.items():
        table.overwrite(apply_commands(snapshot, commands_df))
        table.save_snapshot(label)
    table.restore("midnight")
    return classify_restored_entries(
        table.read(), undone=table.read(table.snapshot("latest"))
    )


POINT_IN_TIME_RESTORE_SQL = f"""
    WITH earlier AS (FROM {COMMAND_HISTORY_SQL} WHERE seq IS NULL OR issued_at < {sql.MIDNIGHT} QUALIFY {LATEST_OP_IS_SET_SQL}),
         later AS (FROM {COMMAND_HISTORY_SQL} QUALIFY {LATEST_OP_IS_SET_SQL})
    SELECT entry_key, earlier.entry_value,
           CASE WHEN later.op IS NULL THEN 'revived'
                WHEN later.entry_value IS DISTINCT FROM earlier.entry_value THEN 'reverted' ELSE 'same' END AS effect
    FROM earlier LEFT JOIN later USING (entry_key)
"""


def key_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed of create, update and delete events for all keys."""
    return build_change_feed(
        read_table(spark, data_dir, "kv_snapshot"),
        read_table(spark, data_dir, "kv_commands"),
    )


KEY_CHANGE_FEED_SQL = f"""
    WITH steps AS (
        SELECT *, coalesce(lag(op) OVER replay = 'set', false) AS existed, lag(entry_value) OVER replay AS held
        FROM {COMMAND_HISTORY_SQL} WINDOW replay AS (PARTITION BY entry_key ORDER BY seq NULLS FIRST)
    )
    SELECT seq, entry_key,
           CASE WHEN op = 'set' AND NOT existed THEN 'created'
                WHEN op = 'set' AND held IS DISTINCT FROM entry_value THEN 'changed'
                WHEN op = 'delete' AND existed THEN 'deleted' END AS change_kind,
           CASE WHEN existed THEN held END AS old_value, CASE WHEN op = 'set' THEN entry_value END AS new_value
    FROM steps WHERE seq IS NOT NULL AND change_kind IS NOT NULL
"""
