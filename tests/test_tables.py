"""Tests for atomic commits, minimal file rewrites and crash recovery in tables."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from loglathe.operators.local import create_local_df
from loglathe.plans.inspection import physical_plan
from loglathe.plans.settings import session_settings
from loglathe.storage.paths import SharedPath
from loglathe.tables.batches import BatchTable
from loglathe.tables.changes import alter_table, delete_where, update_where
from loglathe.tables.compaction import compact_files, get_file_stats
from loglathe.tables.history import HistoryTable
from loglathe.tables.keyed import KeyedTable
from loglathe.tables.versioned import VersionedTable
from tests.comparing import assert_rows_equal, rows_of

SCHEMA = "id long, amount int, day string"
SPECIAL_CHARS_DAY = "a+b %20/é=:"
ROWS = [
    (1, 10, "mon"),
    (2, None, "mon"),
    (3, 30, SPECIAL_CHARS_DAY),
    (3, 30, SPECIAL_CHARS_DAY),
    (4, 40, None),
]


@pytest.fixture
def table(spark, output) -> VersionedTable:
    table = VersionedTable(spark, output)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.overwrite(create_local_df(spark, ROWS, SCHEMA), ["day"])
    return table


def failing_column():
    return raise_error("made-up failure")


def test_read_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError, match="no table"):
        VersionedTable(spark, output).read()


def test_current_returns_latest_version(table):
    table.save_snapshot("start")
    for version_number in range(2, 20):
        table.restore("start")
        assert table.current().number == version_number


def test_append_fills_missing_columns_and_rejects_unknown_columns(spark, table):
    table.append(create_local_df(spark, [("tue", 5)], "day string, id int"))
    assert_rows_equal(table.read(), [*ROWS, (5, None, "tue")])
    with pytest.raises(ValueError, match="colour"):
        table.append(create_local_df(spark, [("red",)], "colour string"))


def test_update_uses_original_values_and_rewrites_only_matching_parts(table):
    before = table.current()
    assert (
        update_where(
            table, col("amount") >= 30, {"id": col("amount"), "amount": col("id")}
        )
        == 3
    )
    assert_rows_equal(
        table.read(),
        [
            *ROWS[:2],
            (30, 3, SPECIAL_CHARS_DAY),
            (30, 3, SPECIAL_CHARS_DAY),
            (40, 4, None),
        ],
    )
    assert table.read().schema == table.read(before).schema
    assert [part for part in table.current().parts if part in before.parts] == [
        p for p in before.parts if "mon" in p
    ]


def test_delete_keeps_rows_with_null_predicate_and_is_idempotent(table):
    assert delete_where(table, col("amount") < 35) == 3
    assert delete_where(table, col("amount") < 35) == 0
    assert_rows_equal(table.read(), [(2, None, "mon"), (4, 40, None)])
    assert table.current().number == 2


def test_failed_update_or_alter_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up failure"):
        update_where(
            table, lit(True), {"amount": when(col("id") == 4, failing_column())}
        )
    with pytest.raises(Exception, match="does not fit int"):
        alter_table(table, retype={"day": "int"})
    assert_rows_equal(table.read(), ROWS)


def test_conflicting_concurrent_write_is_rejected(table):
    staged = table.stage(table.current(), table.read().limit(1))
    table.overwrite(table.read())
    with pytest.raises(FileExistsError):
        table.publish(staged)
    assert_rows_equal(table.read(), ROWS)


def test_alter_table_renames_partition_column(table):
    alter_table(
        table, rename={"day": "weekday"}, drop=["amount"], add={"note": "string"}
    )
    assert_rows_equal(table.read(), [(row[0], row[2], None) for row in ROWS])
    assert table.current().partition_by == ["weekday"]


def test_single_partition_overwrite_and_partition_pruning(spark, table):
    table.replace_partitions(create_local_df(spark, [(9, 90, "mon")], SCHEMA))
    assert_rows_equal(table.read(), [(9, 90, "mon"), *ROWS[2:]])
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        table.read().filter("day = 'mon'")
    )


def test_snapshots_are_immutable_and_readable_after_restore(table):
    table.save_snapshot("full")
    delete_where(table, lit(True))
    table.save_snapshot("emptied")
    with pytest.raises(FileExistsError):
        table.save_snapshot("full")
    table.restore("full")
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(table.read(table.snapshot("emptied")), [])


def test_compaction_and_delete_reject_table_with_attachment(table):
    table.publish(
        table.attach(table.stage(table.current(), table.read()), "side", table.read())
    )
    for operation in (compact_files, lambda table: delete_where(table, lit(True))):
        with pytest.raises(ValueError, match="side"):
            operation(table)


def test_expired_folders_excludes_folders_in_use(table):
    table.save_snapshot("first")
    superseded = table.overwrite(table.read(), [])
    table.publish(
        table.attach(table.stage(superseded, table.read()), "side", table.read())
    )
    table.stage(table.current(), table.read())
    assert table.expired_folders(keep_versions=2) == []
    assert [
        Path(folder).name for folder in table.expired_folders(keep_versions=1)
    ] == superseded.parts


def test_compaction_sizes_files_per_partition_and_skips_compact_partitions(
    spark, table
):
    fragmented_df = spark.range(4000, numPartitions=12).select(
        xxhash64("id").alias("id"), lit("mon").alias("day")
    )
    table.append(fragmented_df)
    expected = rows_of(table.read())
    stored_bytes = get_file_stats(table).filter("day = 'mon'").first().stored_bytes
    assert compact_files(table, target_bytes=stored_bytes // 3 + 1) == 2
    assert_rows_equal(
        get_file_stats(table).select("day", "files"),
        [("mon", 3), (SPECIAL_CHARS_DAY, 1), (None, 1)],
    )
    assert_rows_equal(table.read(), expected)


def test_compaction_aborts_on_row_count_mismatch(table, monkeypatch):
    original_stage = table.stage
    monkeypatch.setattr(
        table, "stage", lambda base, df: original_stage(base, df.filter("id <> 2"))
    )
    with pytest.raises(RuntimeError, match="row counts"):
        compact_files(table)
    assert_rows_equal(table.read(), ROWS)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_interrupted_batch_append_is_applied_exactly_once(
    spark, output, partition_by, monkeypatch
):
    table = BatchTable(spark, output, partition_by)
    df = create_local_df(spark, ROWS, SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            df.repartition(2).filter(
                when(col("id") < 4, True).otherwise(failing_column())
            ),
            "007",
        )
    assert_rows_equal(table.read(), [])

    original_rename = SharedPath.rename

    def rename_then_crash(path: SharedPath, target: SharedPath) -> None:
        original_rename(path, target)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(SharedPath, "rename", rename_then_crash)
        for _ in range(2):
            with pytest.raises(InterruptedError):
                table.append(df, "007")
    table.append(df, "007")
    table.append(df.limit(1), "7")
    assert_rows_equal(table.read("007"), ROWS)
    assert_rows_equal(table.read(), [*ROWS, ROWS[0]])


def test_batch_label_rejects_path_traversal(spark, output):
    with pytest.raises(ValueError, match="label"):
        BatchTable(spark, output).append(spark.range(1), "../elsewhere")


def test_keyed_table_applies_random_changes_idempotently(spark, output):
    table, rng, expected = (
        KeyedTable(spark, output, "key long, step long", ["key"]),
        random.Random(1),
        [],
    )
    for step in range(7):
        changed_keys = rng.sample([None, *range(9)], 4 if step else 10)
        rows = [
            (key, step) for key in changed_keys[1:] for _ in range(rng.randint(1, 2))
        ]
        expected = [row for row in expected if row[0] not in changed_keys] + rows
        for _ in range(2):
            updates_df = create_local_df(spark, rows, "key long, step long")
            table.replace(
                create_local_df(spark, zip(changed_keys), "key int"),
                updates_df,
                f"step-{step}",
            )
        assert_rows_equal(table.read(), expected)


def test_single_key_upsert_rewrites_one_bucket_of_versioned_table(spark, output):
    table = KeyedTable(spark, output, "id long, step long", ["id"], buckets=5)
    versioned = VersionedTable(spark, output)
    table.put(spark.range(100).withColumn("step", lit(0)), "all")
    old_parts = set(versioned.current().parts)
    update_df = spark.range(7, 8).withColumn("step", lit(1))
    assert len(table.read_buckets(update_df).inputFiles()) == 1
    table.upsert(update_df, ["step"], "one")
    assert (
        len(old_parts),
        len(old_parts & set(versioned.current().parts)),
        versioned.read().count(),
    ) == (5, 4, 100)
    assert delete_where(versioned, col("id") > 7) == 92
    compact_files(versioned)
    assert_rows_equal(table.read(), [(key, key // 7) for key in range(8)])


def test_single_row_delete_rewrites_only_affected_file(spark, output):
    table = VersionedTable(spark, output)
    table.overwrite(spark.range(8000, numPartitions=8))
    original_files = set(table.read().inputFiles())
    for row_id, unchanged_file_count in ((5, 7), (1005, 6), (6, 6)):
        assert delete_where(table, col("id") == row_id) == 1
        assert (
            len(original_files & set(table.read().inputFiles())) == unchanged_file_count
        )
    assert compact_files(table) == 1
    assert_rows_equal(
        table.read(),
        [(row_id,) for row_id in range(8000) if row_id not in (5, 6, 1005)],
    )


def test_history_scans_one_batch_for_single_late_row(spark, output):
    history = HistoryTable(spark, output, "id long", ordered_by="id")
    for start in range(0, 50, 10):
        history.append(spark.range(start, start + 10, numPartitions=1), str(start))
    assert (
        len(
            history.around(
                create_local_df(spark, [(3,), (60,), (61,)], "id long")
            ).inputFiles()
        )
        == 1
    )


def test_history_scans_only_overlapping_batches_and_supports_compaction(spark, output):
    history = HistoryTable(spark, output, "id long", ordered_by="id")
    assert_rows_equal(history.between(0), [])
    for label, start in [("a", 0), ("b", 10), ("b", 10), ("c", 2**62)]:
        assert_rows_equal(
            history.append(spark.range(start, start + 2, numPartitions=1), label),
            [(start,), (start + 1,)],
        )
    assert len(history.between(2, 2**62 - 1).inputFiles()) == 1
    assert_rows_equal(history.between(None, None), [])

    compact_files(VersionedTable(spark, output))
    assert_rows_equal(history.append(spark.range(0), "c"), [(2**62,), (2**62 + 1,)])
    history.append(spark.range(5, 6), "d")
    assert_rows_equal(history.between(1, 10), [(1,), (5,), (10,)])


def test_history_merges_consecutive_batches_only_once(spark, output):
    history = HistoryTable(spark, output, "id long", ordered_by="id", merge_every=3)
    table = VersionedTable(spark, output)
    for batch_id in (0, 1, 2, 3, 3):
        assert_rows_equal(
            history.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
            ),
            [(batch_id,)],
        )
    first_merged_part = table.current().parts[0]
    for batch_id in (4, 5, 6):
        history.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
    assert (
        len(table.current().parts) == 3 and first_merged_part in table.current().parts
    )
    assert_rows_equal(history.read(), list(zip(range(7))))
    assert_rows_equal(history.between(2, 3), [(2,), (3,)])
    assert not any(
        first_merged_part in file for file in history.between(3).inputFiles()
    )
