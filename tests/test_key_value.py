import pytest

from loglathe.jobs import key_value
from loglathe.schemas import read_with_table_schema
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable
from tests.building import at, write_table
from tests.comparing import assert_rows_equal

COMMANDS = [
    (1, at(0), "set", "a", "old"),
    (2, at(0), "SET", "gone", "x"),
    (3, at(0), "incr", "a", "1"),
    (4, at(0), "Delete", "gone", None),
    (5, at(0), "set", None, "x"),
    (6, at(0), "set", "a", None),
]


@pytest.fixture
def commands(tmp_path) -> str:
    return write_table(tmp_path / "commands.parquet", "kv_commands", COMMANDS)


@pytest.fixture
def snapshot(tmp_path) -> str:
    return write_table(
        tmp_path / "snapshot.parquet", "kv_snapshot", [("gone", "first"), ("idle", "")]
    )


def test_log_compaction_quarantines_invalid_commands_and_is_idempotent(
    spark, commands, output, tmp_path
):
    log_table = VersionedTable(spark, output)
    quarantine_path = str(tmp_path / "quarantine")
    original_version = log_table.overwrite(
        read_with_table_schema(spark, commands, "kv_commands")
    )
    for _ in range(2):
        key_value.rewrite_command_log(spark, output, quarantine_path)
        assert_rows_equal(log_table.read(), COMMANDS[-1:])
    assert_rows_equal(
        BatchTable(spark, quarantine_path).read().select("seq", "reason"),
        [(3, "unknown operation"), (5, "no key")],
    )
    assert_rows_equal(log_table.read(original_version), COMMANDS)


def test_merge_resumes_from_latest_snapshot_and_is_idempotent(
    spark, snapshot, commands, output
):
    snapshot_table = VersionedTable(spark, output)
    for through_seq in (2, 2, None, 2, None):
        key_value.merge_edits(spark, snapshot, commands, output, through_seq)
    assert [
        snapshot_table.version(number).notes["covered_seq"] for number in (1, 2)
    ] == [2, 6]
    assert snapshot_table.current().number == 2
    assert_rows_equal(
        snapshot_table.read(snapshot_table.version(1)),
        [("a", "old", 1), ("gone", "x", 2), ("idle", "", None)],
    )
    assert_rows_equal(snapshot_table.read(), [("a", None, 6), ("idle", "", None)])


def test_corrupt_snapshot_is_not_published(
    spark, snapshot, commands, output, monkeypatch
):
    original_stage = VersionedTable.stage
    monkeypatch.setattr(
        VersionedTable,
        "stage",
        lambda table, base, df: original_stage(table, base, df.replace("", "?")),
    )
    with pytest.raises(RuntimeError, match="not published"):
        key_value.merge_edits(spark, snapshot, commands, output)
    assert VersionedTable(spark, output).current().number == 0


def test_late_commands_are_applied_unless_superseded(spark, snapshot, inbox, output):
    first_batch = [
        (1, "set", "a", "1"),
        (5, "set", "kept", "5"),
        (6, "delete", "gone", None),
    ]
    late_batch = [
        (2, "set", "late", "2"),
        (3, "delete", "kept", None),
        (4, "set", "gone", "4"),
        (7, "set", "b", "7"),
    ]
    for batch in (first_batch, late_batch):
        inbox.drop("kv_commands", [(seq, at(0), *command) for seq, *command in batch])
        key_value.merge_edits(spark, snapshot, inbox.path, output)
    expected = [
        ("a", "1", 1),
        ("late", "2", 2),
        ("kept", "5", 5),
        ("b", "7", 7),
        ("idle", "", None),
    ]
    assert_rows_equal(VersionedTable(spark, output).read(), expected)
