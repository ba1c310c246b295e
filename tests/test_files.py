"""Tests for reading, tailing and archiving raw files."""

import logging
import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from loglathe.functions.events import get_header
from loglathe.jobs import archiving, log_files, log_landing, tailing, uploads
from loglathe.operators.local import create_local_df
from loglathe.sinks.files import write_sequence_files
from loglathe.sources.folder_watch import watch_folder
from loglathe.sources.raw_files import list_files, read_lines, read_numbered_lines
from loglathe.streaming.flow import Pace, for_each_batch
from loglathe.tables.batches import BatchTable
from tests.building import at, write_table
from tests.comparing import assert_rows_equal, rows_of
from tests.crashing import crash_before_commit
from tests.odd_tables import FILES

FILE_CONTENTS = {
    name: content for name, content in FILES.items() if content is not None
}
RANGE_SCHEMA = "file_name string, start long, end long, closed boolean"


@pytest.fixture
def folder(tmp_path: Path) -> Path:
    (tmp_path / "log files").mkdir()
    return tmp_path / "log files"


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def append(path: Path, content: bytes) -> None:
    with path.open("ab") as file:
        file.write(content)


def lines_of(content: bytes) -> list[bytes]:
    return content.removesuffix(b"\n").split(b"\n") if content else []


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_line_numbers_are_independent_of_chunk_size(spark, folder, chunk_bytes):
    path = write_files(folder, FILE_CONTENTS)
    (folder / "a subfolder").mkdir()
    expected = [
        (name, *numbered_line)
        for name, data in FILE_CONTENTS.items()
        for numbered_line in enumerate(lines_of(data), start=1)
    ]
    assert_rows_equal(
        read_numbered_lines(list_files(spark, path), path, chunk_bytes), expected
    )


def test_arbitrary_byte_ranges_return_each_complete_line_once(spark, folder):
    lines = [b"", "é😀".encode() * 40_000, b"short\r", b""]
    content = b"\n".join([*lines, b"unfinished"])
    offsets = sorted(
        {0, 1, len(content), *random.Random(1).sample(range(len(content)), 20)}
    )
    ranges_df = create_local_df(
        spark,
        [("a.log", *bounds, False) for bounds in zip(offsets, offsets[1:])],
        RANGE_SCHEMA,
    )
    actual_df = read_lines(ranges_df, write_files(folder, {"a.log": content})).select(
        "start_byte", "line"
    )
    assert_rows_equal(
        actual_df,
        list(zip(accumulate((len(line) + 1 for line in lines), initial=0), lines)),
    )


def test_truncated_or_missing_file_raises_unless_expected(spark, folder):
    path = write_files(folder, {"short.log": b"a\n", "swapped.log": b"other\n"})
    ranges_df = create_local_df(
        spark,
        [(name, 0, 6, True) for name in ("short.log", "swapped.log", "gone.log")],
        RANGE_SCHEMA,
    )
    assert_rows_equal(
        read_lines(ranges_df, path, still_there=lambda file, chunk: False).select(
            "line"
        ),
        [(None,)] * 3,
    )
    with pytest.raises(Exception, match="shorter than when it was listed"):
        read_lines(ranges_df.filter("file_name = 'short.log'"), path).collect()


def test_max_logged_limits_logged_events(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "loglathe"):
        events_df = log_files.show_line_events(
            spark, write_files(folder, {"a.log": b"hello world\n" * 9}), max_logged=2
        )
    assert (caplog.text.count("hello world"), events_df.count()) == (2, 9)


def test_words_never_span_files(spark, folder, output):
    counts_df = log_files.count_words(
        spark,
        write_files(folder, {"a": b"x\\t X\tx\\t\r\nen", "_b": b"d \xff"}),
        output,
    )
    assert_rows_equal(counts_df, [("x\\t", 2), ("X", 1), ("en", 1), ("d", 1), ("�", 1)])


def test_spooled_files_are_ingested_once_and_marked_completed(
    spark, folder, output, progress
):
    def ingest() -> None:
        log_files.ingest_spool_folder(spark, str(folder), output, progress)

    write_files(
        folder, {"_a.log": b"one\ntwo", "empty.log": b"", "old.log.COMPLETED": b"old\n"}
    )
    crash_before_commit(ingest)
    write_files(folder, {"_a.log": b"same name again\n"})
    ingest()
    ingest()
    events_df = BatchTable(spark, output).read().select(get_header("file"), "body")
    assert_rows_equal(
        events_df,
        [("_a.log", b"one"), ("_a.log", b"two"), ("_a.log", b"same name again")],
    )
    expected_names = [
        "_a.log.1.COMPLETED",
        "_a.log.COMPLETED",
        "empty.log.COMPLETED",
        "old.log.COMPLETED",
    ]
    assert sorted(path.name for path in folder.iterdir()) == expected_names


def test_partial_line_is_not_emitted_until_newline(spark, folder, output, progress):
    write_files(folder, {"a.log": b"one\ncaf\xc3", "ignored.txt": b"no\n"})
    tailing.tail_logs(spark, str(folder), output, progress, "*.log")
    assert_rows_equal(spark.read.parquet(output), [("a.log", 0, b"one")])
    append(folder / "a.log", b"\xa9\nopen")
    tailing.tail_logs(spark, str(folder), output, progress, "*.log")
    assert_rows_equal(
        spark.read.parquet(output),
        [("a.log", 0, b"one"), ("a.log", 4, "café".encode())],
    )


def test_tailing_handles_rotation_and_truncation(spark, folder, output, progress):
    def tail() -> None:
        tailing.tail_rotating_logs(spark, str(folder), output, progress)

    names = ["grows.log", "rotates.log", "retired.log", "shrinks.log", "replaced.log"]
    write_files(folder, dict.fromkeys(names, b"one\ntw"))
    tail()
    for name in names[:3]:
        append(folder / name, b"o\nend")
    for name in names[1:3]:
        (folder / name).rename(folder / f"{name}.1")
    write_files(
        folder,
        {
            "rotates.log": b"new\n",
            "shrinks.log": b"new\n",
            "replaced.log": b"new and longer\n",
        },
    )
    crash_before_commit(tail)
    append(folder / "shrinks.log", b"more\n")
    tail()

    assert_rows_equal(
        BatchTable(spark, output).read(),
        [
            *((name, 0, 0, b"one", None) for name in names),
            *((name, 0, 4, b"two", None) for name in names[:3]),
            *((name, 0, 8, b"end", None) for name in names[1:3]),
            *((name, 0, 6, None, "truncated or replaced") for name in names[3:]),
            ("rotates.log", 1, 0, b"new", None),
            ("shrinks.log", 1, 0, b"new", None),
            ("shrinks.log", 1, 4, b"more", None),
            ("replaced.log", 1, 0, b"new and longer", None),
        ],
    )


def test_tailing_reads_all_unread_log_generations(spark, folder, output, progress):
    def rotate(name: str, appended: bytes) -> None:
        append(folder / name, appended)
        for dst_suffix, src_suffix in ((".3", ".2"), (".2", ".1"), (".1", "")):
            if (folder / f"{name}{src_suffix}").exists():
                (folder / f"{name}{src_suffix}").rename(folder / f"{name}{dst_suffix}")
        (folder / name).touch()

    write_files(
        folder, {"empty.log": b"", "twice.log": b"same\n", "other.logger": b"no\n"}
    )
    tailing.tail_rotating_logs(spark, str(folder), output, progress)
    for name, appended in [
        ("empty.log", b"e0"),
        ("born.log", b"b0\n"),
        ("twice.log", b""),
        ("twice.log", b"same\n"),
    ]:
        rotate(name, appended)
    tailing.tail_rotating_logs(spark, str(folder), output, progress)
    rotate("empty.log", b"e1\n")
    append(folder / "born.log.1", b"late\n")
    append(folder / "twice.log", b"t2\n")
    tailing.tail_rotating_logs(spark, str(folder), output, progress)

    expected = [
        ("empty.log", 0, b"e0"),
        ("empty.log", 1, b"e1"),
        ("born.log", 0, b"b0"),
        ("born.log", 0, b"late"),
    ]
    expected += [
        ("twice.log", 0, b"same"),
        ("twice.log", 1, b"same"),
        ("twice.log", 2, b"t2"),
    ]
    assert_rows_equal(
        BatchTable(spark, output).read().select("log_name", "generation", "line"),
        expected,
    )


def test_full_comparison_detects_replaced_file_with_same_prefix_and_suffix(
    spark, folder, output, progress
):
    for middle in (b"old", b"new"):
        write_files(
            folder, {"a.log": b"\n".join([b"x" * 5000, middle, b"x" * 5000, b""])}
        )
        tailing.tail_rotating_logs(spark, str(folder), output, progress, mark_bytes=0)
    actual_df = (
        BatchTable(spark, output).read().filter("length(line) = 3 OR gap IS NOT NULL")
    )
    assert_rows_equal(
        actual_df.select("generation", "line"), [(0, b"old"), (0, None), (1, b"new")]
    )


@pytest.mark.parametrize(
    "pace, sizes",
    [(Pace(max_files=1), [1] * 5), (Pace(max_bytes=25), [2, 2, 1]), (Pace(), [5])],
)
def test_watch_folder_respects_trigger_limits(spark, folder, progress, pace, sizes):
    batches = []
    path = write_files(folder, {f"{i * 37}.log": b"ten bytes\n" for i in range(5)})
    changes_df = watch_folder(spark, path, progress, pace=pace).select(
        spark_partition_id()
    )
    for_each_batch(
        changes_df,
        lambda batch: batches.append(rows_of(batch.rows)),
        progress,
        pace,
        stepwise=True,
    )
    assert list(map(len, batches)) == sizes
    assert len(batches) > 1 or len(set(batches[0])) > 1


def test_raw_syslog_files_are_partitioned_by_route_and_event_time(
    spark, folder, output, progress
):
    def ingest() -> None:
        log_landing.land_log_files(
            spark, str(folder), output, progress, "syslog", 2025, pace=Pace(max_files=1)
        )

    write_files(
        folder,
        {
            "a": b"<11>Jun  9 00:10:01 web shop[7]: failed\n<11>Feb 30 00:00:00 web x",
            "b.COMPLETED": b"no",
        },
    )
    crash_before_commit(ingest)
    write_files(folder, {"c": b"<14>Jun  9 00:00:00 web no tag\n"})
    ingest()
    expected = [
        ("a", 1, at(601), "ERROR", "shop", "failed", "alerts", "20250609T001000Z"),
        ("a", 2, None, None, None, "<11>Feb 30 00:00:00 web x", "unparsed", "none"),
        ("c", 1, at(0), "INFO", None, "no tag", "default", "20250609T000000Z"),
    ]
    assert_rows_equal(log_landing.landed_table(spark, output).read(), expected)
    assert Path(output, "route=alerts", "bucket=20250609T001000Z").is_dir()


def test_archive_contains_all_files_range_partitioned_by_name(spark, folder, output):
    contents = {**FILE_CONTENTS, **{f"{i:03}.log": bytes([i]) * 100 for i in range(60)}}
    archiving.pack_small_files(
        spark, write_files(folder, contents), output, target_bytes=2000
    )
    entries_df = archiving.read_archive(spark, output)
    assert_rows_equal(entries_df.select("file_name", "content"), list(contents.items()))
    archive_files = [
        archive_file
        for _, archive_file in sorted(
            rows_of(entries_df.select("file_name", "archive_file"))
        )
    ]
    assert archive_files == sorted(archive_files) and len(set(archive_files)) == 4
    assert archiving.fetch_file(spark, output, "_hidden.log") == contents["_hidden.log"]
    with pytest.raises(FileNotFoundError):
        archiving.fetch_file(spark, output, "absent.log")


def test_incomplete_archive_is_not_published(spark, folder, output, monkeypatch):
    original_read = archiving.read_contents
    monkeypatch.setattr(
        archiving,
        "read_contents",
        lambda files_df, path: original_read(files_df.filter("file_name <> 'b'"), path),
    )
    with pytest.raises(RuntimeError, match="missing from the archive"):
        archiving.pack_small_files(
            spark, write_files(folder, {"a": b"1", "b": b""}), output
        )
    with pytest.raises(FileNotFoundError):
        archiving.read_archive(spark, output)


def test_blob_ingestion_is_lossless_and_incremental(spark, folder, output, tmp_path):
    posts_path = write_table(
        tmp_path / "posts.parquet",
        "http_posts",
        [(1, 5, at(0), "image/png"), (2, 5, at(0), None)],
    )
    for new_files in ({"1.bin": b"\x00\n\xff"}, {}, {"2.gz": b"", "stray": b"kept"}):
        uploads.ingest_blobs(spark, write_files(folder, new_files), posts_path, output)
    events_df = (
        BatchTable(spark, output)
        .read()
        .select("post_id", get_header("content_type"), "body")
    )
    assert_rows_equal(
        events_df,
        [(1, "image/png", b"\x00\n\xff"), (2, None, b""), (None, None, b"kept")],
    )


def test_verify_checksums_reports_corrupt_and_missing_files(spark, odd_dir, output):
    log_files.verify_checksums(spark, f"{odd_dir}/spool_files.parquet", output)
    damaged_df = spark.read.parquet(f"{output}/damaged").select("file_name", "verdict")
    assert_rows_equal(
        damaged_df,
        [
            (".dot.log", "corrupt"),
            ("日志 (copy).LOG", "corrupt"),
            ("lost.log", "missing"),
        ],
    )


def test_sequence_files_use_standard_key_and_value_classes(spark, output):
    write_sequence_files(
        spark.range(1, numPartitions=1).withColumn("value", lit(b"")),
        "id",
        "value",
        output,
    )
    (part_file,) = Path(output).glob("part-*")
    assert part_file.read_bytes().startswith(
        b'SEQ\x06\x19org.apache.hadoop.io.Text"org.apache.hadoop.io.BytesWritable'
    )
