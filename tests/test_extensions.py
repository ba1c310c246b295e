"""Test user-defined functions, custom aggregations, side effects and connectors."""

from itertools import count
from operator import mul
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, raise_error, when

from loglathe.operators import user_functions
from loglathe.operators.user_functions import (
    Combiner,
    combine_by_key,
    make_partition_visitor,
    generate_rows,
    map_partitions,
    map_values,
)
from loglathe.sinks.inspection import write_noop
from loglathe.sources import record_files
from loglathe.storage.paths import SharedPath
from loglathe.streaming.flow import read_stream, running
from tests.comparing import assert_rows_equal


def test_setup_runs_once_per_partition(spark):
    def setup():
        call_counter = count(1)
        return lambda _: next(call_counter)

    numbered_df = spark.range(50_000, numPartitions=2).select(
        map_values("id", setup, "long").alias("call")
    )
    assert_rows_equal(
        numbered_df.agg(F.max("call"), count_if(col("call") == 1)), [(25_000, 2)]
    )


def test_generator_yields_zero_or_more_rows(spark):
    generated_df = generate_rows(
        spark.range(3),
        "id",
        lambda n: ((i, "x" * i) for i in range(n)),
        "i int, text string",
    )
    assert_rows_equal(generated_df, [(1, 0, ""), (2, 0, ""), (2, 1, "x")])


def test_partial_aggregates_merge_across_partitions_and_flushes(spark, monkeypatch):
    monkeypatch.setattr(user_functions, "MAX_OPEN_KEYS", 2)
    count_distinct = Combiner(
        set,
        lambda acc, value: acc | {value},
        set.union,
        lambda acc: (len(acc),),
        "values long",
    )
    id_col = col("id")
    df = spark.range(30_000, numPartitions=2).select(
        nullif(id_col % 3, lit(0)).alias("key"),
        when(id_col % 3 != 2, id_col % 30).alias("value"),
    )
    assert_rows_equal(
        combine_by_key(df, ["key"], "value", count_distinct),
        [(None, 10), (1, 10), (2, 0)],
    )


def test_combine_without_keys_returns_global_aggregate(spark):
    product = Combiner(lambda: 1, mul, mul, lambda acc: (acc,), "product long")
    assert_rows_equal(
        combine_by_key(spark.range(1, 11, numPartitions=3), [], "id", product),
        [(3_628_800,)],
    )


def test_map_partitions_passes_partition_id_and_rows(spark):
    def describe_partition(partition_id, rows):
        yield {"slice_no": partition_id, "ids": [row["id"] for row in rows]}

    result_df = map_partitions(
        spark.range(4, numPartitions=2),
        describe_partition,
        "slice_no int, ids array<long>",
    )
    assert_rows_equal(result_df, [(0, [0, 1]), (1, [2, 3])])


def test_noop_write_visits_and_counts_every_row(spark):
    id_sum = spark.sparkContext.accumulator(0)
    metrics = write_noop(
        spark.range(100),
        make_partition_visitor(lambda row: id_sum.add(row["id"])),
        rows=F.count("*"),
    )
    assert (metrics, id_sum.value) == ({"rows": 100}, 4950)


def test_metrics_are_complete_when_visitor_stops_early(spark):
    assert write_noop(
        spark.range(50_000, numPartitions=1), lambda rows: None, rows=F.count("*")
    ) == {"rows": 50_000}


def test_reader_ignores_uncommitted_files_from_failed_write(spark, output):
    record_files.write_records(spark.range(4, numPartitions=2), output)
    failing_col = (
        when(col("id") < 25_000, col("id"))
        .otherwise(raise_error("made-up failure"))
        .alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        record_files.write_records(
            spark.range(30_000, numPartitions=1).select(failing_col), output
        )
    (Path(output) / "unfinished.records").write_bytes(b"half a file")

    committed_df = record_files.read_records(spark, output)
    assert_rows_equal(committed_df, [(0,), (1,), (2,), (3,)])
    assert committed_df.rdd.getNumPartitions() == 2


def test_two_streams_can_write_record_files_to_same_directory(
    spark, inbox, output, progress
):
    inbox.drop("kv_snapshot", [("a", None), ("b", "")])
    output_dir = SharedPath(spark, output)
    output_dir.make_folder()
    record_files.register(spark)
    stream_df = read_stream(spark, inbox.path, "entry_key string, entry_value string")
    for checkpoint_name in ("one", "two", "two"):
        writer = stream_df.writeStream.format("record_files").option(
            "folder", output_dir.uri
        )
        with running(spark, writer, f"{progress}/{checkpoint_name}") as query:
            query.awaitTermination()
    assert_rows_equal(
        record_files.read_records(spark, output), [("a", None), ("b", "")] * 2
    )
