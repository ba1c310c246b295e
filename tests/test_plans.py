"""Tests for partitioning, caching, checkpointing and the physical plans that reports rely on at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from loglathe.plans.inspection import physical_plan
from loglathe.plans.layout import cluster_for_write, resize_partitions, spread
from loglathe.plans.reuse import checkpointed, materialized, persisted
from loglathe.plans.settings import get_parallelism, session_settings
from loglathe.queries import (
    extensions,
    joins,
    orders,
    sampling,
    search,
    skew,
    topics,
    totals,
)
from loglathe.schemas import table_path
from loglathe.search.postings import build_postings
from loglathe.storage.workspace import get_shared_folder
from tests.comparing import assert_rows_equal


def count_shuffles(df) -> int:
    return len(re.findall(r"\(\d+\) Exchange", physical_plan(df)))


@pytest.mark.parametrize(
    ("current", "wanted", "expected"), [(4, 16, 1), (1000, 100, 0), (1000, 1, 1)]
)
def test_resize_avoids_shuffle_only_for_moderate_partition_reduction(
    spark, current, wanted, expected
):
    assert (
        count_shuffles(
            resize_partitions(spark.range(5000, numPartitions=current), wanted)
        )
        == expected
    )


def test_spread_repartitions_only_small_inputs(spark):
    assert (
        count_shuffles(spread(spark.range(10))),
        count_shuffles(spread(spark.range(10**12))),
    ) == (1, 0)


def test_build_postings_does_not_shuffle_large_corpus(spark):
    documents = spark.range(10**12).select("id", col("id").cast("string").alias("text"))
    assert count_shuffles(build_postings(documents, "id", "text")) == 0


def test_join_task_count_scales_with_table_size(spark, tmp_path: Path, no_broadcast):
    def measure_max_stage_tasks(count: int) -> int:
        data_dir = str(tmp_path / str(count))
        lineitem_exprs = [
            "id div 4 l_orderkey",
            "id % 2 l_partkey",
            "double(id) l_extendedprice",
            "0.5d l_discount",
        ]
        tables = {
            "lineitem": spark.range(count).selectExpr(*lineitem_exprs),
            "orders": spark.range(count // 4).selectExpr(
                "id o_orderkey", "timestamp_ntz'2024-05-01' o_orderdate"
            ),
            "part": spark.range(2).selectExpr("id p_partkey", "'plain' p_brand"),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(table_path(data_dir, name))
        sc = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", data_dir)
        try:
            result = joins.large_table_join(spark, data_dir)
            assert_rows_equal(
                result, [(2024, "plain", count, count // 4, sum(range(count)) / 2)]
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        stages = (
            stage
            for job in tracker.getJobIdsForGroup(data_dir)
            for stage in tracker.getJobInfo(job).stageIds
        )
        return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        small, large = (
            measure_max_stage_tasks(row_count * get_parallelism(spark))
            for row_count in (2000, 20000)
        )
    assert large > 4 * small
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_output_partition_is_split_across_write_tasks(spark):
    df = spark.range(6400, numPartitions=64).withColumn("folder", col("id") * 0)
    assert (
        cluster_for_write(df, ["folder"])
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )


def test_cache_is_released_even_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), persisted(spark.range(5)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize("save", [checkpointed, materialized])
def test_saving_truncates_lineage_and_writes_to_checkpoint_dir(spark, save):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    saved_df = save(spark.range(4).groupBy((col("id") % 2).alias("parity")).count())
    assert_rows_equal(saved_df, [(0, 2), (1, 2)])
    assert "Aggregate" not in physical_plan(saved_df)
    assert set(checkpoint_dir.glob("*/*")) - existing_paths


def test_cluster_session_requires_checkpoint_dir():
    class FakeClusterSession:
        conf, master = {}, "yarn"
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(FakeClusterSession())


def test_session_settings_are_restored(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    with session_settings(spark, dict.fromkeys(conf_keys, "3")):
        assert [spark.conf.get(key) for key in conf_keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in conf_keys] == ["8", None]


@pytest.mark.parametrize(
    ("report", "feature"),
    [
        (totals.top_three_per_key, "row_number(), 3, Partial"),
        (orders.flash_sale_allocation, "row_number(), 1000, Partial"),
        (totals.global_totals, "ReadSchema: struct<quantity:int,amount:decimal(12,2)>"),
        (search.keyword_search_top, "TakeOrderedAndProject"),
        (search.generate_document_ids, "ReadSchema: struct<page_id:bigint,url:string>"),
        (extensions.user_function_map, "EqualTo(topic,user_log)"),
        (skew.hot_key_aggregate, "partial_count"),
    ],
)
def test_plan_contains_expected_optimization(spark, sample_dir, report, feature):
    assert feature in physical_plan(report(spark, sample_dir))


@pytest.mark.parametrize(
    "report",
    [joins.small_table_lookup, sampling.fraction_sample, extensions.user_function_map],
)
def test_plan_has_no_shuffle(spark, sample_dir, report):
    assert count_shuffles(report(spark, sample_dir)) == 0


@pytest.mark.parametrize(
    "report", [skew.key_skew_report, topics.offset_segment_lookup, topics.consumer_lag]
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, sample_dir, report):
    assert not re.search(
        "CartesianProduct|NestedLoop", physical_plan(report(spark, sample_dir))
    )


@pytest.mark.parametrize("report", [search.keyword_search_top, search.phrase_search])
def test_full_scan_search_tokenizes_once_without_aggregation(spark, sample_dir, report):
    plan = physical_plan(report(spark, sample_dir))
    assert "Aggregate" not in plan and plan.count("regexp_extract_all") == 1


def test_running_totals_deduplicate_their_source_once(spark, sample_dir):
    assert "order_requests" not in physical_plan(
        totals.running_totals(spark, sample_dir)
    )
