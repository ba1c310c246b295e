"""Tests for reports without a single exact expected result: samples, approximations, data layouts and models."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest
import regex

from loglathe.queries import (
    layout,
    log_analysis,
    log_flows,
    sampling,
    skew,
    sql,
    topics,
)
from tests.comparing import assert_matches_sql_result, rows_of, run_sql


@pytest.fixture(params=["larger_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_expected_rows(statement: str, data_dir: str) -> list[tuple]:
    return rows_of(run_sql(statement, data_dir))


def sampling_tolerance(row_count: int) -> float:
    """Return a tolerance of more than six standard deviations for the size of a 10% sample."""
    return 2 * math.sqrt(row_count) + 3


def test_fraction_sample_takes_ten_percent_of_each_group(spark, data_dir):
    group_by_read_id = dict(
        get_expected_rows("SELECT read_id, group_name FROM consumer_reads", data_dir)
    )
    sampled = rows_of(sampling.fraction_sample(spark, data_dir))
    assert len({row[:2] for row in sampled}) == len(sampled)
    assert all(group_by_read_id[read_id] == group for _, read_id, group, _ in sampled)
    assert all(draw_count == 1 for mode, *_, draw_count in sampled if mode == "without")
    assert len(group_by_read_id) < 5000 or any(
        draw_count > 1 for *_, draw_count in sampled
    )
    for mode in ("without", "with"):
        for group, row_count in Counter(group_by_read_id.values()).items():
            total = sum(row[3] for row in sampled if (row[0], row[2]) == (mode, group))
            assert abs(total - row_count / 10) <= sampling_tolerance(row_count)


def test_fixed_size_sample_returns_500_draws(spark, data_dir):
    group_by_read_id = dict(
        get_expected_rows("SELECT read_id, group_name FROM consumer_reads", data_dir)
    )
    sampled = rows_of(sampling.fixed_size_sample(spark, data_dir))
    assert len({row[:2] for row in sampled}) == len(sampled)
    assert [row[3] for row in sampled if row[0] == "without"] == [1] * min(
        500, len(group_by_read_id)
    )
    assert sum(row[3] for row in sampled if row[0] == "with") == (
        500 if group_by_read_id else 0
    )
    for group, row_count in Counter(group_by_read_id.values()).items():
        fraction = sum(row[3] for row in sampled if row[2] == group) / sum(
            row[3] for row in sampled
        )
        assert fraction == pytest.approx(row_count / len(group_by_read_id), abs=0.08)


def test_hot_key_sample_finds_all_hot_hosts(spark, data_dir):
    counts = dict(
        get_expected_rows(
            "SELECT host_id, count(*) FROM syslog_lines GROUP BY ALL", data_dir
        )
    )
    ranking = sorted(rows_of(skew.hot_key_sample(spark, data_dir)))
    assert [row[0] for row in ranking] == list(range(1, len(ranking) + 1))
    assert ranking == sorted(
        ranking, key=lambda row: (-row[2], row[1] is not None, row[1])
    )
    for _, host, sampled_count in ranking:
        row_count = counts.pop(host)
        assert abs(sampled_count - row_count / 10) <= sampling_tolerance(row_count)
    cutoff = ranking[9][2] if len(ranking) == 10 else 0
    assert all(
        row_count / 10 - sampling_tolerance(row_count) <= cutoff
        for row_count in counts.values()
    )


def test_approx_active_senders_is_close_to_exact_count(spark, data_dir):
    query = f"SELECT {sql.bucket('received_at')}, count(*), count(DISTINCT host_id) FROM syslog_lines GROUP BY ALL"
    estimates = sorted(rows_of(log_analysis.approx_active_senders(spark, data_dir)))
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.03))
        for row in sorted(get_expected_rows(query, data_dir))
    ]
    assert estimates == expected


def test_approx_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_sql = """
        SELECT group_name, topic, list_sort(list(epoch_us(read_at) - epoch_us(produced_at)))
        FROM consumer_reads JOIN topic_messages USING (topic, partition_id, msg_offset) GROUP BY ALL
    """
    actual = sorted(rows_of(topics.approx_delivery_delay_quantiles(spark, data_dir)))
    for row, (group, topic, delays) in zip(
        actual, sorted(get_expected_rows(delays_sql, data_dir)), strict=True
    ):
        assert row[:4] == (group, topic, len(delays), delays[-1])
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99)):
            ranks = [
                rank for rank, delay in enumerate(delays, start=1) if delay == estimate
            ]
            assert (
                min(abs(rank - quantile * len(delays)) for rank in ranks)
                <= 0.001 * len(delays) + 1
            )


def test_resizing_partitions_preserves_rows(spark, data_dir):
    ((row_count, line_bytes),) = get_expected_rows(
        f"SELECT count(*), {sql.LINE_BYTES} FROM syslog_lines WHERE {sql.PRIORITY} % 8 <= 3",
        data_dir,
    )
    cases = sorted(rows_of(layout.filter_and_resize(spark, data_dir)))
    assert [case[:4] for case in cases] == [
        (*sizes, row_count, line_bytes) for sizes in sorted(layout.RESIZE_CASES)
    ]
    assert all(
        min(row_count, 1) <= non_empty <= min(row_count, target)
        for _, target, _, _, non_empty in cases
    )
    scaled_up_partitions, _, scaled_down_partitions = (case[4] for case in cases)
    assert row_count < 1000 or (
        scaled_up_partitions > 100 and scaled_down_partitions > 1
    )


def test_each_key_is_in_one_sorted_partition(spark, data_dir):
    result = layout.distribute_and_sort_by_key(spark, data_dir)
    source_sql = "SELECT read_id, topic, partition_id, msg_offset FROM consumer_reads"
    assert_matches_sql_result(result.drop("slice_no", "place"), source_sql, data_dir)
    rows = sorted(rows_of(result), key=lambda row: row[4:])
    assert len({row[1:3] for row in rows}) == len({(*row[1:3], row[4]) for row in rows})
    assert not rows or len({row[4] for row in rows}) > 1
    for _, partition_rows in groupby(rows, key=lambda row: row[4]):
        partition_rows = list(partition_rows)
        assert [row[5] for row in partition_rows] == list(
            range(1, len(partition_rows) + 1)
        )
        assert partition_rows == sorted(
            partition_rows, key=lambda row: (*row[1:4], row[0])
        )


def test_sorted_export_is_globally_ordered_with_balanced_files(spark, data_dir):
    result = layout.range_sorted_export(spark, data_dir)
    ranked_sql = f"""
        SELECT request_id, amount, row_number() OVER (ORDER BY amount DESC NULLS LAST, request_id) AS place
        FROM {sql.DISTINCT_REQUESTS}
    """
    assert_matches_sql_result(result.drop("file_no"), ranked_sql, data_dir)
    file_numbers = [
        file_no for _, file_no in sorted(rows_of(result.select("place", "file_no")))
    ]
    assert file_numbers == sorted(file_numbers) and file_numbers[:1] in ([], [0])
    assert all(
        row_count <= len(file_numbers) / 4
        for row_count in Counter(file_numbers).values()
    )


def test_dedup_stream_keeps_one_source_row_per_message_id(spark, data_dir):
    query = "SELECT message_id, topic, partition_id, msg_offset, octet_length(msg_value) FROM topic_messages"
    source = get_expected_rows(query, data_dir)
    deduplicated = rows_of(topics.message_dedup_stream(spark, data_dir))
    assert set(deduplicated) <= set(source)
    assert sorted(row[0] for row in deduplicated) == sorted({row[0] for row in source})


def test_catch_up_delivers_backlog_in_order_within_batch_limit(spark, data_dir):
    backlog_sql = f"""
        SELECT topic, partition_id, msg_offset, message_id FROM topic_messages
        LEFT JOIN (FROM {topics.GROUP_PROGRESS_SQL} WHERE group_name = 'archiver') USING (topic, partition_id)
        WHERE committed IS NULL OR msg_offset > committed
    """
    result = topics.throttled_backlog_catch_up(spark, data_dir)
    assert_matches_sql_result(result.drop("batch_no"), backlog_sql, data_dir)
    rows = sorted(rows_of(result))
    assert rows == sorted(rows, key=lambda row: (*row[:2], row[4], row[2]))
    assert all(
        size <= math.ceil(len(rows) / 4)
        for size in Counter(row[4] for row in rows).values()
    )


def test_failover_delivers_all_rows_using_primary_and_backup(spark, data_dir):
    result = log_flows.failover_delivery(spark, data_dir)
    lines_sql = f"SELECT line_id, {sql.to_utc('received_at')} AS received_at, line FROM syslog_lines"
    assert_matches_sql_result(result.drop("was_parked"), lines_sql, data_dir)
    assert {row[3] for row in rows_of(result)} in (set(), {True, False})


def train_reference_naive_bayes(training_data: list[tuple[int, str]]):
    """Train a pure Python naive Bayes classifier as a reference for the Spark implementation."""
    label_counts = Counter(label for label, _ in training_data)
    word_counts = defaultdict(Counter)
    for label, text in training_data:
        word_counts[label].update(regex.findall(r"\p{L}+", text.lower()))
    vocabulary = set().union(*word_counts.values())

    def log_score(label: int, text: str) -> float:
        tokens = [
            word
            for word in regex.findall(r"\p{L}+", text.lower())
            if word in vocabulary
        ]
        total = word_counts[label].total() + len(vocabulary)
        return math.log(label_counts[label]) + sum(
            math.log((word_counts[label][word] + 1) / total) for word in tokens
        )

    return lambda text: max(
        sorted(label_counts), key=lambda label: log_score(label, text), default=0
    )


def test_severity_predictions_match_reference_naive_bayes(spark, data_dir):
    labelled_sql = f"""
        SELECT line_id, {sql.PRIORITY} % 8 AS actual, if(actual IS NULL, line, substr(line, strpos(line, '>') + 1))
        FROM {sql.DISTINCT_LINES} WHERE line IS NOT NULL
    """
    lines = get_expected_rows(labelled_sql, data_dir)
    classify = train_reference_naive_bayes(
        [row[1:] for row in lines if row[1] is not None and row[0] % 5]
    )
    expected = [
        (*row[:2], classify(row[2]))
        for row in lines
        if row[1] is None or row[0] % 5 == 0
    ]
    assert sorted(rows_of(log_analysis.severity_prediction(spark, data_dir))) == sorted(
        expected
    )


def test_every_line_is_assigned_a_matching_template(spark, data_dir):
    lines = dict(
        get_expected_rows(
            f"SELECT line_id, coalesce(line, '') FROM {sql.DISTINCT_LINES}", data_dir
        )
    )
    assignments = rows_of(log_analysis.log_template_discovery(spark, data_dir))
    assert sorted(row[0] for row in assignments) == sorted(lines)
    assert len({row[1] for row in assignments}) == len({row[2] for row in assignments})
    for line_id, _, template in assignments:
        remainder = lines[line_id]
        for literal in template.replace("<*>", " ").split():
            remainder = remainder[remainder.index(literal) + len(literal) :]
    if len(lines) > 10_000:
        top_templates = Counter(row[2] for row in assignments).most_common(50)
        assert sum(count for _, count in top_templates) > 0.95 * len(lines)
