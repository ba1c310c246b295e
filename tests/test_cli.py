import inspect

import pytest

from loglathe.cli import COMMANDS, build_parser, main
from loglathe.tables.declared import ChangeRefused
from loglathe.tables.versioned import VersionedTable
from loglathe.topics.log import Topic
from tests.building import SECONDS_PER_DAY, at, write_table
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("job", COMMANDS, ids=lambda job: job.__name__)
def test_required_job_parameters_are_cli_options(job):
    required_params = [
        p
        for p in list(inspect.signature(job).parameters.values())[1:]
        if p.default is p.empty
    ]
    arguments = [
        f"--{parameter.name.replace('_', '-')}=20250610"
        for parameter in required_params
    ]
    options = vars(
        build_parser().parse_args([job.__name__.replace("_", "-"), *arguments])
    )
    assert options["job"] is job
    assert all(
        isinstance(options[parameter.name], parameter.annotation)
        for parameter in required_params
    )


def test_streaming_job_respects_max_files_and_prints_result(
    spark, inbox, output, progress, capsys
):
    for line_id in (1, 2):
        inbox.drop("syslog_lines", [(line_id, 1, at(0), None, "bare")])
    main(
        [
            "ingest-syslog",
            "--source",
            inbox.path,
            "--output",
            output,
            "--progress",
            progress,
            "--max-files",
            "1",
        ]
    )
    assert capsys.readouterr().out == "2\n"
    assert len(spark.read.parquet(output).inputFiles()) == 2


def test_timestamps_are_parsed_as_utc(spark, inbox, output):
    inbox.drop(
        "syslog_lines", [(1, 1, at(SECONDS_PER_DAY, -1)), (2, 1, at(SECONDS_PER_DAY))]
    )
    main(
        [
            "publish-syslog",
            "--source",
            inbox.path,
            "--log",
            output,
            "--load",
            "one",
            "--until",
            "2025-06-10",
        ]
    )
    assert_rows_equal(
        Topic(spark, output, "syslog").read().select("message_id"), [(1,)]
    )


def test_load_modify_and_restore_table(spark, inbox, output):
    inbox.drop("kv_snapshot", [("a", "1"), ("b", "2")])
    for _ in range(2):
        main(
            [
                "load-table",
                "--source",
                inbox.path,
                "--table",
                output,
                "--partition-by",
                "entry_key",
            ]
        )
    main(["compact-table", "--table", output])
    main(["snapshot-table", "--table", output, "--label", "loaded"])
    main(["delete-rows", "--table", output, "--where", "entry_value = '1'"])
    assert_rows_equal(VersionedTable(spark, output).read(), [("b", "2")] * 2)
    main(["restore-table", "--table", output, "--label", "loaded"])
    assert_rows_equal(
        VersionedTable(spark, output).read(), [("a", "1"), ("b", "2")] * 2
    )


def test_commands_enforce_stored_table_constraints(spark, tmp_path, output):
    parent_path = str(tmp_path / "parent")
    quarantine_path = str(tmp_path / "refused")
    valid_path = write_table(
        tmp_path / "good.parquet", "kv_snapshot", [("a", "1"), ("b", "2")]
    )
    mixed_path = write_table(
        tmp_path / "mixed.parquet", "kv_snapshot", [("a", "3"), ("orphan", "4")]
    )
    for table in (parent_path, output):
        main(["load-table", "--source", valid_path, "--table", table])
    main(["add-check", "--table", output, "--condition", "entry_value <> ''"])
    main(
        [
            "add-reference",
            "--table",
            output,
            "--column=entry_key",
            "--parent",
            parent_path,
            "--parent-column=entry_key",
        ]
    )
    for command in (
        [
            "update-rows",
            "--table",
            output,
            "--where",
            "true",
            "--assignments",
            """{"entry_value": "''"}""",
        ],
        ["delete-rows", "--table", parent_path, "--where", "entry_key = 'b'"],
        ["load-table", "--table", output, "--source", mixed_path],
        ["add-check", "--table", output, "--condition", "entry_key = 'a'"],
    ):
        with pytest.raises(ChangeRefused):
            main(command)
    main(
        [
            "load-table",
            "--table",
            output,
            "--source",
            mixed_path,
            "--quarantine",
            quarantine_path,
        ]
    )
    main(["alter-table", "--table", output, "--add", "seen int"])
    for table in (output, parent_path):
        main(["delete-rows", "--table", table, "--where", "entry_key = 'b'"])
    assert_rows_equal(
        VersionedTable(spark, output).read(), [("a", "1", None), ("a", "3", None)]
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("entry_key"), [("orphan",)]
    )


def test_trace_relays(spark, odd_dir, output):
    hosts_path = f"{odd_dir}/log_hosts.parquet"
    lines_path = f"{odd_dir}/syslog_lines.parquet"
    main(
        [
            "trace-relays",
            "--hosts",
            hosts_path,
            "--source",
            lines_path,
            "--output",
            output,
        ]
    )
    traced_df = spark.read.parquet(output).filter("host_id IN (3, 8, 50)")
    expected = [(3, "loop", None, 5), (8, "broken", 1, 1), (50, "delivered", 40, 40)]
    assert_rows_equal(
        traced_df.select("host_id", "status", "hops", "source_hosts"), expected
    )


def test_settle_flash_sale(spark, inbox, odd_dir, output):
    inbox.drop(
        "order_requests",
        [(i, None, 3, at(i), units) for i, units in enumerate([8, 3, 2])],
    )
    stock_path = f"{odd_dir}/stock_levels.parquet"
    main(
        [
            "settle-flash-sale",
            "--source",
            inbox.path,
            "--stock",
            stock_path,
            "--output",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/admissions").select("request_id", "place"),
        [(0, 1), (1, 2), (2, 3)],
    )
    allocations_df = spark.read.parquet(f"{output}/allocations").drop("sku_id")
    assert_rows_equal(
        allocations_df, [(0, "filled", 2), (1, "refused", None), (2, "filled", 0)]
    )


def test_build_and_search_index(spark, odd_dir, output, capsys):
    main(
        [
            "build-document-index",
            "--documents",
            f"{odd_dir}/documents.parquet",
            "--index",
            output,
        ]
    )
    main(["search-index", "--index", output, "--keywords", "QUE", "--count", "1"])
    assert "|1|3|300|1|0|" in capsys.readouterr().out.replace(" ", "")


def test_report_saves_output_and_rejects_unknown_name(spark, odd_dir, output):
    main(
        [
            "report",
            "--name",
            "small_table_lookup",
            "--data-dir",
            odd_dir,
            "--save-to",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 6
    with pytest.raises(SystemExit, match="choose from approx_active_senders"):
        main(["report", "--name", "nonsense", "--data-dir", odd_dir])
