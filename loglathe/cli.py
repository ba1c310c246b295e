"""Command-line interface that exposes each job as a subcommand, with options derived from its signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from loglathe import queries
from loglathe.jobs import (
    archiving,
    closed_windows,
    collection,
    flash_sale,
    hosts,
    indexing,
    key_value,
    log_files,
    log_landing,
    log_reports,
    messaging,
    orders,
    quarantine,
    relays,
    severity,
    syslog,
    table_upkeep,
    tailing,
    templates,
    uploads,
)
from loglathe.session import build_session
from loglathe.sinks.files import write_files
from loglathe.sources.sequence import land_sequence
from loglathe.streaming.flow import Pace


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``loglathe.queries`` functions that require only ``spark`` and ``data_dir``, by name."""
    reports = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                reports[name] = function
    return dict(sorted(reports.items()))


def report(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in report on a directory of raw tables."""
    reports = discover_reports()
    if name not in reports:
        raise SystemExit(
            f"there is no report {name!r}; choose from {', '.join(reports)}"
        )
    return reports[name](spark, data_dir)


COMMANDS = [
    syslog.ingest_syslog,
    syslog.show_syslog,
    syslog.land_in_time_buckets,
    syslog.write_rolling_files,
    syslog.route_syslog,
    syslog.copy_syslog,
    syslog.deliver_with_failover,
    syslog.drop_resent_lines,
    syslog.keep_window_stats,
    syslog.keep_active_senders,
    uploads.ingest_json_posts,
    uploads.ingest_blobs,
    collection.gather_events,
    collection.refine_events,
    land_sequence,
    log_files.show_line_events,
    log_files.ingest_spool_folder,
    log_files.count_words,
    log_files.verify_checksums,
    log_landing.land_log_files,
    tailing.tail_logs,
    tailing.tail_rotating_logs,
    archiving.pack_small_files,
    log_reports.report_on_lines,
    severity.learn_severity,
    severity.predict_severity,
    templates.discover_templates,
    messaging.publish_syslog,
    messaging.publish_commands,
    messaging.consume_topic,
    messaging.report_lag,
    messaging.consume_as_group,
    messaging.drop_resent_messages,
    messaging.catch_up,
    messaging.alert_late_deliveries,
    messaging.apply_retention,
    closed_windows.keep_closed_windows,
    quarantine.load_requests,
    quarantine.replay_quarantine,
    indexing.build_document_index,
    indexing.search_index,
    indexing.build_host_index,
    indexing.follow_document_updates,
    indexing.index_user_logs,
    indexing.search_user_logs,
    indexing.flatten_json_messages,
    hosts.keep_latest_status,
    hosts.keep_live_periods,
    hosts.watch_host_states,
    relays.trace_relays,
    orders.store_orders,
    orders.deduct_stock,
    flash_sale.settle_flash_sale,
    orders.report_revenue,
    orders.export_daily_totals,
    key_value.rewrite_command_log,
    key_value.merge_edits,
    table_upkeep.load_table,
    table_upkeep.update_rows,
    table_upkeep.delete_rows,
    table_upkeep.alter_table,
    table_upkeep.add_check,
    table_upkeep.add_reference,
    table_upkeep.check_table,
    table_upkeep.compact_table,
    table_upkeep.snapshot_table,
    table_upkeep.restore_table,
    table_upkeep.list_expired,
    report,
]


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTION_TYPES = {str: str, int: int, datetime: _instant}


def _add_rate_limit_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("pace")
    group.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping when done",
    )
    group.add_argument(
        "--every", default=Pace.every, help="time between batches with --follow"
    )
    group.add_argument(
        "--max-bytes", type=int, default=Pace.max_bytes, help="input per batch"
    )
    group.add_argument(
        "--max-files", type=int, help="files per batch, in place of --max-bytes"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loglathe", description="Spark jobs for logs, topics, indexes and tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in signature.parameters.values():
            param_type = next(
                iter(get_args(parameter.annotation)), parameter.annotation
            )
            option = "--" + parameter.name.replace("_", "-")
            if param_type is Pace:
                _add_rate_limit_options(subparser)
            elif param_type in OPTION_TYPES and parameter.default is parameter.empty:
                subparser.add_argument(
                    option, type=OPTION_TYPES[param_type], required=True
                )
            elif param_type in OPTION_TYPES:
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                subparser.add_argument(
                    option,
                    type=OPTION_TYPES[param_type],
                    default=parameter.default,
                    help=help_text,
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to",
                help="write the result as Parquet instead of showing its first rows",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    if "follow" in options:
        options["pace"] = Pace(
            **{name: options.pop(name) for name in inspect.signature(Pace).parameters}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loglathe").setLevel(logging.INFO)
    result = job(
        SparkSession.getActiveSession() or build_session(f"loglathe {job.__name__}"),
        **options,
    )
    if save_to:
        write_files(result, save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)
    elif result is not None:
        print(result)
