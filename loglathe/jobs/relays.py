"""Analyze the log relay network, in which each host's agent forwards its logs to at most one other host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from loglathe.operators.chains import resolve_chains, roll_up_chains
from loglathe.schemas import read_with_table_schema
from loglathe.sinks.files import write_files

STATUS_BY_TERMINATION = {"closed": "delivered", "dangling": "broken"}


def resolve_relay_routes(hosts: DataFrame) -> DataFrame:
    """Return the ``status`` (delivered, broken or loop), ``last_host_id`` and ``hops`` of each host's route."""
    routes_df = resolve_chains(hosts, "host_id", "forwards_to").replace(
        STATUS_BY_TERMINATION, subset="ending"
    )
    return routes_df.withColumnsRenamed({"ending": "status", "last": "last_host_id"})


def compute_relay_loads(hosts: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each host's ``own_lines``, plus the ``source_hosts`` and ``total_lines`` routed through it."""
    line_counts_df = lines_df.groupBy("host_id").agg(
        count_distinct("line_id").alias("own_lines")
    )
    senders_df = (
        hosts.select("host_id", "forwards_to")
        .join(line_counts_df, "host_id", "left")
        .fillna(0, "own_lines")
    )
    loads_df = roll_up_chains(senders_df, "host_id", "forwards_to", "own_lines")
    return loads_df.withColumnsRenamed(
        {"sources": "source_hosts", "total": "total_lines"}
    )


def trace_relays(spark: SparkSession, hosts: str, source: str, output: str) -> None:
    """Write each host's route to its collector and the number of lines in ``source`` that pass through the host."""
    hosts_df = read_with_table_schema(spark, hosts, "log_hosts")
    loads_df = compute_relay_loads(
        hosts_df, read_with_table_schema(spark, source, "syslog_lines")
    )
    write_files(resolve_relay_routes(hosts_df).join(loads_df, "host_id"), output)
