"""Build multiple reports from a single parse of the log."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from loglathe.functions.syslog import facility, priority, severity
from loglathe.functions.times import utc_clock
from loglathe.operators.aggregates import aggregate_with_distinct, sum_of
from loglathe.plans.reuse import persisted
from loglathe.schemas import SCHEMAS, read_with_table_schema
from loglathe.storage.paths import SharedPath
from loglathe.tables.versioned import VersionedTable

REPORTS = ["severity", "facility", "hour"]


def load_parsed_lines(spark: SparkSession, source: str, parsed: str) -> DataFrame:
    """Incrementally update the ``parsed`` table and return its deduplicated, parsed lines.

    The table tracks which source files it has processed, so only new files are parsed and appended.
    """
    table = VersionedTable(spark, parsed)
    base_version = table.current()
    processed_files = base_version.notes.get("files", [])
    if base_version.number and not SharedPath(spark, source).exists():
        return table.read(base_version)
    new_files = sorted(
        set(read_with_table_schema(spark, source, "syslog_lines").inputFiles())
        - set(processed_files)
    )
    if new_files or not base_version.number:
        lines = spark.read.schema(SCHEMAS["syslog_lines"]).parquet(
            *map(unquote, new_files)
        )
        new_lines = lines.select(
            "line_id", "host_id", "received_at", priority("line").alias("priority")
        ).distinct()
        if base_version.number:
            new_lines = new_lines.join(table.read(base_version), "line_id", "left_anti")
        dimensions = [
            severity("priority"),
            facility("priority"),
            hour(utc_clock("received_at")),
        ]
        table.append(
            new_lines.withColumns(dict(zip(REPORTS, dimensions))),
            files=[*processed_files, *new_files],
        )
    return table.read()


def report_on_lines(spark: SparkSession, source: str, parsed: str, output: str) -> None:
    """Count lines and senders by severity, by facility and by hour of day, parsing the log only once.

    Parsed lines are stored in ``parsed`` and reused by later runs. The reports share one per-sender
    pre-aggregation, which is cached only while they are written.
    """
    with persisted(
        load_parsed_lines(spark, source, parsed).groupBy("host_id", *REPORTS).count()
    ) as counts:
        reports = (
            aggregate_with_distinct(
                counts, [name], "host_id", "senders", line_count=sum_of("count")
            ).select(
                lit(name).alias("report"),
                col(name).alias("bucket"),
                "line_count",
                "senders",
            )
            for name in REPORTS
        )
        VersionedTable(spark, output).overwrite(reduce(DataFrame.unionByName, reports))
