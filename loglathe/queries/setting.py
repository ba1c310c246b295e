"""Shared query setup: job working directories and the cutoff timestamp used to split the data."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loglathe.storage.workspace import new_scratch_path

MIDNIGHT = datetime(2025, 6, 10, tzinfo=UTC)


@dataclass(frozen=True)
class JobPaths:
    """Scratch input, output and checkpoint paths for a single job run."""

    inbox: str
    output: str
    progress: str


def create_job_paths(spark: SparkSession, job_name: str) -> JobPaths:
    root = new_scratch_path(spark, job_name)
    return JobPaths(f"{root}/inbox", f"{root}/output", f"{root}/progress")
