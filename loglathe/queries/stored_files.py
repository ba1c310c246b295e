"""Integrity checks for the stored log files."""

from pyspark.sql import DataFrame, SparkSession

from loglathe.jobs.log_files import verify_checksums
from loglathe.schemas import table_path
from loglathe.storage.workspace import new_scratch_path


def checksum_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each stored file against the checksum recorded at write time."""
    return verify_checksums(
        spark, table_path(data_dir, "spool_files"), new_scratch_path(spark, "checksums")
    )


CHECKSUM_VERIFICATION_SQL = """
    SELECT file_name, octet_length(file_bytes) AS size_bytes,
           CASE WHEN file_bytes IS NULL THEN 'missing' WHEN written_md5 IS NULL THEN 'unchecked'
                WHEN lower(written_md5) = md5(file_bytes) THEN 'ok' ELSE 'corrupt' END AS verdict
    FROM spool_files
"""
