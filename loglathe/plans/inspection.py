"""Inspect a DataFrame's query plan and statistics without executing it."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``df.explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
