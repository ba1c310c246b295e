"""Column expressions and scalar functions shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column
