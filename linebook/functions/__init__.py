"""Column expressions: dates, row keys, call fields, text fields and the packed-day format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a value to a Column, treating strings as column names like Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
