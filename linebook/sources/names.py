"""Resolve table names, such as `phone` or `billing.phone`, to directories.

A table's directory is under its database location, so sessions that share only the warehouse resolve the same path.
"""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

_TABLE_NAME_PATTERN = re.compile(r"(?:(\w+)\.)?(\w+)", re.ASCII)

# Prevents a keyed table's directory and catalog entry from colliding with a plain Spark table of the same name.
_PREFIX = "keyed_"


def catalog_entry(spark: SparkSession, table: str) -> tuple[str, str] | None:
    """Return the (database, name) of the catalog entry that owns a named table's directory, or None for a path."""
    match = _TABLE_NAME_PATTERN.fullmatch(table) if isinstance(table, str) else None
    if not match or match[1] and not spark.catalog.databaseExists(match[1]):
        return None
    return match[1] or spark.catalog.currentDatabase(), _PREFIX + match[2].lower()


def resolve_table_folder(spark: SparkSession, table: str) -> str | None:
    """Return a named table's directory, whether or not it exists, or None for a path."""
    if entry := catalog_entry(spark, table):
        return f"{unquote(spark.catalog.getDatabase(entry[0]).locationUri).rstrip('/')}/{entry[1]}"
    return None
