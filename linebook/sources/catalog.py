"""Create, read and drop keyed tables by name. Jobs accept a table name wherever they accept a table path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linebook.files import Location
from linebook.model import KEY, TableSpec
from linebook.operators.scans import get_row, select_family
from linebook.operators.skew import salted_join
from linebook.sources.names import catalog_entry, resolve_table_folder
from linebook.sources.table import StoredTable, read_table
from linebook.sources.versions import Version


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database that stores its table data under `location`, unless it already exists."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{escaped_location}'",
        {"name": name},
    )


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table and return whether it existed.

    Spark deletes the data of tables registered in its catalog. Any other table (referenced by path, or created in
    a catalog that did not outlive its session) is logically deleted, and its files are left to the retention policy.
    """
    table = _table(spark, name)
    existed = table.exists()
    if entry := catalog_entry(spark, name):
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": _quoted(entry)})
    if table.exists():
        latest_version = table.version()
        table.commit(
            Version(latest_version.number, generation=latest_version.generation + 1)
        )
    return existed


def create_table(
    spark: SparkSession, name: str, spec: TableSpec, rows_per_file: int | None = None
) -> StoredTable:
    """Create an empty table, replacing any with that name or path. Split key ranges at `rows_per_file`, if set."""
    drop_table(spark, name)
    table = _table(spark, name)
    entry = catalog_entry(spark, name)
    if entry and not Location(spark, table.path).exists():
        description = "Owns the folder of a keyed table, whose rows are read with linebook.scan_table."
        spark.catalog.createTable(
            _quoted(entry),
            source="parquet",
            schema=spec.schema,
            description=description,
        )
    metadata = {"key": spec.key, "spec": spec.to_dict(), "rows_per_file": rows_per_file}
    table.commit(table.version(), schema=spec.schema.jsonValue(), **metadata)
    return table


def scan_table(spark: SparkSession, name: str, family: str | None = None) -> DataFrame:
    """Return the full table, or a single column family for the rows that have cells in it."""
    df = read_table(spark, name)
    return (
        df
        if family is None
        else select_family(df, StoredTable(spark, name).spec(), family)
    )


def get_from_table(
    spark: SparkSession, name: str, keys: str | DataFrame, family: str | None = None
) -> DataFrame:
    """Return the `scan_table` rows that match a single key or any distinct `rowkey` in a DataFrame."""
    df = scan_table(spark, name, family)
    if isinstance(keys, str):
        return get_row(df, keys)
    return salted_join(
        df, keys.select(KEY).distinct(), on=[KEY], spread_by=df.columns, how="left_semi"
    )


def _table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, resolve_table_folder(spark, name) or name)


def _quoted(entry: Sequence[str]) -> str:
    return ".".join(f"`{part}`" for part in entry)
