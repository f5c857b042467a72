"""Predefined bulk jobs for the person table."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from linebook.model import KEY, PERSON_COLUMNS, TableSpec
from linebook.operators import lines
from linebook.operators.scans import cell_columns, has_value, scan_filtered
from linebook.plans.defaults import PERSON_KEY_RANGE
from linebook.plans.staging import stage_text_files, new_table_name, stage_table_copy
from linebook.sources import catalog
from linebook.sources.datasets import dataset_path, read_dataset
from linebook.sources.jdbc import Database
from linebook.sources.text import read_export
from linebook.workspace import new_folder

_READ_CONNECTIONS = 8
_KEY_RANGES = 8
_MIN_FILE_ROWS = 10


def filter_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that have the four fields of a person record, including duplicates."""
    return lines.filter_arity(
        read_dataset(spark, data_dir, "people_lines"), lines.PERSON_LINES
    )


def report_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dropped during import, with the reason for each."""
    return lines.find_dropped_lines(
        read_dataset(spark, data_dir, "people_lines"), lines.PERSON_LINES
    )


def recreate_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replica into a named table, recreate the table with names and ages, and return its rows."""
    table_name = new_table_name(spark, "people")
    replica_df = read_dataset(spark, data_dir, "people_replica")
    catalog.create_table(
        spark, table_name, TableSpec({"cf1": cell_columns(replica_df)})
    ).replace(replica_df)

    spec = TableSpec({"cf": ["name", "age"]})
    catalog.create_table(spark, table_name, spec).put(
        read_dataset(spark, data_dir, "people").select(KEY, *spec.columns)
    )
    return catalog.scan_table(spark, table_name)
