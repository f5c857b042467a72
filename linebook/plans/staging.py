"""Shared helpers for predefined queries: staging datasets for jobs and formatting binary cells for display."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.functions.cells import byte_size
from linebook.model import PACKED_DAY
from linebook.sources.catalog import create_database
from linebook.sources.datasets import dataset_path, read_dataset
from linebook.sources.table import StoredTable
from linebook.sources.text import text_writer
from linebook.workspace import new_folder, write_scratch


def stage_table_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """Copy a dataset into a new stored table and return the table's path."""
    return (
        StoredTable(spark, new_folder(spark, name))
        .replace(read_dataset(spark, data_dir, name))
        .path
    )


def stage_table_from_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Create a stored table backed by a dataset's existing files and return the table's path."""
    return (
        StoredTable(spark, new_folder(spark, name))
        .adopt(dataset_path(data_dir, name))
        .path
    )


def stage_text_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a dataset's lines as text files in a new directory and return its path."""
    return write_scratch(spark, text_writer(read_dataset(spark, data_dir, name)), name)


def new_table_name(spark: SparkSession, name: str) -> str:
    """Qualify `name` with a new database in the shared directory, so it cannot overwrite an existing table."""
    database = f"linebook_{uuid.uuid4().hex}"
    create_database(spark, database, new_folder(spark, "database"))
    return f"{database}.{name}"


def with_payload_size(df: DataFrame) -> DataFrame:
    return df.withColumn("payload_bytes", byte_size(PACKED_DAY)).drop(PACKED_DAY)


def with_payload_hex(df: DataFrame) -> DataFrame:
    return df.withColumn("payload_hex", F.lower(F.hex(PACKED_DAY))).drop(PACKED_DAY)
