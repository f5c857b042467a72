"""Predefined queries on cells and their write history."""

from pyspark.sql import DataFrame, SparkSession
from linebook.model import TableSpec
from linebook.operators import cell_log
from linebook.plans.staging import new_table_name
from linebook.sources import catalog
from linebook.sources.datasets import PEOPLE, dataset_path, read_dataset


def scan_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null cell of the person table, with its column family and qualifier."""
    return cell_log.to_cells(read_dataset(spark, data_dir, "people"), PEOPLE)


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each cell in the write log."""
    return cell_log.get_current_cells(read_dataset(spark, data_dir, "cell_log"))


def assemble_rows_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the person rows from the write log as of the start of June 2017."""
    return cell_log.rows_as_of(
        read_dataset(spark, data_dir, "cell_log"),
        "20170601",
        "cf1",
        PEOPLE.family("cf1"),
    )


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each cell, with the writes that start and end its validity."""
    return cell_log.build_version_history(read_dataset(spark, data_dir, "cell_log"))
