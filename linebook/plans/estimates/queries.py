"""Predefined approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from linebook.analytics import sketches
from linebook.sources.datasets import read_dataset
from linebook.sources.table import StoredTable
from linebook.workspace import new_folder


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers and other parties per month and overall, from a stored table of daily sketches."""
    daily_sketches = sketches.build_daily_sketches(
        read_dataset(spark, data_dir, "call_records")
    )
    sketch_table = StoredTable(
        spark, new_folder(spark, "sketches"), key=["day"]
    ).replace(daily_sketches)
    return sketches.estimate_distinct_parties(sketch_table.read())


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call duration quantiles per month and direction."""
    return sketches.estimate_duration_quantiles(
        read_dataset(spark, data_dir, "call_records")
    )


def approx_frequent_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the numbers that appear in at least 0.2% of calls and are potential hot keys."""
    return sketches.find_frequent_numbers(
        read_dataset(spark, data_dir, "call_records"), share=0.002
    )
