"""Predefined data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from linebook.model import PERSON_COLUMNS
from linebook.operators import audits
from linebook.plans.defaults import ZONE
from linebook.sources.datasets import read_dataset


def audit_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored calls whose key is malformed or inconsistent with their date."""
    return audits.find_invalid_keys(read_dataset(spark, data_dir, "phone_rows"), ZONE)


def report_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys under which raw calls would overwrite each other."""
    return audits.find_key_collisions(
        read_dataset(spark, data_dir, "call_records"), ZONE
    )


def reconcile_people_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys at which the replica differs from the person table."""
    replica = read_dataset(spark, data_dir, "people_replica")
    return audits.diff_tables(
        read_dataset(spark, data_dir, "people"), replica, PERSON_COLUMNS
    )


def reconcile_flat_and_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether days stored in both flat and packed formats contain the same calls."""
    return audits.compare_flat_and_packed(read_dataset(spark, data_dir, "phone_rows"))


def packing_space_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size in bytes of each month's stored calls with their estimated packed size."""
    return audits.estimate_packing_savings(read_dataset(spark, data_dir, "phone_rows"))


def profile_phone_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and size of each column in the phone table."""
    return audits.profile_columns(read_dataset(spark, data_dir, "phone_rows"))
