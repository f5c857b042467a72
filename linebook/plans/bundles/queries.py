"""Predefined queries on nested day bundles. Arrays are exploded to one row per call in the output."""

from pyspark.sql import DataFrame, SparkSession

from linebook.jobs import bundles as jobs
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.bundles import (
    inspect_bundles,
    unpack_days,
    validate_bundles,
    with_call_count,
)
from linebook.plans.defaults import ZONE
from linebook.plans.staging import stage_table_from_files
from linebook.sources.datasets import dataset_path, read_dataset
from linebook.workspace import new_folder


def pack_call_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new bundle table from the raw records and return its calls."""
    table = jobs.load_bundles(
        spark,
        dataset_path(data_dir, "call_records"),
        new_folder(spark, "bundles"),
        ZONE,
    )
    return unpack_days(with_call_count(table.read())).select(
        KEY, "position", "call_count", *CALL_FIELDS
    )


def unpack_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all stored bundles to one row per call."""
    return unpack_days(read_dataset(spark, data_dir, "day_bundles"))


def validate_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each bundle for calls that are missing a required field."""
    return validate_bundles(read_dataset(spark, data_dir, "day_bundles"))


def inspect_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's size and its third call."""
    return inspect_bundles(read_dataset(spark, data_dir, "day_bundles"), position=2)


def merge_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late-arriving batches and return the updated bundles."""
    target = stage_table_from_files(spark, data_dir, "day_bundles")
    table = jobs.append_late_batches(
        spark, dataset_path(data_dir, "late_bundles"), target
    )
    return unpack_days(table.read(), keep_empty=True)


def replace_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each day with its most recent late-arriving batch and return the updated bundles."""
    target = stage_table_from_files(spark, data_dir, "day_bundles")
    table = jobs.put_resent_days(spark, dataset_path(data_dir, "late_bundles"), target)
    return unpack_days(table.read(), keep_empty=True).select(
        KEY, "position", "source_seq", *CALL_FIELDS
    )


def edit_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log and return the updated bundles."""
    target = stage_table_from_files(spark, data_dir, "day_bundles")
    table = jobs.apply_edits(spark, dataset_path(data_dir, "bundle_edits"), target)
    return unpack_days(table.read(), keep_empty=True)
