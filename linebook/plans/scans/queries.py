"""Predefined lookups and scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.model import CALL_FIELDS, KEY, OUTGOING
from linebook.operators import scans
from linebook.plans.defaults import PERSON_KEY_RANGE, SWITCHBOARD
from linebook.plans.staging import with_payload_size
from linebook.sources.datasets import PEOPLE, read_dataset


def get_person_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name and age stored under one key."""
    return scans.get_row(
        read_dataset(spark, data_dir, "phone_rows"), "123123", ["name", "age"]
    )


def multi_get_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and age for every lookup request that matches a person."""
    requests = read_dataset(spark, data_dir, "get_requests")
    return scans.get_rows(
        read_dataset(spark, data_dir, "people"), requests, ["name", "age"]
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the person rows from the mixed phone table by projecting only their columns."""
    return scans.select_columns(
        read_dataset(spark, data_dir, "phone_rows"), ["name", "age"]
    )


def select_column_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone line and note of every person who has either."""
    return scans.select_family(read_dataset(spark, data_dir, "people"), PEOPLE, "cf2")


def scan_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person rows in a key range."""
    return scans.scan_range(read_dataset(spark, data_dir, "people"), *PERSON_KEY_RANGE)


def filter_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row, of any record type, whose key starts with the switchboard's number."""
    return with_payload_size(
        scans.filter_prefix(read_dataset(spark, data_dir, "phone_rows"), SWITCHBOARD)
    )


def filter_cell_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outgoing calls, plus calls with a null type, for which `matched` is false."""
    calls = scans.select_columns(
        read_dataset(spark, data_dir, "phone_rows"), CALL_FIELDS
    )
    return scans.filter_value(calls, "type", OUTGOING).withColumn(
        "matched", F.col("type").isNotNull()
    )


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole phone table in key order, with each row's position."""
    return scans.order_by_key(
        read_dataset(spark, data_dir, "phone_rows").select(KEY, *CALL_FIELDS)
    )
