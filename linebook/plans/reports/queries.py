"""Predefined reports on the call feed."""

from pyspark.sql import DataFrame, SparkSession

from linebook.analytics import timing, usage
from linebook.sources.datasets import read_dataset


def monthly_subscriber_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, talk time and contacts per subscriber and month."""
    return usage.monthly_usage(read_dataset(spark, data_dir, "call_records"))


def top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's top three contacts by call count."""
    return usage.favourite_contacts(
        read_dataset(spark, data_dir, "call_records"), count=3
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up network traffic by hour, day and month, with a grand total."""
    return usage.traffic_by_period(read_dataset(spark, data_dir, "call_records"))


def usage_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by the account holder's age band."""
    return usage.usage_by_age(
        read_dataset(spark, data_dir, "call_records"),
        read_dataset(spark, data_dir, "people"),
    )


def match_call_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each call between two subscribers to the callee's record of it, if there is one."""
    return timing.match_legs(read_dataset(spark, data_dir, "call_records"))


def missed_call_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each missed call was returned within a day, and the callback delay."""
    return timing.find_callbacks(read_dataset(spark, data_dir, "call_records"))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per subscriber."""
    return timing.peak_concurrency(read_dataset(spark, data_dir, "call_records"))
