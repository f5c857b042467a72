"""Predefined machine learning queries on the 2017 call records."""

from pyspark.sql import DataFrame, SparkSession

from linebook.learning.anomalies import detect_anomalous_days
from linebook.learning.direction import infer_directions
from linebook.learning.forecast import forecast_traffic
from linebook.learning.segments import assign_segments, build_calling_features
from linebook.learning.silence import predict_inactivity_risk
from linebook.sources.datasets import read_dataset


def segment_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into five segments by calling pattern."""
    return assign_segments(
        build_calling_features(read_dataset(spark, data_dir, "call_records")),
        segments=5,
    )


def predict_silent_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of the end of October, the risk that a subscriber is inactive throughout November and December."""
    records = read_dataset(spark, data_dir, "call_records")
    return predict_inactivity_risk(
        records, since="20170101", cutoff="20171101", until="20180101"
    )


def infer_call_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a call is outgoing, for calls of unknown type and, as validation, December's calls."""
    return infer_directions(
        read_dataset(spark, data_dir, "call_records"), learn_until="20171201"
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's hourly call counts from the preceding months and return them with the actuals."""
    records = read_dataset(spark, data_dir, "call_records")
    return forecast_traffic(
        records, since="20170101", cutoff="20171201", until="20180101"
    )


def flag_unusual_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a subscriber's call activity deviates from its own baseline."""
    return detect_anomalous_days(read_dataset(spark, data_dir, "call_records"))
