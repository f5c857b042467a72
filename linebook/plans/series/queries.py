"""Predefined load and read queries for the call table (one row per call)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.jobs import series as jobs
from linebook.model import KEY, OUTGOING
from linebook.operators import series
from linebook.operators.period_scans import scan_periods
from linebook.operators.scans import has_prefix, has_value
from linebook.plans.defaults import MAY_2017, SWITCHBOARD, ZONE
from linebook.plans.staging import (
    stage_table_from_files,
    stage_table_copy,
    with_payload_size,
)
from linebook.sources.datasets import PHONE_ROWS, dataset_path, read_dataset
from linebook.sources.table import StoredTable
from linebook.workspace import new_folder


def add_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's row key and day key, or the reason they could not be derived."""
    keyed_df = series.with_series_key(
        read_dataset(spark, data_dir, "call_records"), ZONE
    )
    return keyed_df.select("seq", KEY, "day_key", "problem")


def load_call_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into a new call table sorted by key."""
    return jobs.load_calls(
        spark, dataset_path(data_dir, "call_records"), new_folder(spark, "calls"), ZONE
    ).read()


def upsert_call_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records into a copy of the phone table and return the result."""
    target = stage_table_copy(spark, data_dir, "phone_rows")
    return with_payload_size(
        jobs.merge_calls(
            spark, dataset_path(data_dir, "call_records"), target, ZONE
        ).read()
    )


def scan_month_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switchboard's calls for one month, newest first."""
    return series.scan_time_range(
        read_dataset(spark, data_dir, "phone_rows"), SWITCHBOARD, *MAY_2017, ZONE
    )


def scan_outgoing_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one month of outgoing switchboard calls, newest first, using key range, prefix and value filters."""
    filters = [has_prefix(SWITCHBOARD), has_value("type", OUTGOING)]
    phone_df = read_dataset(spark, data_dir, "phone_rows")
    return series.scan_time_range(
        phone_df, SWITCHBOARD, *MAY_2017, ZONE, predicates=filters
    )


def batch_period_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls matching each scan request's subscriber and period."""
    requests_df = read_dataset(spark, data_dir, "scan_requests")
    return scan_periods(read_dataset(spark, data_dir, "phone_rows"), requests_df, ZONE)


def latest_calls_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest stored calls for each subscriber."""
    return series.get_latest_calls(
        read_dataset(spark, data_dir, "phone_rows"), count=10
    )


def index_calls_by_other_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary index of the stored calls, sorted by the other party and then newest first."""
    source = dataset_path(data_dir, "phone_rows")
    return jobs.build_other_party_index(
        spark, source, new_folder(spark, "index")
    ).read()


def scan_calls_with_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscribers' calls with one frequently called number, newest first."""
    return jobs.scan_party(spark, dataset_path(data_dir, "phone_rows"), "17700000100")


def repair_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone table after rekeying calls keyed by the wrong time, unless the correct key stays occupied."""
    return with_payload_size(
        jobs.repair_keys(
            spark, stage_table_from_files(spark, data_dir, "phone_rows"), ZONE
        ).read()
    )


def archive_old_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive calls before May 2017 and return the union of the live and archive tables, labelled by `store`."""
    table_paths = {
        "live": stage_table_from_files(spark, data_dir, "phone_rows"),
        "archive": new_folder(spark, "archive"),
    }
    jobs.archive_calls(
        spark, table_paths["live"], table_paths["archive"], cutoff="20170501", zone=ZONE
    )
    live_df, archive_df = (
        StoredTable(spark, path)
        .read()
        .select(KEY, F.lit(store).alias("store"), *PHONE_ROWS.columns)
        for store, path in table_paths.items()
    )
    return with_payload_size(live_df.union(archive_df))


def export_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all itemised statements as text, partitioned by month, and return their lines."""
    return jobs.export_statements(
        spark, dataset_path(data_dir, "phone_rows"), new_folder(spark, "statements")
    )
