"""Predefined queries on packed days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from linebook.jobs import packed as jobs
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.bundles import unpack_days
from linebook.operators.packed import decode_bundles
from linebook.plans.defaults import MAY_2017, SWITCHBOARD, ZONE
from linebook.plans.staging import stage_table_from_files, with_payload_hex
from linebook.sources.datasets import dataset_path
from linebook.workspace import new_folder


def load_packed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into a new table of packed days."""
    table = jobs.load_packed(
        spark, dataset_path(data_dir, "call_records"), new_folder(spark, "packed"), ZONE
    )
    return with_payload_hex(table.read())


def append_calls_to_packed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw records to their packed days in the phone table and return all decodable packed calls."""
    target = stage_table_from_files(spark, data_dir, "phone_rows")
    table = jobs.append_packed(
        spark, dataset_path(data_dir, "call_records"), target, ZONE
    )
    return unpack_days(decode_bundles(table.read()).select(KEY, "calls"))


def read_packed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switchboard's calls on 14 December 2017, in stored order."""
    return jobs.read_day(
        spark, dataset_path(data_dir, "phone_rows"), SWITCHBOARD, "20171214", ZONE
    ).calls


def scan_packed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switchboard's packed calls for one month, newest first."""
    return jobs.scan_days(
        spark, dataset_path(data_dir, "phone_rows"), SWITCHBOARD, *MAY_2017, ZONE
    ).calls


def encode_day_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every nested bundle in the packed format, returning a null payload for quarantined bundles."""
    table = jobs.encode_table(
        spark, dataset_path(data_dir, "day_bundles"), new_folder(spark, "packed")
    )
    encoded_df = with_payload_hex(table.read()).drop("call_count")
    return encoded_df.unionByName(
        table.quarantine("bundles").read().select(KEY), allowMissingColumns=True
    )


def migrate_flat_to_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored call rows to a new table of packed days."""
    table = jobs.migrate_to_packed(
        spark, dataset_path(data_dir, "phone_rows"), new_folder(spark, "packed"), ZONE
    )
    return with_payload_hex(table.read())


def migrate_packed_to_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored packed days to a new table with one row per call."""
    return jobs.migrate_to_flat(
        spark, dataset_path(data_dir, "phone_rows"), new_folder(spark, "calls"), ZONE
    ).read()
