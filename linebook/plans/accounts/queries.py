"""Predefined billing, consolidation and erasure queries."""

from pyspark.sql import DataFrame, SparkSession

from linebook.jobs import accounts as jobs
from linebook.model import KEY
from linebook.plans.staging import stage_table_from_files, with_payload_hex
from linebook.sources.datasets import dataset_path
from linebook.workspace import new_folder


def bill_outgoing_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charge for each outgoing call, at 15 cents a minute after 20 free minutes a month."""
    records_path = dataset_path(data_dir, "call_records")
    return jobs.bill_calls(
        spark, records_path, new_folder(spark, "charges"), new_folder(spark, "invoices")
    ).read()


def consolidate_call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all flat, packed and nested calls into one typed table, deduplicating across formats."""
    source_paths = dataset_path(data_dir, "phone_rows"), dataset_path(
        data_dir, "day_bundles"
    )
    return jobs.consolidate_history(
        spark, *source_paths, new_folder(spark, "history")
    ).read()


def erase_former_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase former subscribers from the phone table and return it, with each row's redaction count in `blanked`."""
    table = jobs.erase_subscribers(
        spark,
        dataset_path(data_dir, "people"),
        stage_table_from_files(spark, data_dir, "phone_rows"),
    )
    return (
        with_payload_hex(table.read())
        .join(jobs.erasure_log(table).read(), KEY, "left")
        .fillna({"blanked": 0})
    )
