"""Jobs for the flat call table (one row per call): load, merge, repair, archive, index and export statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.model import KEY
from linebook.operators.audits import plan_key_repairs, apply_key_repairs
from linebook.operators.calls import get_rejected_records
from linebook.operators.series import (
    calls_with_party,
    is_older_than,
    load_series,
    other_party_index,
    scan_other_party,
    statement_lines,
    with_series_key,
)
from linebook.sources.datasets import read_call_records
from linebook.sources.table import StoredTable, read_table
from linebook.sources.text import BYTE_ORDER_MARK, percent_encode, percent_decode
from linebook.sources.versions import VersionedFolder

_UNSAFE_IN_LINE = "\r\n"
_UNSAFE_IN_SUBSCRIBER = "\r\n\t" + BYTE_ORDER_MARK


def load_calls(spark: SparkSession, source: str, target: str, zone: str) -> StoredTable:
    """Load raw records into a call table sorted by key, overwriting the target.

    Records without a phone number or a valid date go to the `records` quarantine.
    """
    records_df = read_call_records(spark, source)
    table = StoredTable(spark, target)
    table.quarantine("records").replace(get_rejected_records(records_df))
    return table.replace(load_series(records_df, zone))


def merge_calls(
    spark: SparkSession, source: str, target: str, zone: str
) -> StoredTable:
    """Upsert a batch of raw records into a table, leaving all other rows and cells unchanged."""
    records_df = read_call_records(spark, source)
    table = StoredTable(spark, target)
    located = table.locate(
        with_series_key(records_df, zone).select(KEY, *records_df.columns)
    )
    table.quarantine("records").add_missing(
        get_rejected_records(located.keyless.drop(KEY))
    )
    return table.put(load_series(records_df, zone), located=located)


def repair_keys(spark: SparkSession, target: str, zone: str) -> StoredTable:
    """Rekey calls whose key does not match their date, e.g. after a load with the wrong time zone.

    The repair is idempotent and never overwrites an existing call.
    """
    return StoredTable(spark, target).rewrite(
        lambda df: apply_key_repairs(df, plan_key_repairs(df, zone))
    )


def archive_calls(
    spark: SparkSession, live: str, archive: str, cutoff: str, zone: str
) -> None:
    """Move rows whose key timestamp is before `cutoff` from the live table to the archive.

    The archive is written first, so a failure between the two writes leaves rows in both tables instead of losing
    them. A retry upserts the same rows without creating duplicates.
    """
    table = StoredTable(spark, live)
    is_before_cutoff = is_older_than(cutoff, zone)

    def archive_rows(df: DataFrame) -> DataFrame:
        StoredTable(spark, archive).put(
            df.filter(is_before_cutoff), keep_bare_keys=True
        )
        return df.filter(~is_before_cutoff)

    table.rewrite(archive_rows)


def build_other_party_index(
    spark: SparkSession, source: str, target: str
) -> StoredTable:
    """Build or rebuild the secondary index that stores all calls with the same other party in one key range."""
    return StoredTable(spark, target, key=["index_key"]).replace(
        other_party_index(read_table(spark, source))
    )


def scan_party(spark: SparkSession, source: str, number: str) -> DataFrame:
    """List all calls whose other party is `number`, newest first, from a call table or its secondary index."""
    df = read_table(spark, source)
    return (
        scan_other_party(df, number)
        if "index_key" in df.columns
        else calls_with_party(df, number)
    )


def export_statements(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Export all itemised statements as text and return the lines read back from the output.

    `latest_statements_path` returns the output directory, which has one `month=yyyyMM` partition per month. Each
    line contains the tab-separated subscriber, line number and statement text. Line breaks, percent signs and tabs
    in the subscriber field are percent-encoded, as are line breaks and percent signs in the text. Each run
    publishes all months atomically, replacing the previous version.
    """
    lines_df = statement_lines(read_table(spark, source))
    output_dir = VersionedFolder(spark, folder)
    text = F.concat_ws(
        "\t",
        percent_encode("pnum", _UNSAFE_IN_SUBSCRIBER),
        "line_no",
        percent_encode("line", _UNSAFE_IN_LINE),
    )
    output_df = lines_df.sortWithinPartitions("month", "pnum", "line_no").select(
        "month", text.alias("value")
    )
    base_version = output_dir.version()
    output_dir.commit(
        base_version,
        parts=[
            output_dir.write_part(output_df.write.format("text").partitionBy("month"))
        ],
    )
    return read_statements(spark, folder)


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read `pnum`, `month`, `line_no` and the decoded `line` from the latest `export_statements` output."""
    raw_df = spark.read.text(
        latest_statements_path(spark, folder), recursiveFileLookup=True
    )
    fields = F.split("value", "\t", 3)
    return raw_df.select(
        percent_decode(fields[0], _UNSAFE_IN_SUBSCRIBER).alias("pnum"),
        F.regexp_extract("_metadata.file_path", r"(\d{6})/[^/]+$", 1).alias("month"),
        fields[1].cast("long").alias("line_no"),
        percent_decode(fields[2], _UNSAFE_IN_LINE).alias("line"),
    )


def latest_statements_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed `export_statements` output in `folder`."""
    output_dir = VersionedFolder(spark, folder)
    parts = output_dir.version().parts
    if not parts:
        raise FileNotFoundError(f"{folder} holds no finished statements")
    return output_dir.part_path(parts[0])
