"""Jobs for tables of nested daily call bundles."""

from pyspark.sql import DataFrame, SparkSession

from linebook.operators.bundles import merge_bundles, pack_days, replace_bundles
from linebook.operators.edits import edit_bundles
from linebook.sources.datasets import read_call_records
from linebook.sources.deliveries import apply_once
from linebook.sources.table import StoredTable, read_table


def load_bundles(
    spark: SparkSession, source: str, target: str, zone: str
) -> StoredTable:
    """Build a table with one array of calls per subscriber and day from raw records."""
    return StoredTable(spark, target).replace(
        pack_days(read_call_records(spark, source), zone)
    )


def append_late_batches(spark: SparkSession, source: str, target: str) -> StoredTable:
    """Append late-arriving batches to the stored bundles, deduplicating by `seq` across deliveries."""
    return apply_once(
        StoredTable(spark, target), "batches", read_table(spark, source), merge_bundles
    )


def put_resent_days(spark: SparkSession, source: str, target: str) -> StoredTable:
    """Replace each day's stored bundle with its latest re-sent version."""
    resent_df = read_table(spark, source)
    return StoredTable(spark, target).rewrite(
        lambda bundles_df: replace_bundles(bundles_df, resent_df), keys=resent_df
    )


def apply_edits(spark: SparkSession, source: str, target: str) -> StoredTable:
    """Apply an edit log to the stored bundles, once per `seq`. Skipped edits go to the `edits` quarantine."""
    table = StoredTable(spark, target)

    def apply_batch(bundles_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        result = edit_bundles(bundles_df, edits_df)
        table.quarantine("edits").add_missing(result.skipped)
        return result.bundles

    return apply_once(table, "edits", read_table(spark, source), apply_batch)
