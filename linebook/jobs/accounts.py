"""Subscriber account jobs: billing, call history consolidation and data erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.model import KEY
from linebook.operators.billing import (
    Tariff,
    compute_call_charges,
    compute_invoice_totals,
    find_unbillable_calls,
)
from linebook.operators.erasure import (
    redact_numbers,
    former_numbers,
    drop_subscriber_rows,
)
from linebook.operators.history import consolidate_calls, gathered_calls
from linebook.operators.packed import decode_bundles, find_corrupt_cells
from linebook.sources.datasets import read_call_records
from linebook.sources.table import StoredTable, read_table
from linebook.workspace import materialize


def bill_calls(
    spark: SparkSession,
    source: str,
    charges: str,
    invoices: str,
    tariff: Tariff = Tariff(),
) -> StoredTable:
    """Rate outgoing calls from raw records, overwriting the `charges` and `invoices` tables.

    Invoices are aggregated from the stored charges table, which is returned. Unbillable calls go to its `records`
    quarantine.
    """
    records_df = read_call_records(spark, source)
    charges_table = StoredTable(spark, charges, key=["month", "pnum", "seq"])
    charges_table.quarantine("records").replace(
        find_unbillable_calls(records_df).distinct()
    )
    charges_table.replace(compute_call_charges(records_df, tariff))
    StoredTable(spark, invoices, key=["month", "pnum"]).replace(
        compute_invoice_totals(charges_table.read())
    )
    return charges_table


def consolidate_history(
    spark: SparkSession, source: str, bundles: str, target: str
) -> StoredTable:
    """Combine the flat and packed calls in `source` and the nested calls in `bundles` into one typed table.

    The table is sorted by month, so a month filter reads only that month's files. Corrupt cells go to the `cells`
    quarantine, and calls without a series key or a valid date go to the `calls` quarantine.
    """
    source_df = read_table(spark, source)
    table = StoredTable(spark, target, key=["month", "pnum", "started_at"])
    decoded_df = materialize(decode_bundles(source_df), "decoded")
    all_calls_df = materialize(
        gathered_calls(source_df, decoded_df, read_table(spark, bundles)),
        "gathered-calls",
    )
    table.quarantine("cells").replace(find_corrupt_cells(decoded_df))
    table.quarantine("calls").replace(all_calls_df.filter(F.col("problem").isNotNull()))
    return table.replace(consolidate_calls(all_calls_df))


def erase_subscribers(spark: SparkSession, people: str, target: str) -> StoredTable:
    """Delete rows for subscriber numbers not owned by anyone in `people`, and redact those numbers as the other party.

    The table is rewritten in a single commit, so the job is atomic and idempotent. Remaining corrupt cells are
    listed in the `unchecked` quarantine, and redacted rows in `erasure_log`.
    Earlier versions retain the erased data until the table's `unused_parts` are deleted.
    """
    table = StoredTable(spark, target)

    def erase(df: DataFrame) -> DataFrame:
        former_numbers_df = materialize(
            former_numbers(df, read_table(spark, people)), "former-numbers"
        )
        remaining_df = materialize(
            drop_subscriber_rows(df, former_numbers_df), "remaining-rows"
        )
        decoded_df = materialize(decode_bundles(remaining_df), "decoded")
        redacted_df = materialize(
            redact_numbers(remaining_df, decoded_df, former_numbers_df), "blanked-rows"
        )
        table.quarantine("unchecked").replace(
            find_corrupt_cells(decoded_df).select(KEY, "problem")
        )
        erasure_log(table).add_missing(
            redacted_df.filter(F.col("blanked") > 0).select(KEY, "blanked")
        )
        return redacted_df.drop("blanked")

    return table.rewrite(erase)


def erasure_log(table: StoredTable) -> StoredTable:
    """Return the audit table for `erase_subscribers`: each redacted row's key and its redaction count (`blanked`)."""
    return table.companion("erasures")
