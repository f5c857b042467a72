"""Validation and deduplication of the raw call feed.

A record has `seq`, the subscriber `pnum` and the call's `dnum`, `date`, `length` and `type`. The feed may
deliver a record more than once, always with the same `seq`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions import ColumnOrName, as_column
from linebook.functions.cells import all_present, is_non_empty, parse_unsigned_int
from linebook.functions.clock import is_valid_date
from linebook.model import CALL_FIELDS, INCOMING, OUTGOING


def rejection_reason(need_all_fields: bool = False) -> Column:
    """Return `no_number`, `bad_date` or, with `need_all_fields`, `missing_field`. Null for a valid record."""
    reason = F.when(~is_non_empty("pnum"), "no_number").when(
        ~is_valid_date("date"), "bad_date"
    )
    return (
        reason.when(~all_present(CALL_FIELDS), "missing_field")
        if need_all_fields
        else reason
    )


def filter_valid_records(
    records: DataFrame, need_all_fields: bool = False
) -> DataFrame:
    """Return the records that have no `rejection_reason`, including duplicates."""
    valid = records.filter(is_non_empty("pnum") & is_valid_date("date"))
    return valid.filter(all_present(CALL_FIELDS)) if need_all_fields else valid


def get_rejected_records(
    records: DataFrame, need_all_fields: bool = False, otherwise: Column | None = None
) -> DataFrame:
    """Return the records that `filter_valid_records` drops, unchanged, with the reason in `problem`.

    A valid record is also rejected if `otherwise` gives a non-null reason for it.
    """
    reason = rejection_reason(need_all_fields).otherwise(otherwise)
    return records.withColumn("problem", reason).filter(F.col("problem").isNotNull())


def deduplicate_calls(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `seq` and `columns` from the valid records and deduplicate. Only those columns are shuffled."""
    return filter_valid_records(records).select("seq", *columns).distinct()


def talk_seconds() -> Column:
    """Parse a call's `length` as a number, returning null unless it is 1 to 9 digits."""
    return parse_unsigned_int("length")


def is_outgoing() -> Column:
    return F.col("type").eqNullSafe(OUTGOING)


def is_incoming() -> Column:
    return F.col("type").eqNullSafe(INCOMING)


def latest_date(date: ColumnOrName = "date") -> Column:
    """Aggregate valid dates to their maximum. Comparing numbers avoids the sort that a string max would need."""
    return F.max(as_column(date).try_cast("long")).cast("string")
