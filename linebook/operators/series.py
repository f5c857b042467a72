"""Call histories stored one row per call, under keys that sort each subscriber's newest call first."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import any_present, is_non_empty, printed
from linebook.functions.clock import (
    day_start,
    is_valid_date,
    local_seconds,
    month_of,
    parse_date,
)
from linebook.functions.keys import (
    MAX_TIMESTAMP,
    SEPARATOR,
    is_series_key,
    extract_key_subscriber,
    extract_key_timestamp,
    reverse_timestamp,
    series_key,
)
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.calls import rejection_reason, filter_valid_records
from linebook.operators.ordering import (
    top_n_per_group,
    number_rows_with_boundaries,
    number_rows,
)
from linebook.operators.puts import latest_cells
from linebook.operators.scans import scan_filtered

_MAX_PERIOD_SLICES = 256
_MAX_ZONE_OFFSET = 18 * 3_600


def call_key(zone: str) -> Column:
    """Build the call-level row key for a valid record."""
    return series_key("pnum", local_seconds("date"), zone)


def day_key(zone: str) -> Column:
    """Build the day-level row key for a valid record."""
    return series_key("pnum", day_start("date"), zone)


def key_at(subscriber: str, date: str, zone: str) -> Column:
    """Build the row key for a subscriber at a given time. Spark constant-folds it during planning."""
    return series_key(F.lit(subscriber), F.lit(parse_date(date)), zone)


def with_series_key(records: DataFrame, zone: str) -> DataFrame:
    """Add `rowkey` and `day_key` to valid records, and the rejection reason in `problem` to invalid ones."""
    is_valid = F.col("problem").isNull()
    return records.withColumn("problem", rejection_reason()).select(
        *records.columns,
        F.when(is_valid, call_key(zone)).alias(KEY),
        F.when(is_valid, day_key(zone)).alias("day_key"),
        "problem",
    )


def call_puts(records: DataFrame, zone: str) -> DataFrame:
    """Convert each valid record to a put of its four call fields."""
    return filter_valid_records(records).select(
        call_key(zone).alias(KEY), "seq", *CALL_FIELDS
    )


def load_series(records: DataFrame, zone: str) -> DataFrame:
    """Build a keyed table from records, merging a subscriber's calls in the same second (last write wins per cell)."""
    return latest_cells(call_puts(records, zone))


def in_period(
    subscriber: str,
    since: str,
    until: str,
    zone: str,
    closed: Literal["left", "right"] = "right",
) -> Column:
    """Check whether a row key falls within a subscriber's time range.

    Keys sort in reverse chronological order, so the usual key range `[start, stop)` is the period `(since, until]`.
    Rows keyed by the start of their day need `closed="left"`, which is `[since, until)`.
    """
    key = F.col(KEY)
    newest_key = key_at(subscriber, until, zone)
    oldest_key = key_at(subscriber, since, zone)
    if closed == "right":
        return (key >= newest_key) & (key < oldest_key)
    if closed == "left":
        return (key > newest_key) & (key <= oldest_key)
    raise ValueError(f"closed must be 'left' or 'right', got {closed!r}")


def scan_time_range(
    rows: DataFrame,
    subscriber: str,
    since: str,
    until: str,
    zone: str,
    closed: Literal["left", "right"] = "right",
    predicates: Iterable[Column] = (),
    columns: Sequence[str] = CALL_FIELDS,
) -> DataFrame:
    """Return a subscriber's calls that satisfy `in_period` and all predicates, newest first, numbered in `position`.

    The table is read once. A subscriber has at most one row per second, so splitting the period into equal intervals
    distributes the row numbering across tasks without sampling.
    """
    period_filter = in_period(subscriber, since, until, zone, closed)
    calls = scan_filtered(
        rows, predicates=[period_filter, *predicates], columns=columns
    )
    num_slices = min(
        max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2),
        _MAX_PERIOD_SLICES,
    )
    start_ts, end_ts = sorted(map(parse_date, (since, until)))
    step = (end_ts - start_ts + 2 * _MAX_ZONE_OFFSET) // num_slices
    boundaries = (
        max(end_ts + _MAX_ZONE_OFFSET - step * index, 0)
        for index in range(1, num_slices)
    )
    return number_rows_with_boundaries(
        calls,
        KEY,
        [f"{subscriber}{SEPARATOR}{MAX_TIMESTAMP - 1000 * ts}" for ts in boundaries],
    )


def series_rows(rows: DataFrame) -> DataFrame:
    """Filter a mixed table to rows with a series key and extract the key's subscriber as `pnum`."""
    return rows.filter(is_series_key(KEY)).withColumn(
        "pnum", extract_key_subscriber(KEY)
    )


def get_latest_calls(rows: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` stored calls per subscriber, with a zero-based `position`."""
    calls = series_rows(rows).filter(any_present(CALL_FIELDS))
    latest_calls = top_n_per_group(calls, count, order=[KEY], group=["pnum"])
    return latest_calls.select(
        "pnum", (F.col("place") - 1).alias("position"), KEY, *CALL_FIELDS
    )


def is_older_than(cutoff: str, zone: str) -> Column:
    """Check whether a row has a series key dated before `cutoff`. The result is never null."""
    return is_series_key(KEY) & (
        extract_key_timestamp(KEY) > reverse_timestamp(F.lit(parse_date(cutoff)), zone)
    )


def other_party_index(rows: DataFrame) -> DataFrame:
    """Build a secondary index of stored calls by other party, with `index_key` formatted as `<dnum>_<time>_<pnum>`."""
    calls = series_rows(rows).filter(is_non_empty("dnum"))
    return calls.select(
        _index_key(F.col("dnum")).alias("index_key"), KEY, "date", "length", "type"
    )


def scan_other_party(index_df: DataFrame, phone_number: str) -> DataFrame:
    """Look up all calls with `phone_number` in an `other_party_index`, newest first and numbered in `position`."""
    # The prefix filter enables data skipping, but it also matches longer numbers that contain the separator.
    candidates = index_df.filter(
        F.col("index_key").startswith(phone_number + SEPARATOR)
    ).withColumn("pnum", extract_key_subscriber(KEY))
    calls = candidates.filter(F.col("index_key") == _index_key(F.lit(phone_number)))
    return number_rows(calls, order=["index_key"]).select(
        "position", "pnum", KEY, "date", "length", "type"
    )


def calls_with_party(rows: DataFrame, phone_number: str) -> DataFrame:
    """Run `scan_other_party` directly from the call table. The `dnum` filter is pushed down to the Parquet scan."""
    return scan_other_party(
        other_party_index(rows.filter(F.col("dnum") == phone_number)), phone_number
    )


def _index_key(other_party: Column) -> Column:
    return F.concat_ws(SEPARATOR, other_party, extract_key_timestamp(KEY), "pnum")


def statement_lines(rows: DataFrame) -> DataFrame:
    """Format one statement `line` per stored call, numbered from 1 per subscriber and month, newest first."""
    # A statement line is `dnum :<dnum>`, `date :<date>`, `length :<length>` and `type :<type>`, separated by tabs.
    line = F.concat_ws(
        "\t", *(F.concat(F.lit(f"{name} :"), printed(name)) for name in CALL_FIELDS)
    )
    valid_calls = series_rows(rows).filter(is_valid_date("date"))
    lines = valid_calls.select(
        "pnum", month_of("date").alias("month"), KEY, line.alias("line")
    )
    numbered_df = number_rows(
        lines, order=[KEY], group=["month", "pnum"], name="line_no", first=1
    )
    return numbered_df.select("pnum", "month", "line_no", "line")
