"""Jobs for packed-day tables: loading, appending, reading and converting to and from other layouts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.functions.clock import is_valid_date
from linebook.functions.keys import is_series_key
from linebook.functions.wire import is_corrupt
from linebook.model import KEY, PACKED_DAY
from linebook.operators.bundles import unpack_days
from linebook.operators.calls import get_rejected_records, filter_valid_records
from linebook.operators.packed import (
    append_cells,
    decode_bundles,
    encode_bundles,
    flat_to_packed,
    is_encodable,
    number_calls_newest_first,
    pack_cells,
    packed_calls,
    packed_to_flat,
    get_rejected_appends,
    unpackable_rows,
    find_corrupt_cells,
)
from linebook.operators.scans import get_row
from linebook.operators.series import day_key, in_period, key_at
from linebook.sources.datasets import read_call_records
from linebook.sources.deliveries import apply_once
from linebook.sources.table import StoredTable, read_table
from linebook.workspace import materialize

log = logging.getLogger(__name__)

_KEYS_IN_WARNING = 5


class PackedReadResult(NamedTuple):
    """The decoded calls from a read, and the corrupt cells that were skipped."""

    calls: DataFrame
    unreadable: DataFrame


def load_packed(
    spark: SparkSession, source: str, target: str, zone: str
) -> StoredTable:
    """Encode raw records as one cell per subscriber and day, overwriting any existing cell for that day.

    Records missing a key or a required field go to the `records` quarantine.
    """
    records_df = read_call_records(spark, source)
    table = StoredTable(spark, target)
    table.quarantine("records").add_missing(
        get_rejected_records(records_df, need_all_fields=True)
    )
    return table.put(pack_cells(records_df, zone))


def append_packed(
    spark: SparkSession, source: str, target: str, zone: str
) -> StoredTable:
    """Append raw records to their packed days, deduplicating by `seq` across deliveries.

    Corrupt cells are left unchanged. Records that target them go to the `records` quarantine, along with
    invalid records.
    """
    table = StoredTable(spark, target)

    def with_day_key(records_df: DataFrame) -> DataFrame:
        return filter_valid_records(records_df, need_all_fields=True).withColumn(
            KEY, day_key(zone)
        )

    def append_records(target_df: DataFrame, records_df: DataFrame) -> DataFrame:
        new_cells_df = materialize(
            pack_cells(records_df, zone, in_key_ranges=False), "added-cells"
        )
        matched_df = target_df.select(KEY, PACKED_DAY).join(
            new_cells_df, KEY, "left_semi"
        )
        corrupt_keys_df = materialize(
            find_corrupt_cells(decode_bundles(matched_df)).select(KEY), "blocked-days"
        )
        table.quarantine("records").add_missing(
            get_rejected_appends(records_df, corrupt_keys_df, zone)
        )
        return append_cells(
            target_df, new_cells_df.join(corrupt_keys_df, KEY, "left_anti")
        )

    return apply_once(
        table,
        "records",
        read_call_records(spark, source),
        append_records,
        keys_of=with_day_key,
    )


def read_day(
    spark: SparkSession, source: str, subscriber: str, day: str, zone: str
) -> PackedReadResult:
    """Read a subscriber's calls for one day (`yyyyMMdd`) in stored order, with a formatted `line`. Writes nothing."""
    decoded_df = _warn_on_corrupt_cells(
        decode_bundles(
            get_row(read_table(spark, source), key_at(subscriber, day[:8], zone))
        )
    )
    # Line format: `<dnum> - <date> - <type> - <length>`.
    line = F.concat_ws(" - ", "dnum", "date", "type", "length")
    return PackedReadResult(
        unpack_days(decoded_df.select("calls")).withColumn("line", line),
        find_corrupt_cells(decoded_df),
    )


def scan_days(
    spark: SparkSession, source: str, subscriber: str, since: str, until: str, zone: str
) -> PackedReadResult:
    """Read a subscriber's packed calls from day `since` (inclusive) to day `until` (exclusive), newest first."""
    days_df = read_table(spark, source).filter(
        in_period(subscriber, since, until, zone, closed="left")
    )
    decoded_df = _warn_on_corrupt_cells(materialize(decode_bundles(days_df), "decoded"))
    return PackedReadResult(
        number_calls_newest_first(decoded_df.select(KEY, "calls")),
        find_corrupt_cells(decoded_df),
    )


def encode_table(spark: SparkSession, source: str, target: str) -> StoredTable:
    """Convert nested bundles to packed cells. Bundles with an incomplete call go to the `bundles` quarantine."""
    bundles_df = read_table(spark, source)
    table = StoredTable(spark, target)
    table.quarantine("bundles").replace(bundles_df.filter(~is_encodable()))
    return table.replace(encode_bundles(bundles_df.filter(is_encodable())))


def decode_table(spark: SparkSession, source: str, target: str) -> StoredTable:
    """Convert packed cells to nested bundles. Corrupt cells go to the `cells` quarantine with their raw bytes."""
    decoded_df = materialize(decode_bundles(read_table(spark, source)), "decoded")
    table = StoredTable(spark, target)
    table.quarantine("cells").replace(find_corrupt_cells(decoded_df))
    return table.replace(decoded_df.filter(~is_corrupt("status")).select(KEY, "calls"))


def migrate_to_packed(
    spark: SparkSession, source: str, target: str, zone: str
) -> StoredTable:
    """Build a packed-day table from flat call rows. Rows that cannot be packed go to the `rows` quarantine."""
    source_df = read_table(spark, source)
    table = StoredTable(spark, target)
    table.quarantine("rows").replace(unpackable_rows(source_df))
    return table.replace(flat_to_packed(source_df, zone))


def migrate_to_flat(
    spark: SparkSession, source: str, target: str, zone: str
) -> StoredTable:
    """Flatten packed days into a table with one row per call, sorted by key.

    Cells that are corrupt or have an invalid series key go to the `cells` quarantine. Calls without a valid date
    go to the `calls` quarantine.
    """
    source_df = read_table(spark, source)
    table = StoredTable(spark, target)
    cells_df = source_df.filter(F.col(PACKED_DAY).isNotNull()).select(KEY, PACKED_DAY)
    decoded_df = materialize(
        decode_bundles(cells_df.filter(is_series_key(KEY))), "decoded"
    )
    invalid_key_df = cells_df.filter(~is_series_key(KEY)).withColumn(
        "problem", F.lit("bad_key")
    )
    table.quarantine("cells").replace(
        find_corrupt_cells(decoded_df).union(invalid_key_df)
    )
    table.quarantine("calls").replace(
        packed_calls(decoded_df).filter(~is_valid_date("date"))
    )
    return table.replace(packed_to_flat(decoded_df, zone))


def _warn_on_corrupt_cells(decoded_df: DataFrame) -> DataFrame:
    """Log a warning with the first few keys of any corrupt cells, and return the input unchanged."""
    if (
        corrupt_keys := find_corrupt_cells(decoded_df)
        .select(KEY)
        .orderBy(KEY)
        .take(_KEYS_IN_WARNING)
    ):
        log.warning(
            "passed over unreadable packed days, beginning with %r",
            [key for (key,) in corrupt_keys],
        )
    return decoded_df
