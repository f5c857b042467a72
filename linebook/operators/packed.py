"""Packed days: day bundles stored as one binary cell, which avoids repeating the key for every field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import all_present, any_present
from linebook.functions.clock import is_valid_date
from linebook.functions.keys import TIME_DIGITS, is_series_key, extract_key_timestamp
from linebook.functions.wire import (
    decode_day,
    encode_call,
    encode_day,
    is_complete,
    is_corrupt,
)
from linebook.model import CALL_FIELDS, KEY, PACKED_DAY
from linebook.operators.bundles import (
    collect_daily_chunks,
    unpack_days,
    with_call_count,
)
from linebook.operators.calls import get_rejected_records
from linebook.operators.lists import concat_binary, join_pieces, with_chunk_id
from linebook.operators.ordering import order_rows
from linebook.operators.series import call_key, day_key, series_rows
from linebook.operators.skew import salted_join


def is_encodable() -> Column:
    """Check whether every call in a bundle has all required fields. Never null."""
    return F.coalesce(F.forall("calls", is_complete), F.lit(True))


def encode_bundles(bundles: DataFrame) -> DataFrame:
    """Replace `calls` with its `call_count` and its packed cell, which is null unless `is_encodable`."""
    cell = F.when(is_encodable(), F.coalesce(encode_day("calls"), F.lit(b"")))
    return with_call_count(bundles).withColumn(PACKED_DAY, cell).drop("calls")


def pack_cells(records: DataFrame, zone: str, in_key_ranges: bool = True) -> DataFrame:
    """Build packed days, each in ascending `seq` order, from the raw records that have all required fields.

    Records are deduplicated. See `join_pieces` for `in_key_ranges`.
    """
    return _pack_days(
        with_chunk_id(records), zone, order="seq", in_key_ranges=in_key_ranges
    )


def _pack_days(
    calls: DataFrame,
    zone: str,
    order: str,
    ascending: bool = True,
    in_key_ranges: bool = True,
) -> DataFrame:
    """Pack calls by day, encoding each flat row first so that only its bytes are aggregated."""
    encoded = calls.filter(all_present(CALL_FIELDS)).withColumn(
        "encoded", encode_call()
    )
    chunks = collect_daily_chunks(encoded, zone, order, F.col("encoded"), ascending)
    items = F.col("items")
    packed_cols = F.array_size(items).alias("call_count"), concat_binary(items).alias(
        PACKED_DAY
    )
    return join_pieces(
        chunks.select(KEY, "piece", *packed_cols), ascending, in_key_ranges
    )


def decode_bundles(df: DataFrame) -> DataFrame:
    """Decode the rows that have a packed cell to `rowkey`, `status` and `calls`.

    A corrupt cell never fails the job. It yields no calls, and its bytes are kept as `damaged_cell`.
    """
    packed_rows = df.filter(F.col(PACKED_DAY).isNotNull())
    decoded = packed_rows.select(KEY, PACKED_DAY, decode_day(PACKED_DAY).alias("day"))
    corrupt_bytes = F.when(is_corrupt("day.status"), F.col(PACKED_DAY))
    return decoded.select(
        KEY, "day.status", "day.calls", corrupt_bytes.alias("damaged_cell")
    )


def find_corrupt_cells(decoded: DataFrame) -> DataFrame:
    """Return the corrupt cells, with their decode status as `problem`."""
    corrupt = decoded.filter(is_corrupt("status"))
    return corrupt.select(
        KEY, F.col("damaged_cell").alias(PACKED_DAY), F.col("status").alias("problem")
    )


def packed_calls(decoded: DataFrame) -> DataFrame:
    """Explode the decoded cells that have a series key into one row per call, with its `pnum`."""
    return unpack_days(series_rows(decoded.select(KEY, "calls")))


def append_cells(df: DataFrame, new_bundles: DataFrame) -> DataFrame:
    """Append encoded bundles to the stored calls. Packed days can be concatenated, so nothing is decoded."""
    stored, added = F.col(PACKED_DAY), F.col("added")
    updates = {
        PACKED_DAY: F.coalesce(
            F.concat(stored, added[PACKED_DAY]), stored, added[PACKED_DAY]
        )
    }
    if "call_count" in df.columns:
        stored_count = F.when(stored.isNull(), 0).otherwise(F.col("call_count"))
        updates["call_count"] = F.coalesce(
            stored_count + added["call_count"], "call_count"
        )
    new_bundles = new_bundles.select(
        KEY, F.struct(PACKED_DAY, "call_count").alias("added")
    )
    return df.join(new_bundles, KEY, "full").withColumns(updates).drop("added")


def get_rejected_appends(
    records: DataFrame, blocked_keys: DataFrame, zone: str
) -> DataFrame:
    """Return the raw records that cannot be appended, with the reason in `problem`, in a single pass.

    These are the invalid records and those targeting an unreadable cell listed in `blocked_keys`.
    """
    # Duplicates share a `seq`, so the salt needs the input partition ID to distribute them.
    keyed = records.withColumns({KEY: day_key(zone), "task": F.spark_partition_id()})
    blocked_days = blocked_keys.select(KEY, F.lit(True).alias("is_blocked"))
    flagged = salted_join(
        keyed, blocked_days, on=[KEY], spread_by=["seq", "task"], how="left"
    )
    reason = F.when(F.col("is_blocked"), "unreadable_cell")
    return get_rejected_records(flagged, need_all_fields=True, otherwise=reason).select(
        *records.columns, "problem"
    )


def number_calls_newest_first(bundles: DataFrame) -> DataFrame:
    """Explode bundles into calls, numbered in `position` by key, then descending date, then `stored_position`."""

    def to_sort_entry(call: Column, stored_position: Column) -> Column:
        return F.struct(
            call["date"],
            -stored_position,
            stored_position.alias("stored_position"),
            call.alias("call"),
        )

    # Each day's array is sorted within its row, so only the call counts need a running sum across partitions.
    with_offsets = order_rows(with_call_count(bundles), [KEY]).with_running_sum(
        "through", F.col("call_count")
    )
    calls = with_offsets.to_frame().select(
        KEY,
        (F.col("through") - F.col("call_count")).alias("before"),
        F.posexplode(
            F.sort_array(F.transform("calls", to_sort_entry), asc=False)
        ).alias("place", "entry"),
    )
    position = F.col("before") + F.col("place")
    return calls.select(
        position.alias("position"), KEY, "entry.stored_position", "entry.call.*"
    )


def packable_rows(df: DataFrame) -> DataFrame:
    """Return the flat call rows that can be packed, with their `pnum`."""
    return series_rows(df).filter(all_present(CALL_FIELDS) & is_valid_date("date"))


def unpackable_rows(df: DataFrame) -> DataFrame:
    """Return the flat call rows that cannot be packed, with the `problem`: `bad_key`, `bad_date` or `missing_field`."""
    reason = (
        F.when(~is_series_key(KEY), "bad_key")
        .when(~is_valid_date("date"), "bad_date")
        .when(~all_present(CALL_FIELDS), "missing_field")
    )
    calls = df.filter(any_present(CALL_FIELDS)).select(
        KEY, *CALL_FIELDS, reason.alias("problem")
    )
    return calls.filter(F.col("problem").isNotNull())


def flat_to_packed(df: DataFrame, zone: str) -> DataFrame:
    """Pack flat call rows by subscriber and call day, ordering each day from its oldest key to its newest."""
    # Keys that differ only in their last six digits share a chunk, which spans 1,000 seconds.
    calls = series_rows(df).withColumn(
        "piece", F.left(extract_key_timestamp(KEY), F.lit(TIME_DIGITS - 6))
    )
    return _pack_days(calls, zone, order=KEY, ascending=False)


def packed_to_flat(decoded: DataFrame, zone: str) -> DataFrame:
    """Flatten packed days to one row per call with a valid date.

    If a subscriber has several calls in the same second, keep the last one from the bundle with the greatest key
    and count the others in `overwritten`.
    """
    calls = (
        packed_calls(decoded)
        .filter(is_valid_date("date"))
        .withColumnRenamed(KEY, "bundle_key")
    )
    last_call = F.max_by(F.struct(*CALL_FIELDS), F.struct("bundle_key", "position"))
    deduplicated = calls.groupBy(call_key(zone).alias(KEY)).agg(
        last_call.alias("call"), F.count("*").alias("calls")
    )
    return deduplicated.select(KEY, "call.*", (F.col("calls") - 1).alias("overwritten"))
