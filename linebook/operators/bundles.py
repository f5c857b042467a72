"""Daily bundles: one row per subscriber and day, with that day's calls in a nested `calls` array.

The array is in insertion order, which may differ from time order, and duplicate calls are preserved. A bundle
is a single row, so one subscriber's complete day (but never more than that) must fit in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.clock import day_of
from linebook.functions.wire import is_complete
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.calls import filter_valid_records
from linebook.operators.lists import collect_chunks, join_pieces, with_chunk_id
from linebook.operators.puts import apply_puts
from linebook.operators.series import day_key


def collect_daily_chunks(
    calls: DataFrame, zone: str, order_by: str, item: Column, ascending: bool = True
) -> DataFrame:
    """Apply `collect_chunks` to valid flat calls per `pnum` and day, keying the result by that day's `rowkey`."""
    valid_calls = filter_valid_records(calls).withColumn("day", day_of("date"))
    chunks = collect_chunks(
        valid_calls, order_by, item, group=["pnum", "day"], ascending=ascending
    )
    dated_chunks = chunks.withColumn("date", F.concat("day", F.lit("000000")))
    return dated_chunks.select(day_key(zone).alias(KEY), "piece", "items")


def pack_days(records: DataFrame, zone: str) -> DataFrame:
    """Group raw records into daily bundles, with calls in ascending `seq` order."""
    chunks = collect_daily_chunks(
        with_chunk_id(records), zone, "seq", F.struct(*CALL_FIELDS)
    )
    return join_pieces(chunks.withColumnRenamed("items", "calls"))


def unpack_days(bundles: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode bundles into one row per call, with the bundle's other columns and the call's zero-based `position`.

    With `keep_empty`, a bundle without calls produces one row at position -1.
    """
    other_cols = [column for column in bundles.columns if column != "calls"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    calls = bundles.select(*other_cols, explode("calls").alias("position", "call"))
    return calls.select(
        *other_cols, F.coalesce("position", F.lit(-1)).alias("position"), "call.*"
    )


def with_call_count(bundles: DataFrame) -> DataFrame:
    """Add `call_count`, the size of the `calls` array, or 0 if it is null."""
    return bundles.withColumn(
        "call_count", F.coalesce(F.array_size("calls"), F.lit(0)).cast("long")
    )


def inspect_bundles(bundles: DataFrame, position: int) -> DataFrame:
    """Return each bundle's `call_count` and its call at the zero-based `position`, or nulls if there is none."""
    call = F.get("calls", position).alias("call")
    return (
        with_call_count(bundles)
        .select(KEY, "call_count", call)
        .select(KEY, "call_count", "call.*")
    )


def validate_bundles(bundles: DataFrame) -> DataFrame:
    """Count each bundle's calls that lack a required field, and report the first one's position and missing fields."""
    invalid_positions = F.transform(
        "calls", lambda call, position: F.when(~is_complete(call), position)
    )
    checked = bundles.withColumn("bad", F.array_compact(invalid_positions))
    first_invalid = F.get("bad", 0)
    call = F.get("calls", first_invalid)
    missing_fields = F.concat_ws(
        ",", *(F.when(call[name].isNull(), name) for name in CALL_FIELDS)
    )
    return checked.select(
        KEY,
        first_invalid.isNull().alias("valid"),
        F.coalesce(F.array_size("bad"), F.lit(0)).cast("long").alias("bad_calls"),
        first_invalid.alias("first_bad_position"),
        F.when(first_invalid.isNotNull(), missing_fields).alias("missing_fields"),
    )


def merge_bundles(bundles: DataFrame, late: DataFrame) -> DataFrame:
    """Append late-arriving batches (`seq`, `rowkey`, `calls`) in ascending `seq` order, creating bundles as needed."""
    chunks = collect_chunks(with_chunk_id(late), "seq", F.coalesce("calls", F.array()))
    late_calls = join_pieces(
        chunks.select(KEY, "piece", F.flatten("items").alias("_added"))
    )
    merged_calls = F.coalesce(F.concat("calls", "_added"), "_added", "calls")
    return (
        bundles.join(late_calls, KEY, "full")
        .withColumn("calls", merged_calls)
        .drop("_added")
    )


def replace_bundles(bundles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest non-null re-sent bundle (`seq`, `rowkey`, `calls`) per key, with its `seq` as `source_seq`."""
    latest_updates = (
        updates.filter(F.col("calls").isNotNull())
        .groupBy(KEY)
        .agg(F.max_by("calls", "seq").alias("calls"), F.max("seq").alias("source_seq"))
    )
    return apply_puts(bundles, latest_updates)
