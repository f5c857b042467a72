"""Checks on stored tables: wrong keys, calls that overwrite each other, copies that differ, and sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import any_present, byte_size, total
from linebook.functions.clock import day_of, is_valid_date, month_of
from linebook.functions.keys import SUFFIX_LENGTH, is_series_key, key_subscriber
from linebook.functions.wire import framed_size
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.calls import usable_records
from linebook.operators.packed import decode_bundles, packable_rows, packed_calls
from linebook.operators.puts import overlay
from linebook.operators.scans import cell_columns, select_columns
from linebook.operators.series import call_key, series_rows
from linebook.operators.skew import HotKeys, salted_join
from linebook.workspace import materialize


def faulty_keys(rows: DataFrame, zone: str) -> DataFrame:
    """The call rows with a `problem`: `bad_key`, `bad_date`, or a `time_mismatch` between key and date.

    For a mismatch, `correct_rowkey` is where the call belongs and `occupied` tells whether a row is there.
    """
    calls = rows.filter(any_present(CALL_FIELDS)).withColumn(
        "pnum", key_subscriber(KEY)
    )
    unusable = F.when(~is_series_key(KEY), "bad_key").when(
        ~is_valid_date("date"), "bad_date"
    )
    correct_key = F.when(F.col("problem").isNull(), call_key(zone))
    faulty = (
        calls.withColumn("problem", unusable)
        .select(KEY, "problem", correct_key.alias("correct_rowkey"))
        .filter(~F.col(KEY).eqNullSafe(F.col("correct_rowkey")))
    )
    taken = rows.select(F.col(KEY).alias("correct_rowkey"), F.lit(True).alias("taken"))
    return salted_join(
        faulty, taken, on=["correct_rowkey"], spread_by=[KEY], how="left"
    ).select(
        KEY,
        F.coalesce("problem", F.lit("time_mismatch")).alias("problem"),
        "correct_rowkey",
        F.when(F.col("correct_rowkey").isNotNull(), F.col("taken").isNotNull()).alias(
            "occupied"
        ),
    )


def key_repairs(rows: DataFrame, zone: str) -> DataFrame:
    """The `faulty_keys` that can be put right without overwriting anything, as `rowkey` and `correct_rowkey`.

    A key is taken only by a call that stays there. If several calls belong under one key, the one with the least key
    gets it. A call may thus wait for another to move, and that for a third. Each pass follows such chains twice as
    far as the one before, until no more of them are found to end at a call that stays.
    """
    wanted = faulty_keys(rows, zone).filter(F.col("correct_rowkey").isNotNull())
    claims = materialize(
        wanted.groupBy("correct_rowkey").agg(F.min(KEY).alias(KEY)), "key-claims"
    )
    staying = rows.filter(any_present(CALL_FIELDS)).join(claims, KEY, "left_anti")
    in_the_way = staying.select(F.col(KEY).alias("ahead"), F.lit(True).alias("blocked"))
    chains = claims.withColumn("ahead", F.col("correct_rowkey")).join(
        in_the_way, "ahead", "left"
    )
    chains = materialize(chains, "key-chains")
    known = 0
    while known < (known := chains.filter("blocked").count()):
        onward = chains.select(
            F.col(KEY).alias("ahead"), F.struct("ahead", "blocked").alias("next")
        )
        doubled = {
            "ahead": F.col("next.ahead"),
            "blocked": F.coalesce("blocked", "next.blocked"),
        }
        chains = materialize(
            chains.join(onward, "ahead", "left").withColumns(doubled).drop("next"),
            "key-chains",
        )
    return chains.filter(F.col("blocked").isNull()).select(KEY, "correct_rowkey")


def move_calls(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Carry out `key_repairs`. Only the call cells move: other cells stay under the old key and under the new one."""
    others = [column for column in cell_columns(rows) if column not in CALL_FIELDS]
    moving = rows.join(repairs, KEY)
    vacated = rows.join(repairs, KEY, "left_anti").unionByName(
        select_columns(moving, others), allowMissingColumns=True
    )
    return overlay(
        vacated, moving.select(F.col("correct_rowkey").alias(KEY), *CALL_FIELDS)
    )


def key_collisions(records: DataFrame, zone: str) -> DataFrame:
    """The keys that several calls share, with the call that wins and the number of differing `variants`."""
    calls = usable_records(records).select("seq", "pnum", *CALL_FIELDS)
    # Collisions are rare, so one narrow aggregation finds them before any whole call is shuffled.
    seconds = calls.groupBy("pnum", "date").agg(
        (F.min("seq") < F.max("seq")).alias("is_shared")
    )
    shared = materialize(
        seconds.filter("is_shared").drop("is_shared"), "shared-seconds"
    )
    return (
        HotKeys(records, ["pnum", "date"])
        .join(calls.distinct(), shared, spread_by=["seq"], how="left_semi")
        .groupBy(call_key(zone).alias(KEY))
        .agg(
            F.count("*").alias("calls"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("winning_seq"),
            F.count_distinct(F.struct("dnum", "length", "type")).alias("variants"),
        )
    )


def table_differences(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The keys that are `source_only`, `target_only` or `different`, the last with the `differing` columns.

    A copy turns absent cells into empty ones, so the two count as equal.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        cells = [F.coalesce(column, F.lit("")).alias(column) for column in columns]
        return rows.select(KEY, F.struct(*cells).alias(name))

    ours, theirs = F.col("source"), F.col("target")
    status = (
        F.when(theirs.isNull(), "source_only")
        .when(ours.isNull(), "target_only")
        .otherwise("different")
    )
    differing = F.concat_ws(
        ",", *(F.when(ours[column] != theirs[column], column) for column in columns)
    )
    return (
        side(source, "source")
        .join(side(target, "target"), KEY, "full")
        .filter(~ours.eqNullSafe(theirs))
        .select(
            KEY,
            status.alias("status"),
            F.nullif(differing, F.lit("")).alias("differing"),
        )
    )


def flat_against_packed(rows: DataFrame) -> DataFrame:
    """For each subscriber and day that is stored both ways, count the calls that only one way has."""

    def dated(calls: DataFrame, is_flat: bool) -> DataFrame:
        return calls.filter(is_valid_date("date")).select(
            "pnum", *CALL_FIELDS, F.lit(is_flat).alias("is_flat")
        )

    flat, packed = F.col("flat"), F.col("packed")
    return (
        dated(series_rows(rows), True)
        .union(dated(packed_calls(decode_bundles(rows)), False))
        .groupBy("pnum", *CALL_FIELDS)
        .agg(
            F.count_if("is_flat").alias("flat"),
            F.count_if(~F.col("is_flat")).alias("packed"),
        )
        .groupBy("pnum", day_of("date").alias("day"))
        .agg(
            F.sum(flat).alias("flat_calls"),
            F.sum(packed).alias("packed_calls"),
            F.sum(flat - F.least(flat, packed)).alias("flat_only"),
            F.sum(packed - F.least(flat, packed)).alias("packed_only"),
        )
        .filter((F.col("flat_calls") > 0) & (F.col("packed_calls") > 0))
    )


def packing_savings(rows: DataFrame) -> DataFrame:
    """Per month, the key and value bytes of calls in a store that repeats the key for every cell.

    The packed size is worked out from the sizes of the fields; nothing is packed for it.
    """
    sizes = [byte_size(name) for name in CALL_FIELDS]
    days = (
        packable_rows(rows)
        .groupBy("pnum", day_of("date").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            F.sum(sum(sizes)).alias("flat_bytes"),
            F.sum(framed_size(sum(map(framed_size, sizes)))).alias("packed_bytes"),
        )
    )
    key_bytes = byte_size("pnum") + SUFFIX_LENGTH
    return days.groupBy(month_of("day").alias("month")).agg(
        F.sum("calls").alias("calls"),
        F.count("*").alias("bundles"),
        F.sum(key_bytes * F.col("calls") * len(CALL_FIELDS)).alias("flat_key_bytes"),
        F.sum("flat_bytes").alias("flat_value_bytes"),
        F.sum(key_bytes).alias("packed_key_bytes"),
        F.sum("packed_bytes").alias("packed_value_bytes"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column: how many cells are present, absent, empty and distinct, and how large they are."""
    columns = cell_columns(rows)

    def cell(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("qualifier"),
            F.col(column).cast("binary").alias("value"),
        )

    counted = (
        rows.select(F.inline(F.array(*map(cell, columns))))
        .groupBy("qualifier", "value")
        .count()
    )
    # A column of an empty table still gets its row.
    nothing = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(None).cast("binary"), F.lit(0)
    )
    size, count = byte_size("value"), F.col("count")
    return (
        counted.union(nothing)
        .groupBy("qualifier")
        .agg(
            total(F.when(size.isNotNull(), count)).alias("present"),
            total(F.when(size.isNull(), count)).alias("absent"),
            total(F.when(size == 0, count)).alias("empty"),
            F.count("value").alias("distinct_values"),
            total(size * count).alias("total_bytes"),
            F.coalesce(F.max(size), F.lit(0)).alias("max_bytes"),
        )
    )
