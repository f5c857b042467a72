"""Consolidation of the three call storage formats into a single typed call history."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.clock import (
    is_valid_date,
    local_seconds,
    month_of,
    seconds_to_timestamp_ntz,
)
from linebook.functions.keys import is_series_key, extract_key_subscriber
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.bundles import unpack_days
from linebook.operators.calls import is_incoming, is_outgoing, talk_seconds
from linebook.operators.scans import select_columns
from linebook.operators.skew import salted_join

# Call storage formats in priority order, most trusted first.
SOURCES = ("flat", "packed", "nested")


def gathered_calls(df: DataFrame, decoded: DataFrame, bundles: DataFrame) -> DataFrame:
    """Union the calls from flat rows, decoded cells and nested bundles, adding their `source` and any `problem`."""
    inputs = select_columns(df, CALL_FIELDS), *(
        unpack_days(days.select(KEY, "calls")) for days in (decoded, bundles)
    )
    labelled = (
        calls.withColumn("source", F.lit(source))
        for calls, source in zip(inputs, SOURCES)
    )
    reason = F.when(~is_series_key(KEY), "bad_key").when(
        ~is_valid_date("date"), "bad_date"
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).withColumn("problem", reason)


def consolidate_calls(all_calls: DataFrame) -> DataFrame:
    """Return the valid calls with typed columns, deduplicated across sources on every field except length.

    Matching calls are taken from the highest-priority source that has any; duplicates within that source are kept.
    """
    dedup_key = F.struct(
        extract_key_subscriber(KEY).alias("pnum"), "dnum", "date", "type"
    )
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("source"))
    calls = all_calls.filter(F.col("problem").isNull()).withColumns(
        {"identity": dedup_key, "rank": source_rank}
    )
    rank_bounds = calls.groupBy("identity").agg(
        F.min("rank").alias("best"), F.max("rank").alias("worst")
    )
    multi_source_keys = rank_bounds.filter(F.col("best") < F.col("worst"))
    ranked = salted_join(
        calls,
        multi_source_keys,
        on=["identity"],
        spread_by=[KEY, "position"],
        how="left",
    )
    return ranked.filter(F.col("rank") == F.coalesce("best", "rank")).select(
        "identity.pnum",
        "dnum",
        month_of("date").alias("month"),
        seconds_to_timestamp_ntz(local_seconds("date")).alias("started_at"),
        talk_seconds().alias("seconds"),
        F.when(is_outgoing() | is_incoming(), is_outgoing()).alias("outgoing"),
        "source",
    )
