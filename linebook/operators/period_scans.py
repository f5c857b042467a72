"""Batched time-range scans.

Joining requests to rows on the subscriber would compare every request for a high-volume subscriber with every
one of its calls. Instead, the request bounds are sorted together with the calls. A running count of calls at
each bound converts a request into a range of row numbers, which an equi-join then fetches. The cost scales
with the input and output sizes rather than with their product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import is_non_empty
from linebook.functions.clock import is_valid_date, local_seconds
from linebook.functions.keys import SEPARATOR, series_key
from linebook.model import CALL_FIELDS, KEY
from linebook.operators.ordering import order_rows
from linebook.operators.scans import select_columns
from linebook.operators.skew import salted_join
from linebook.workspace import materialize

# The join key is the subscriber and the requested call type. Calls are numbered per join key.
_JOIN_KEY = ["pnum", "wanted"]
_ANY_TYPE = "*"
_CALLS_PER_PAGE = 32


def scan_periods(df: DataFrame, requests: DataFrame, zone: str) -> DataFrame:
    """Return the stored calls matching each request, newest first, with a zero-based `position`.

    A request has a unique `request_id`, a `pnum`, the period (`from_date`, `to_date`] and a `type` (null matches
    any). Calls with a null type pass every type filter. Requests without a number or valid dates return no rows.
    """
    ranges = _key_ranges(requests, zone)
    bounds = ranges.select(
        *_JOIN_KEY, "request_id", F.explode(F.array("start", "stop")).alias(KEY)
    )
    # A bound sorts before a call with the same key, so both bounds count only calls with strictly smaller keys.
    calls_and_bounds = (
        _calls_by_join_key(df, ranges)
        .withColumn("is_call", F.lit(1))
        .unionByName(bounds.withColumn("is_call", F.lit(0)), allowMissingColumns=True)
    )
    numbered_df = (
        order_rows(
            materialize(calls_and_bounds, "scan-entries"),
            order=[KEY, "is_call", "request_id"],
            group=_JOIN_KEY,
        )
        .with_running_sum("number", F.col("is_call"))
        .to_frame()
    )

    row_ranges = (
        numbered_df.filter(F.col("is_call") == 0)
        .groupBy("request_id", *_JOIN_KEY)
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
        .filter(F.col("first") <= F.col("last"))
    )
    first_page, last_page, page = (
        F.expr(f"`{name}` div {_CALLS_PER_PAGE}")
        for name in ("first", "last", "number")
    )
    requested_pages = materialize(row_ranges, "scan-spans").withColumn(
        "page", F.explode(F.sequence(first_page, last_page))
    )
    calls = numbered_df.filter(F.col("is_call") == 1).select(
        *_JOIN_KEY, page.alias("page"), "number", KEY, *CALL_FIELDS
    )
    return (
        salted_join(
            requested_pages, calls, on=[*_JOIN_KEY, "page"], spread_by=["request_id"]
        )
        .filter(F.col("number").between(F.col("first"), F.col("last")))
        .select(
            "request_id",
            (F.col("number") - F.col("first")).alias("position"),
            KEY,
            *CALL_FIELDS,
        )
    )


def _key_ranges(requests: DataFrame, zone: str) -> DataFrame:
    is_valid = (
        is_non_empty("pnum") & is_valid_date("from_date") & is_valid_date("to_date")
    )
    return requests.filter(is_valid & (F.col("from_date") < F.col("to_date"))).select(
        "request_id",
        "pnum",
        F.coalesce(F.concat(F.lit("="), "type"), F.lit(_ANY_TYPE)).alias("wanted"),
        series_key("pnum", local_seconds("to_date"), zone).alias("start"),
        series_key("pnum", local_seconds("from_date"), zone).alias("stop"),
    )


def _calls_by_join_key(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each call once per join key it may match, dropping calls of subscribers with no requests."""
    join_key_ranges = ranges.groupBy(*_JOIN_KEY).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    # A malformed key can also fall within a range, so the prefix before each separator is a candidate subscriber.
    separator_count = F.length(KEY) - F.length(F.replace(KEY, F.lit(SEPARATOR)))
    calls = (
        select_columns(df, CALL_FIELDS)
        .filter(F.col(KEY).contains(SEPARATOR))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), separator_count)))
        .withColumn(
            "pnum",
            F.call_function(
                "substring_index", F.col(KEY), F.lit(SEPARATOR), F.col("cut")
            ),
        )
    )
    requested_type = F.col("wanted")
    call_type = F.concat(F.lit("="), "type")
    return (
        salted_join(calls, join_key_ranges, on=["pnum"], spread_by=[KEY])
        .filter((F.col(KEY) >= F.col("start")) & (F.col(KEY) < F.col("stop")))
        .filter(
            (requested_type == _ANY_TYPE)
            | call_type.isNull()
            | (requested_type == call_type)
        )
        .select(*_JOIN_KEY, KEY, *CALL_FIELDS)
    )
