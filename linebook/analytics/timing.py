"""Temporal analysis of calls: call leg matching, callback detection and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebook.functions.cells import is_non_empty
from linebook.functions.clock import SECONDS_PER_DAY, format_date, local_seconds
from linebook.operators.calls import (
    deduplicate_calls,
    is_incoming,
    is_outgoing,
    talk_seconds,
    filter_valid_records,
)
from linebook.operators.ordering import order_rows
from linebook.operators.skew import HotKeys, salted_join
from linebook.workspace import materialize

# Each subscriber's timeline is split into blocks of this many seconds to bound the window partition size.
_SWEEP_BLOCK_SIZE = 1_000_000


def match_legs(records: DataFrame, tolerance: int = 5) -> DataFrame:
    """Match each outgoing call to a subscriber with the callee's nearest incoming leg.

    A match has the numbers swapped and is at most `tolerance` seconds apart; ties are broken by the lowest
    `seq`. `incoming_seq` and `drift_seconds` are null for unmatched calls.
    """
    block_size = 16 * (tolerance + 1)
    subscribers = materialize(
        filter_valid_records(records).select(F.col("pnum").alias("dnum")).distinct(),
        "subscribers",
    )
    outgoing = _select_call_legs(records, is_outgoing()).distinct()
    internal_calls = HotKeys(records, ["dnum"]).join(
        outgoing, subscribers, spread_by=["seq"], how="left_semi"
    )
    binned_calls = materialize(internal_calls, "internal-calls").withColumn(
        "block", F.floor(F.col("second") / block_size)
    )
    candidates = _candidates_by_block(
        _select_call_legs(records, is_incoming()), block_size, tolerance
    )

    def rank_candidate(candidate: Column) -> Column:
        drift = candidate["second"] - F.col("second")
        sort_key = F.struct(
            F.abs(drift),
            candidate["seq"].alias("incoming_seq"),
            drift.alias("drift_seconds"),
        )
        return F.when(F.abs(drift) <= tolerance, sort_key)

    return (
        salted_join(
            binned_calls,
            candidates,
            on=["pnum", "dnum", "block"],
            spread_by=["seq"],
            how="left",
        )
        .withColumn("match", F.array_min(F.transform("candidates", rank_candidate)))
        .select("seq", "pnum", "dnum", "match.incoming_seq", "match.drift_seconds")
    )


def _select_call_legs(records: DataFrame, direction_filter: Column) -> DataFrame:
    calls = filter_valid_records(
        records.filter(direction_filter & is_non_empty("dnum"))
    )
    return calls.select("seq", "pnum", "dnum", local_seconds("date").alias("second"))


def _candidates_by_block(
    incoming: DataFrame, block_size: int, tolerance: int
) -> DataFrame:
    """Collect the candidate incoming legs for each caller, callee and time block.

    Only the lowest `seq` in each second can match, so the block size bounds the length of each list.
    """
    first_block, last_block = (
        F.floor((F.col("second") + offset) / block_size)
        for offset in (-tolerance, tolerance)
    )
    return (
        incoming.groupBy(
            F.col("dnum").alias("pnum"), F.col("pnum").alias("dnum"), "second"
        )
        .agg(F.min("seq").alias("seq"))
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy("pnum", "dnum", "block")
        .agg(F.collect_list(F.struct("second", "seq")).alias("candidates"))
    )


def find_callbacks(
    records: DataFrame, max_wait_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Match each missed call with the subscriber's first callback, 1 to `max_wait_seconds` seconds later.

    This is an as-of join: missed and outgoing calls are sorted by descending time for each pair of numbers, and each
    missed call takes the preceding outgoing call in that order. The callback columns are null if there is no match.
    """
    is_missed = is_incoming() & (F.col("length") == "0")
    calls = filter_valid_records(
        records.filter(is_non_empty("dnum") & (is_missed | is_outgoing()))
    )
    events = calls.select(
        "seq",
        "pnum",
        "dnum",
        "date",
        (-local_seconds("date")).alias("time_back"),
        is_outgoing().cast("int").alias("is_outgoing"),
        F.bitwise_not("seq").alias("seq_back"),
    )
    outgoing_call = F.when(F.col("is_outgoing") == 1, F.struct("seq", "time_back"))
    missed_calls = (
        order_rows(
            events.distinct(),
            ["time_back", "is_outgoing", "seq_back"],
            group=["pnum", "dnum"],
            like=events,
        )
        .with_previous("callback", outgoing_call)
        .to_frame()
        .filter(F.col("is_outgoing") == 0)
    )
    wait_seconds = F.col("time_back") - F.col("callback.time_back")
    return missed_calls.select(
        "seq",
        "pnum",
        "dnum",
        "date",
        F.when(wait_seconds <= max_wait_seconds, F.col("callback.seq")).alias(
            "callback_seq"
        ),
        F.when(wait_seconds <= max_wait_seconds, wait_seconds).alias("wait_seconds"),
    )


def peak_concurrency(records: DataFrame) -> DataFrame:
    """Compute each subscriber's peak number of concurrent answered calls and the first second it was reached.

    Uses a sweep line: each call emits +1 at its start and -1 at its end. The running total is computed within
    time blocks and then across blocks, so no task sorts a subscriber's entire history.
    """
    calls = deduplicate_calls(
        records,
        "pnum",
        local_seconds("date").alias("start"),
        talk_seconds().alias("talk"),
    )
    events = F.stack(
        F.lit(2), "start", F.lit(1), F.col("start") + F.col("talk"), F.lit(-1)
    )
    deltas = (
        calls.filter(F.col("talk") > 0)
        .select("pnum", events.alias("second", "step"))
        .groupBy("pnum", "second")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("calls")
        )
        .withColumn("block", F.floor(F.col("second") / _SWEEP_BLOCK_SIZE))
    )

    block_window = Window.partitionBy("pnum", "block")
    block_stats = (
        deltas.withColumn("rise", F.sum("change").over(block_window.orderBy("second")))
        .withColumn("highest", F.max("rise").over(block_window))
        .groupBy("pnum", "block", "highest")
        .agg(
            F.sum("change").alias("change"),
            F.sum("calls").alias("calls"),
            F.min(F.when(F.col("rise") == F.col("highest"), F.col("second"))).alias(
                "second"
            ),
        )
    )

    active_at_block_start = F.sum("change").over(
        Window.partitionBy("pnum").orderBy("block")
    ) - F.col("change")
    return (
        block_stats.withColumn("peak", active_at_block_start + F.col("highest"))
        .groupBy("pnum")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("peak").alias("peak_calls"),
            format_date(F.max_by("second", F.struct("peak", -F.col("second")))).alias(
                "peak_date"
            ),
        )
    )
