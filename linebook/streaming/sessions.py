"""Sessionize the call stream: group each subscriber's calls into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linebook.functions.cells import total
from linebook.functions.clock import SECONDS_PER_DAY, format_date, local_seconds
from linebook.functions.literals import is_among
from linebook.operators.calls import talk_seconds, filter_valid_records
from linebook.operators.merge_rules import Totals
from linebook.sources.table import BatchId, StoredTable
from linebook.streaming.ledger import DeduplicatedBatch, CallLedger, days_around
from linebook.streaming.runner import start_table_stream

# Sessions are keyed by their start day, or by this sentinel if they last longer than a day.
_LONG_SESSION_DAY = -1

# When sessions merge, negated rows retract the originals in the same write that adds the merged session.
_MERGE_RULE = Totals(key=["_day", "pnum", "first_date", "last_date"])


def stream_sessions(
    records: DataFrame, target: str, gap: int = 1_800, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per session. A session ends when no call starts for more than `gap` seconds.

    A late call can extend a session of any age or merge two sessions. Each batch reads and rewrites only the
    sessions close in time to its own calls.
    """
    if not 0 < gap <= SECONDS_PER_DAY:
        raise ValueError("the gap must be between one second and one day")
    calls = filter_valid_records(records).select(
        "seq",
        "pnum",
        local_seconds("date").alias("second"),
        talk_seconds().alias("talk"),
    )

    def process_batch(
        batch_df: DataFrame, table: StoredTable, batch_id: BatchId
    ) -> None:
        deduplicated = CallLedger(table).admit(batch_df, batch_id)
        spans = _call_spans(deduplicated.calls, gap)
        if table.exists():
            candidates = _read_candidate_sessions(table, deduplicated, gap)
            changes = _MERGE_RULE.combine(
                _to_session_rows(merge_spans(spans.union(candidates), gap), 1).union(
                    _to_session_rows(candidates, -1)
                )
            )
        else:
            changes = _to_session_rows(merge_spans(spans, gap), 1)
        table.append(changes, _MERGE_RULE, batch_id)

    return start_table_stream(calls, target, process_batch, every)


def merge_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each subscriber's spans (`first`, `last`, `calls`, `total_length`) that are at most `gap` seconds apart."""
    by_start = Window.partitionBy("pnum").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        max_previous_end.isNull() | (F.col("first") > max_previous_end + gap),
        F.col("first"),
    )
    return (
        spans.withColumn("opens", session_start)
        .withColumn("start", F.max("opens").over(by_start))
        .groupBy("pnum", F.col("start").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("calls").alias("calls"),
            F.sum("total_length").alias("total_length"),
        )
    )


def _call_spans(calls: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate calls into one span per subscriber and time bucket of `gap` seconds.

    Calls in the same bucket always share a session. The number of spans per subscriber is then bounded by the
    time range, regardless of call volume.
    """
    spans = calls.groupBy("pnum", F.floor(F.col("second") / gap).alias("slot")).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count("*").alias("calls"),
        total("talk").alias("total_length"),
    )
    return spans.drop("slot")


def _read_candidate_sessions(
    table: StoredTable, batch: DeduplicatedBatch, gap: int
) -> DataFrame:
    """Return a superset of the stored sessions affected by the batch's new calls, as spans."""
    days = days_around(batch.days, before=2, after=1) | {_LONG_SESSION_DAY}
    bounds = batch.calls.groupBy("pnum").agg(
        (F.min("second") - gap).alias("low"), (F.max("second") + gap).alias("high")
    )
    first = local_seconds("first_date")
    last = local_seconds("last_date")

    def filter_overlapping(sessions: DataFrame) -> DataFrame:
        candidates = sessions.filter(is_among("_day", days)).join(bounds, "pnum")
        return candidates.filter(
            (last >= F.col("low")) & (first <= F.col("high"))
        ).drop("low", "high")

    sessions = table.read(narrow=filter_overlapping)
    return sessions.select(
        "pnum", first.alias("first"), last.alias("last"), "calls", "total_length"
    )


def _to_session_rows(spans: DataFrame, sign: int) -> DataFrame:
    is_long = F.col("last") - F.col("first") > SECONDS_PER_DAY
    return spans.select(
        F.when(is_long, _LONG_SESSION_DAY)
        .otherwise(F.floor(F.col("first") / SECONDS_PER_DAY))
        .alias("_day"),
        "pnum",
        format_date("first").alias("first_date"),
        format_date("last").alias("last_date"),
        (F.col("calls") * sign).alias("calls"),
        (F.col("total_length") * sign).alias("total_length"),
    )
