"""Alerts for subscribers who dial many distinct numbers in a short time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linebook.functions.cells import is_non_empty
from linebook.functions.clock import SECONDS_PER_DAY, format_date, local_seconds
from linebook.functions.literals import is_among
from linebook.operators.calls import is_outgoing, filter_valid_records
from linebook.operators.merge_rules import MaxRowWins
from linebook.operators.skew import salted_join
from linebook.sources.table import BatchId, StoredTable
from linebook.streaming.ledger import CallLedger
from linebook.streaming.runner import start_table_stream

# A window's call count only increases, so the alert with the most calls is the latest.
_MERGE_RULE = MaxRowWins(key=["pnum", "window_start"], by=["calls"])

# Counts are bucketed by day and subscriber hash, so scans can skip other days and most subscribers.
_BUCKETS_PER_DAY = 16


def stream_bursts(
    records: DataFrame,
    target: str,
    min_numbers: int = 5,
    window: int = 600,
    slide: int = 300,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per subscriber and sliding window with at least `min_numbers` distinct numbers dialled.

    Windows last `window` seconds and start every `slide` seconds. A companion table stores the call counts per
    window and dialled number. Each batch reads only the windows it adds calls to, so a late call re-aggregates
    only its own subscriber's windows and can still raise or update an alert.
    """
    if not 0 < slide <= window <= SECONDS_PER_DAY or window % slide:
        raise ValueError(
            "the window must be a multiple of the slide and at most one day"
        )
    outgoing = filter_valid_records(records).filter(
        is_outgoing() & is_non_empty("dnum")
    )
    calls = outgoing.select(
        "seq", "pnum", "dnum", local_seconds("date").alias("second")
    )

    def count_calls_per_window(new_calls: DataFrame) -> DataFrame:
        latest_start = F.col("second") - F.col("second") % slide
        window_start = F.explode(
            F.sequence(latest_start - (window - slide), latest_start, F.lit(slide))
        )
        counts = (
            new_calls.withColumn("start", window_start)
            .groupBy("pnum", "start", "dnum")
            .count()
        )
        bucket = F.floor(F.col("start") / SECONDS_PER_DAY) * _BUCKETS_PER_DAY + F.pmod(
            F.hash("pnum"), _BUCKETS_PER_DAY
        )
        return counts.withColumn("shelf", bucket).sortWithinPartitions("shelf")

    def process_batch(
        batch_df: DataFrame, table: StoredTable, batch_id: BatchId
    ) -> None:
        counts_table = table.companion(
            "dialled", key=["shelf", "pnum", "start", "dnum"]
        )
        counts_table.append(
            count_calls_per_window(CallLedger(table).admit(batch_df, batch_id).calls),
            batch=batch_id,
        )
        alerts = (
            changed_windows(counts_table)
            .groupBy("pnum", "start")
            .agg(
                F.sum("count").alias("calls"), F.count_distinct("dnum").alias("numbers")
            )
            .filter(F.col("numbers") >= min_numbers)
            .select(
                "pnum", format_date("start").alias("window_start"), "calls", "numbers"
            )
        )
        table.append(alerts, _MERGE_RULE, batch_id)

    return start_table_stream(calls, target, process_batch, every)


def changed_windows(counts_table: StoredTable) -> DataFrame:
    """Return all stored counts for the windows updated by the latest batch."""
    latest_batch = counts_table.last_batch()
    buckets = latest_batch.agg(F.collect_set("shelf")).first()[0]
    candidates = counts_table.read().filter(is_among("shelf", buckets))
    window_keys = latest_batch.select("pnum", "start").distinct()
    return salted_join(
        candidates,
        window_keys,
        on=["pnum", "start"],
        spread_by=["dnum"],
        how="left_semi",
    )
