"""Hourly traffic counts from the call stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linebook.functions.cells import total
from linebook.functions.clock import (
    SECONDS_PER_HOUR,
    hour_of,
    local_seconds,
    seconds_to_timestamp_ntz,
)
from linebook.operators.calls import is_outgoing, talk_seconds, filter_valid_records
from linebook.operators.merge_rules import Totals
from linebook.sources.table import BatchId, StoredTable
from linebook.streaming.ledger import CallLedger
from linebook.streaming.runner import start_table_stream


def stream_traffic(
    records: DataFrame,
    target: str,
    late_after: int = SECONDS_PER_HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly totals of `calls`, `outgoing` and `total_length`, updating past hours as late calls arrive.

    `late_calls` counts the calls that were logged more than `late_after` seconds after they started.
    """
    start_seconds = local_seconds("date")
    calls = filter_valid_records(records).select(
        "seq",
        start_seconds.alias("second"),
        hour_of("date").alias("hour"),
        is_outgoing().alias("is_outgoing"),
        talk_seconds().alias("talk"),
        (
            F.col("logged_at") > seconds_to_timestamp_ntz(start_seconds + late_after)
        ).alias("is_late"),
    )

    def process_batch(
        batch_df: DataFrame, table: StoredTable, batch_id: BatchId
    ) -> None:
        new_calls = CallLedger(table).admit(batch_df, batch_id).calls
        counts = new_calls.groupBy("hour").agg(
            F.count("*").alias("calls"),
            F.count_if("is_outgoing").alias("outgoing"),
            total("talk").alias("total_length"),
            F.count_if("is_late").alias("late_calls"),
        )
        table.append(counts, Totals(key=["hour"]), batch_id)

    return start_table_stream(calls, target, process_batch, every)
