"""Streaming upserts that keep the maximum or latest value for each key.

These merges are idempotent, so the streams need no deduplication state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linebook.model import CALL_FIELDS, KEY
from linebook.operators.calls import get_rejected_records, filter_valid_records
from linebook.operators.lines import LineFormat, keyed_lines
from linebook.operators.merge_rules import (
    UnionCallsBySeq,
    MaxRowWins,
    MergeRule,
    LatestCellWins,
)
from linebook.operators.series import call_puts, day_key
from linebook.sources.table import BatchId, StoredTable
from linebook.streaming.runner import start_table_stream, read_once


def stream_puts(
    puts: DataFrame, target: str, columns: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Upsert `columns` from partial puts. A late put never overwrites a cell written with a higher `seq`."""
    rule = LatestCellWins()
    return _merge_into(
        rule.stamp(puts.select(KEY, "seq", *columns)), target, rule, every
    )


def stream_lines(
    lines: DataFrame, target: str, line_format: LineFormat, every: str | None = None
) -> StreamingQuery:
    """Import text lines. As in a bulk import, the line that sorts last wins for each key, regardless of batch order."""
    rule = LatestCellWins(by="_line")
    line = F.col("value")
    puts = keyed_lines(lines, line_format).select(
        KEY, line.alias(rule.by), *line_format.cells(line)
    )
    return _merge_into(rule.stamp(puts), target, rule, every)


def stream_newest_calls(
    records: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest call per subscriber by date, breaking ties by the highest `seq`."""
    calls = filter_valid_records(records).select("pnum", "seq", *CALL_FIELDS)
    return _merge_into(
        calls, target, MaxRowWins(key=["pnum"], by=["date", "seq"]), every
    )


def stream_series(
    records: DataFrame, target: str, zone: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table with one row per call. Invalid records go to the `records` quarantine table."""
    rule = LatestCellWins()

    def process_batch(
        batch_df: DataFrame, table: StoredTable, batch_id: BatchId
    ) -> None:
        with read_once(batch_df):
            table.quarantine("records").append(
                get_rejected_records(batch_df), batch=batch_id
            )
            table.append(
                rule.combine(rule.stamp(call_puts(batch_df, zone))), rule, batch_id
            )

    return start_table_stream(records, target, process_batch, every)


def stream_bundles(
    records: DataFrame, target: str, zone: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily call bundles sorted by ascending `seq`. Late calls are merged into past days in order."""
    single_call_bundles = filter_valid_records(records).select(
        day_key(zone).alias(KEY),
        F.array(F.struct(*CALL_FIELDS)).alias("calls"),
        F.array("seq").alias("_seqs"),
    )
    return _merge_into(single_call_bundles, target, UnionCallsBySeq(), every)


def _merge_into(
    stream: DataFrame, target: str, rule: MergeRule, every: str | None
) -> StreamingQuery:
    return start_table_stream(
        stream,
        target,
        lambda batch_df, table, batch_id: table.append(
            rule.combine(batch_df), rule, batch_id
        ),
        every,
    )
