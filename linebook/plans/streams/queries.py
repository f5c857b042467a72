"""Predefined streaming queries. Each replays a dataset in micro-batches and returns the final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linebook.model import PERSON_COLUMNS
from linebook.operators.bundles import unpack_days
from linebook.operators.lines import PERSON_LINES
from linebook.plans.defaults import ZONE
from linebook.plans.staging import stage_table_copy
from linebook.sources.datasets import read_dataset
from linebook.sources.table import StoredTable
from linebook.streaming import upserts
from linebook.streaming.bursts import stream_bursts
from linebook.streaming.feeds import replay
from linebook.streaming.sessions import stream_sessions
from linebook.streaming.traffic import stream_traffic
from linebook.workspace import new_folder


def stream_upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of partial puts into a copy of the person table."""
    target = stage_table_copy(spark, data_dir, "people")
    puts_df = replay(read_dataset(spark, data_dir, "people_puts"))
    return _await_and_compact(
        spark, upserts.stream_puts(puts_df, target, [*PERSON_COLUMNS, "weight"]), target
    )


def stream_import_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest text files into a new person table as they arrive."""
    target = new_folder(spark, "people")
    lines_df = replay(read_dataset(spark, data_dir, "people_lines"), file_format="text")
    return _await_and_compact(
        spark, upserts.stream_lines(lines_df, target, PERSON_LINES), target
    )


def stream_load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the call stream into a table with one row per call."""
    return _backfill_calls(spark, data_dir, upserts.stream_series, zone=ZONE)


def stream_pack_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the call stream into day bundles, merging in late-arriving calls, and return the unpacked calls."""
    return unpack_days(
        _backfill_calls(spark, data_dir, upserts.stream_bundles, zone=ZONE)
    )


def stream_latest_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table of each subscriber's latest call from the call stream."""
    return _backfill_calls(spark, data_dir, upserts.stream_newest_calls)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by hour, including a count of records that arrived over an hour late."""
    return _backfill_calls(spark, data_dir, stream_traffic)


def stream_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's calls, closing a session after 30 minutes without a new call."""
    return _backfill_calls(spark, data_dir, stream_sessions)


def stream_dialing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for five or more distinct numbers dialled within ten minutes."""
    return _backfill_calls(spark, data_dir, stream_bursts)


def _backfill_calls(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], **options
) -> DataFrame:
    target = new_folder(spark, job.__name__)
    records_df = replay(read_dataset(spark, data_dir, "call_records"))
    return _await_and_compact(spark, job(records_df, target, **options), target)


def _await_and_compact(
    spark: SparkSession, query: StreamingQuery, target: str
) -> DataFrame:
    """Wait for the backfill to finish and return the table, compacted to avoid merging batches on every read."""
    query.awaitTermination()
    return StoredTable(spark, target).compact().read()
