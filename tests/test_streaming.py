"""Check that streaming jobs produce the same table regardless of micro-batch boundaries or interruptions."""

import itertools
import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from linebook.model import PERSON_COLUMNS
from linebook.operators.bundles import unpack_days
from linebook.operators.lines import PERSON_LINES
from linebook.plans.expected import expected_sql
from linebook.plans.streams import queries
from linebook.sources.datasets import CALL_RECORD_SCHEMA, SCHEMAS, read_dataset
from linebook.sources.table import StoredTable
from linebook.streaming import upserts
from linebook.streaming.bursts import changed_windows, stream_bursts
from linebook.streaming.feeds import replay, read_file_stream
from linebook.streaming.sessions import stream_sessions
from linebook.streaming.traffic import stream_traffic
from tests.support.frames import (
    TIME_ZONE,
    assert_rows_equal,
    make_dataframe,
    write_parquet_file,
    record,
    run_sql,
    collect_tuples,
)
from tests.support.stops import stopping

JOBS = {
    queries.stream_load_calls: (
        "call_records",
        partial(upserts.stream_series, zone=TIME_ZONE),
    ),
    queries.stream_pack_days: (
        "call_records",
        partial(upserts.stream_bundles, zone=TIME_ZONE),
    ),
    queries.stream_latest_call: ("call_records", upserts.stream_newest_calls),
    queries.stream_hourly_traffic: ("call_records", stream_traffic),
    queries.stream_call_sessions: ("call_records", stream_sessions),
    queries.stream_dialing_bursts: ("call_records", stream_bursts),
    queries.stream_import_people: (
        "people_lines",
        partial(upserts.stream_lines, line_format=PERSON_LINES),
    ),
    queries.stream_upsert_people: (
        "people_puts",
        partial(upserts.stream_puts, columns=[*PERSON_COLUMNS, "weight"]),
    ),
}


def to_query_output(df: DataFrame) -> DataFrame:
    """Flatten the calls array, if present, so the table matches its query's output."""
    return (
        unpack_days(df) if dict(df.dtypes).get("calls", "").startswith("array") else df
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that writes records to a new input file and runs a streaming job on all available input."""
    file_ids = itertools.count()

    def write_and_process(job, records: list[tuple]) -> None:
        write_parquet_file(tmp_path / "inbox" / f"{next(file_ids)}.parquet", records)
        job(
            read_file_stream(spark, tmp_path / "inbox", CALL_RECORD_SCHEMA), table.path
        ).awaitTermination()

    return write_and_process


def test_stream_lines_preserves_other_columns_of_existing_row(spark, table, tmp_path):
    table.replace(
        make_dataframe(
            spark, [("1", "zoe", None, "180", "186", "note")], SCHEMAS["people"]
        )
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "people.txt").write_text("1,ann,,170\n")
    lines_df = read_file_stream(
        spark, tmp_path / "inbox", SCHEMAS["people_lines"], "text"
    )
    upserts.stream_lines(lines_df, table.path, PERSON_LINES).awaitTermination()
    assert_rows_equal(table.read(), [("1", "ann", "", "170", "186", "note")])


def test_late_call_merges_two_sessions(deliver, table):
    first = "20171214233000"
    middle = "20171215000000"
    last = "20171215003000"
    deliver(stream_sessions, [record(1, date=first), record(2, date=last)])
    assert_rows_equal(
        table.read(), [("a", first, first, 1, 5), ("a", last, last, 1, 5)]
    )
    deliver(stream_sessions, [record(3, date=middle), record(1, date=first)])
    assert_rows_equal(table.read(), [("a", first, last, 3, 15)])
    deliver(stream_sessions, [record(4, date=middle, length="n/a")])
    assert_rows_equal(table.compact().read(), [("a", first, last, 4, 15)])


def test_new_call_extends_multi_day_session(deliver, table):
    dates = [
        (datetime(2017, 12, 1) + timedelta(minutes=30 * step)).strftime("%Y%m%d%H%M%S")
        for step in range(300)
    ]
    records = [record(seq, date=date) for seq, date in enumerate(dates)]
    deliver(stream_sessions, records[:-1])
    deliver(stream_sessions, records[-1:])
    assert_rows_equal(table.read(), [("a", dates[0], dates[-1], 300, 1_500)])


def test_late_call_completes_burst_across_midnight(deliver, table):
    initial_records = [
        record(seq, dnum=str(seq), date="20171214235900") for seq in range(4)
    ]
    deliver(stream_bursts, initial_records)
    deliver(stream_bursts, initial_records)
    assert_rows_equal(table.read(), [])
    deliver(stream_bursts, [record(9, dnum="9", date="20171215000459")])
    assert_rows_equal(table.read(), [("a", "20171214235500", 5, 5)])


def test_late_call_recomputes_only_affected_subscriber_windows(deliver, table):
    initial_records = [
        record(seq, pnum=str(seq % 50), date=f"20171214{seq // 50:02d}0000")
        for seq in range(500)
    ]
    deliver(stream_bursts, initial_records)
    deliver(stream_bursts, [record(999, pnum="7", dnum="late")])
    changed_df = changed_windows(table.companion("dialled"))
    assert_rows_equal(
        changed_df.select("pnum", "dnum"), [("7", "x"), ("7", "late")] * 2
    )


def test_batch_without_valid_records_leaves_table_unchanged(deliver, table):
    deliver(stream_traffic, [record(1)])
    deliver(stream_traffic, [record(2, date="soon")])
    assert_rows_equal(table.read(), [("2017121408", 1, 1, 5, 0)])


def test_invalid_records_are_quarantined_per_batch(deliver, table):
    job = partial(upserts.stream_series, zone=TIME_ZONE)
    deliver(job, [record(1), record(2, pnum=None)])
    deliver(job, [record(3, date="soon")])
    assert_rows_equal(
        table.quarantine("records").read().select("seq", "problem"),
        [(2, "no_number"), (3, "bad_date")],
    )


def test_batch_is_read_once_without_leaking_cache_or_config(spark, table, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "0.parquet", [record(1), record(2), record(3, pnum=None)]
    )
    stream_df = read_file_stream(spark, tmp_path / "inbox", CALL_RECORD_SCHEMA)
    conf_before = spark.conf.getAll
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping(
        iter([True])
    ):
        upserts.stream_series(stream_df, table.path, TIME_ZONE).awaitTermination()
    query = upserts.stream_series(stream_df, table.path, TIME_ZONE)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert spark.conf.getAll == conf_before


def test_stream_handles_empty_batches_and_incomplete_duplicate_or_late_calls(
    deliver, table
):
    job = partial(upserts.stream_series, zone=TIME_ZONE)
    undated_record = record(9, date=None)
    for records in (
        [],
        [record(5, dnum="", length=None, kind=None)] * 2,
        [undated_record] * 2,
        [record(1, kind=None)],
    ):
        deliver(job, records)
    assert_rows_equal(
        table.compact().read().drop("rowkey"), [("", "20171214080000", "5", None)]
    )
    assert_rows_equal(
        table.quarantine("records").read(), [(*undated_record, "bad_date")] * 2
    )


def test_checkpoint_loss_does_not_skip_or_duplicate_calls(deliver, table):
    deliver(stream_traffic, [record(1)])
    shutil.rmtree(f"{table.path}/_checkpoint")
    deliver(stream_traffic, [record(2)])
    assert_rows_equal(table.read().select("calls"), [(2,)])


def test_ledger_can_be_compacted_with_partially_committed_batch(deliver, table):
    deliver(stream_traffic, [record(1)])
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping(
        iter([False, True])
    ):
        deliver(stream_traffic, [record(2)])
    table.companion("ledger").compact()
    deliver(stream_traffic, [record(1), record(3)])
    assert_rows_equal(table.read().select("calls"), [(3,)])


def test_checkpoint_loss_mid_batch_fails_instead_of_miscounting(deliver, table):
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping(
        iter([False, True])
    ):
        deliver(stream_traffic, [record(1)])
    shutil.rmtree(f"{table.path}/_checkpoint")
    with pytest.raises(StreamingQueryException, match="unfinished batch"):
        deliver(stream_traffic, [record(2)])


@pytest.mark.parametrize(
    "query",
    [queries.stream_call_sessions, queries.stream_pack_days],
    ids=["sessions", "bundles"],
)
def test_compaction_between_batches_preserves_results(
    spark, tiny_tasks, awkward_dir, deliver, table, query
):
    records = collect_tuples(read_dataset(spark, awkward_dir, "call_records"))
    for batch_index in range(3):
        deliver(JOBS[query][1], records[batch_index::3])
        assert not table.compact().version().parts
    assert_rows_equal(
        to_query_output(table.read()),
        run_sql(awkward_dir, expected_sql(query)).fetchall(),
    )


def test_running_stream_processes_new_files(spark, table, tmp_path):
    write_parquet_file(tmp_path / "inbox" / "0.parquet", [record(1)])
    stream_df = read_file_stream(spark, tmp_path / "inbox", CALL_RECORD_SCHEMA)
    query = upserts.stream_newest_calls(stream_df, table.path, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(table.read().select("seq"), [(1,)])
        Path(write_parquet_file(tmp_path / "1.parquet", [record(2)])).rename(
            tmp_path / "inbox" / "1.parquet"
        )
        query.processAllAvailable()
        assert_rows_equal(table.read().select("seq"), [(2,)])
    finally:
        query.stop()


def test_replay_splits_input_into_micro_batches(spark, table):
    stream_df = replay(
        make_dataframe(spark, [record(seq) for seq in range(100)]), batches=3
    )
    upserts.stream_newest_calls(stream_df, table.path).awaitTermination()
    assert list(table.version().applied.values()) == [2]
