"""Tests for quarantining, idempotency and failure recovery in call table jobs. Corrupt cells are synthetic."""

from pathlib import Path

import pytest

from linebook.jobs import packed, series
from linebook.sources.datasets import PHONE_ROWS
from linebook.sources.table import StoredTable
from tests.support import plain
from tests.support.frames import (
    NO_COALESCE_CONF,
    TIME_ZONE,
    assert_range_partitioned,
    assert_rows_equal,
    read_dataset_rows,
    write_parquet_file,
    get_physical_plan,
    record,
    settings,
    task_totals,
)
from tests.support.stops import run_with_injected_failures

MORNING = "20171214080000"
NEXT_DAY = "20171215080000"
CALL = ("x", MORNING, "5", "1")
TRUNCATED_CELL = plain.pack([CALL])[:-1]


def make_phone_row(
    key: str,
    call: tuple = plain.NULL_CALL,
    cell: bytes | None = None,
    name: str | None = None,
) -> tuple:
    return key, name, None, *call, cell


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture
def phone_file(spark, tmp_path):
    return lambda rows, name="phone": write_parquet_file(
        tmp_path / f"{name}.parquet", rows, PHONE_ROWS.schema
    )


@pytest.fixture
def delivery(spark, tmp_path):
    records = [record(2, dnum="y"), record(1), record(1), record(3, date=NEXT_DAY)]
    records += [
        record(4, pnum=""),
        record(5, date="soon"),
        record(6, dnum=None, length="9"),
    ]
    return write_parquet_file(tmp_path / "delivery.parquet", records)


def test_load_calls_merges_same_second_calls_per_column(spark, delivery, table):
    run_with_injected_failures(
        lambda: series.load_calls(spark, delivery, table.path, TIME_ZONE)
    )
    assert_rows_equal(
        table.read(),
        [
            (plain.key("a", MORNING), "y", MORNING, "9", "1"),
            (plain.key("a", NEXT_DAY), "x", NEXT_DAY, "5", "1"),
        ],
    )
    assert_rows_equal(
        table.quarantine("records").read().select("seq", "problem"),
        [(4, "no_number"), (5, "bad_date")],
    )


def test_load_calls_rejects_wrong_schema_and_preserves_table(
    spark, delivery, table, phone_file
):
    series.load_calls(spark, delivery, table.path, TIME_ZONE)
    with pytest.raises(ValueError, match="lacks the columns"):
        series.load_calls(
            spark,
            phone_file([make_phone_row("123", name="ann")]),
            table.path,
            TIME_ZONE,
        )
    assert table.read().count() == 2


def test_load_merge_and_index_outputs_are_range_partitioned(
    spark, awkward_dir, table, tmp_path
):
    records_path = f"{awkward_dir}/call_records.parquet"
    rows_path = f"{awkward_dir}/phone_rows.parquet"
    with settings(spark, NO_COALESCE_CONF):
        for output_table in (
            series.load_calls(spark, records_path, tmp_path / "loaded", TIME_ZONE),
            series.merge_calls(
                spark, records_path, table.adopt(rows_path).compact().path, TIME_ZONE
            ),
            packed.load_packed(spark, records_path, tmp_path / "packed", TIME_ZONE),
            packed.migrate_to_flat(spark, rows_path, tmp_path / "migrated", TIME_ZONE),
        ):
            assert_range_partitioned(output_table.read(), min_files=8)
        assert_range_partitioned(
            series.build_other_party_index(spark, rows_path, tmp_path / "index").read(),
            8,
            "index_key",
        )


def test_lookups_require_no_checkpoint_or_index(spark, awkward_dir, tmp_path):
    rows_path = f"{awkward_dir}/phone_rows.parquet"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    packed.read_day(
        spark, rows_path, "18600000007", "20171214", TIME_ZONE
    ).calls.collect()
    unindexed_df = series.scan_party(spark, rows_path, "17700000100")
    assert (
        not unindexed_df.isEmpty()
        and "EqualTo(dnum,17700000100)" in get_physical_plan(unindexed_df)
    )
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    index = series.build_other_party_index(spark, rows_path, tmp_path / "index")
    assert_rows_equal(
        series.scan_party(spark, index.path, "17700000100"), unindexed_df.collect()
    )


def test_merge_calls_preserves_other_cells_and_quarantines_each_batch_once(
    spark, delivery, table, phone_file, tmp_path
):
    table.adopt(
        phone_file(
            [
                make_phone_row(plain.key("a", MORNING), CALL, b"cell"),
                make_phone_row("123", name="ann"),
            ]
        )
    )
    run_with_injected_failures(
        lambda: series.merge_calls(spark, delivery, table.path, TIME_ZONE)
    )
    series.merge_calls(
        spark,
        write_parquet_file(tmp_path / "next.parquet", [record(7, pnum=None)]),
        table.path,
        TIME_ZONE,
    )
    assert_rows_equal(
        table.read(),
        [
            make_phone_row(plain.key("a", MORNING), ("y", MORNING, "9", "1"), b"cell"),
            make_phone_row(plain.key("a", NEXT_DAY), ("x", NEXT_DAY, "5", "1")),
            make_phone_row("123", name="ann"),
        ],
    )
    assert_rows_equal(
        table.quarantine("records").read().select("seq"), [(4,), (5,), (7,)]
    )


@pytest.mark.parametrize(
    "unusable", [[], [record(-1, pnum=None)]], ids=["clean", "dirty"]
)
def test_merge_calls_finds_affected_files_and_invalid_records_in_one_pass(
    spark, table, phone_file, tmp_path, unusable
):
    with settings(spark, NO_COALESCE_CONF):
        table.adopt(
            phone_file(
                [make_phone_row(str(number), name="ann") for number in range(20)]
            )
        ).compact()
    records = [record(seq, pnum=f"a{seq}") for seq in range(1_000)]
    source = write_parquet_file(tmp_path / "many.parquet", records + unusable)
    files_before = set(table.read().inputFiles())
    with task_totals(spark) as metrics:
        series.merge_calls(spark, source, table.path, TIME_ZONE)
    assert metrics["read"] // len(records) == 2
    # Puts are shuffled to reduce, merge and partition around retained files, but not to find the affected files.
    assert metrics["sent"] // len(records) == 3
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )
    assert (table.read().count(), table.quarantine("records").read().count()) == (
        1_020,
        len(unusable),
    )


def test_merge_calls_handles_edge_case_rows_and_empty_batch(
    spark, table, phone_file, tmp_path
):
    key = plain.key("a", MORNING)
    unchanged_rows = [
        make_phone_row(None, name="keyless"),
        make_phone_row(""),
        make_phone_row("bare"),
    ]
    with settings(spark, NO_COALESCE_CONF):
        table.adopt(
            phone_file(
                [
                    *unchanged_rows,
                    make_phone_row(key, CALL),
                    make_phone_row(key, name="twin"),
                ]
            )
        ).compact()
    records = [
        record(1, dnum="", kind=None),
        record(2, dnum=None, length="9", kind=None),
        record(3, date=None),
    ]
    for name, batch in (("odd", records * 2), ("unusable", records[2:]), ("empty", [])):
        series.merge_calls(
            spark,
            write_parquet_file(tmp_path / f"{name}.parquet", batch),
            table.path,
            TIME_ZONE,
        )
        assert_rows_equal(
            table.read(),
            [
                *unchanged_rows,
                make_phone_row(key, ("", MORNING, "9", "1"), name="twin"),
            ],
        )
        assert_rows_equal(
            table.quarantine("records").read(), [(*records[2], "bad_date")]
        )


def test_repair_keys_is_idempotent_and_never_overwrites_calls(spark, table, phone_file):
    def make_row(pnum: str, key_hour: int, call_hour: int, **cells) -> tuple:
        call = ("x", f"20171214{call_hour:02d}0000", "5", "1")
        return make_phone_row(
            plain.key(pnum, f"20171214{key_hour:02d}0000"), call, **cells
        )

    midnight_rows = [
        make_row("a", 8, 0, name="stays"),
        make_phone_row(plain.day_key("a", MORNING), cell=b"cell"),
    ]
    merged_rows = [
        make_phone_row(plain.key("a", MORNING), name="stays"),
        make_row("a", 0, 0, cell=b"cell"),
    ]
    unblocked_chain = [make_row("b", hour, hour + 1) for hour in range(9)]
    swapped_rows = [make_row("c", 1, 2), make_row("c", 2, 1)]
    rekeyed_rows = [
        *(make_row("b", hour, hour) for hour in range(1, 10)),
        make_row("c", 1, 1),
        make_row("c", 2, 2),
        make_row("e", 9, 9),
    ]
    blocked_rows = [
        *(make_row("d", hour, min(hour + 1, 9)) for hour in range(10)),
        make_row("e", 2, 9),
        make_row("e", 1, 2),
    ]
    table.adopt(
        phone_file(
            [
                *midnight_rows,
                *unblocked_chain,
                *swapped_rows,
                make_row("e", 3, 9),
                *blocked_rows,
            ]
        )
    )
    assert_rows_equal(
        series.repair_keys(spark, table.path, TIME_ZONE).read(),
        [*merged_rows, *rekeyed_rows, *blocked_rows],
    )
    run_with_injected_failures(lambda: series.repair_keys(spark, table.path, TIME_ZONE))
    assert_rows_equal(table.read(), [*merged_rows, *rekeyed_rows, *blocked_rows])


def test_archive_calls_never_loses_or_duplicates_rows(
    spark, awkward_dir, table, tmp_path
):
    expected_keys = [
        (row["rowkey"],) for row in read_dataset_rows(awkward_dir, "phone_rows")
    ]
    table.adopt(f"{awkward_dir}/phone_rows.parquet")
    archive = StoredTable(spark, tmp_path / "archive")

    def read_all_keys():
        return (
            table.read().union(archive.read()) if archive.exists() else table.read()
        ).select("rowkey")

    run_with_injected_failures(
        lambda: series.archive_calls(
            spark, table.path, archive.path, "20170501", TIME_ZONE
        ),
        after_stop=lambda: assert_rows_equal(read_all_keys().distinct(), expected_keys),
    )
    first_run_count = archive.read().count()
    series.archive_calls(spark, table.path, archive.path, "20170601", TIME_ZONE)
    assert 0 < first_run_count < archive.read().count()
    assert_rows_equal(read_all_keys(), expected_keys)


def test_archive_calls_includes_rows_with_all_null_cells(
    spark, table, phone_file, tmp_path
):
    rows = [make_phone_row(plain.key("a", date)) for date in (MORNING, NEXT_DAY)]
    table.adopt(phone_file(rows))
    for cutoff in ("20171215", "20171216"):
        series.archive_calls(spark, table.path, tmp_path / "archive", cutoff, TIME_ZONE)
    assert_rows_equal(StoredTable(spark, tmp_path / "archive").read(), rows)


def test_rebuilt_index_has_no_stale_entries(spark, table, phone_file):
    key = plain.key("a", MORNING)
    series.build_other_party_index(
        spark,
        phone_file([make_phone_row(plain.key("gone", MORNING), CALL)], "old"),
        table.path,
    )
    series.build_other_party_index(
        spark, phone_file([make_phone_row(key, CALL)]), table.path
    )
    assert_rows_equal(table.read(), [(f"x_{key[-19:]}_a", key, *CALL[1:])])


def test_export_statements_partitions_by_month_and_overwrites_on_rerun(
    spark, tiny_tasks, phone_file, tmp_path
):
    dates = [MORNING, NEXT_DAY, "20171101000000"]
    rows = [
        make_phone_row(plain.key("a", date), ("x\ny", date, None, "1"))
        for date in dates
    ]
    series.export_statements(
        spark,
        phone_file([make_phone_row(plain.key("gone", MORNING), CALL)], "old"),
        tmp_path / "out",
    )
    series.export_statements(spark, phone_file(rows), tmp_path / "out")

    month_dirs = Path(series.latest_statements_path(spark, tmp_path / "out")).glob(
        "month=*"
    )
    text_by_month = {
        month_dir.name: "".join(
            file.read_text() for file in sorted(month_dir.glob("part-*"))
        )
        for month_dir in month_dirs
    }
    format_line = "a\t{}\tdnum :x%0Ay\tdate :{}\tlength :null\ttype :1\n".format
    assert text_by_month == {
        "month=201711": format_line(1, "20171101000000"),
        "month=201712": format_line(1, NEXT_DAY) + format_line(2, MORNING),
    }


def test_export_statements_round_trips_special_characters(spark, phone_file, tmp_path):
    pnum, dnum = "\ufeffa\t%09\n", "x\r\n%0A%25\t"
    source = phone_file([make_phone_row(plain.key(pnum, MORNING), (dnum, *CALL[1:]))])
    lines_df = series.export_statements(spark, source, tmp_path / "out")
    assert_rows_equal(
        lines_df,
        [(pnum, "201712", 1, f"dnum :{dnum}\tdate :{MORNING}\tlength :5\ttype :1")],
    )
    assert all("month=201712" in file for file in lines_df.inputFiles())


def test_load_packed_overwrites_on_rerun(spark, delivery, table):
    run_with_injected_failures(
        lambda: packed.load_packed(spark, delivery, table.path, TIME_ZONE)
    )
    packed.load_packed(spark, delivery, table.path, TIME_ZONE)
    assert_rows_equal(
        table.read(),
        [
            (plain.day_key("a", MORNING), 2, plain.pack([CALL, ("y", *CALL[1:])])),
            (plain.day_key("a", NEXT_DAY), 1, plain.pack([("x", NEXT_DAY, "5", "1")])),
        ],
    )
    expected_errors = [(4, "no_number"), (5, "bad_date"), (6, "missing_field")]
    assert_rows_equal(
        table.quarantine("records").read().select("seq", "problem"), expected_errors
    )


def test_append_packed_is_idempotent_and_skips_corrupt_cells(
    spark, delivery, table, phone_file
):
    day_key = plain.day_key("a", MORNING)
    next_day_key = plain.day_key("a", NEXT_DAY)
    existing_cell = plain.field(9, "unknown but kept") + plain.pack([CALL])
    table.adopt(
        phone_file(
            [
                make_phone_row(day_key, CALL, existing_cell),
                make_phone_row(next_day_key, cell=TRUNCATED_CELL),
            ]
        )
    )
    run_with_injected_failures(
        lambda: packed.append_packed(spark, delivery, table.path, TIME_ZONE)
    )
    packed.append_packed(spark, delivery, table.path, TIME_ZONE)

    expected_cell = existing_cell + plain.pack([CALL, ("y", *CALL[1:])])
    assert_rows_equal(
        table.read(),
        [
            make_phone_row(day_key, CALL, expected_cell),
            make_phone_row(next_day_key, cell=TRUNCATED_CELL),
        ],
    )
    expected_errors = [
        (3, "unreadable_cell"),
        (4, "no_number"),
        (5, "bad_date"),
        (6, "missing_field"),
    ]
    assert_rows_equal(
        table.quarantine("records").read().select("seq", "problem"), expected_errors
    )


def test_first_append_scans_source_once_each_for_receipts_cells_and_quarantine(
    spark, table, phone_file, tmp_path
):
    table.adopt(
        phone_file([make_phone_row(plain.day_key("a", NEXT_DAY), cell=TRUNCATED_CELL)])
    )
    records = [
        *map(record, range(1_000)),
        record(1_000, date=NEXT_DAY),
        record(1_001, pnum=""),
    ]
    with task_totals(spark) as metrics:
        packed.append_packed(
            spark,
            write_parquet_file(tmp_path / "many.parquet", records),
            table.path,
            TIME_ZONE,
        )
    assert metrics["read"] // len(records) == 3
    assert metrics["sent"] < 100


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_append_packed_handles_edge_case_source_and_target_rows(
    spark, table, phone_file, tmp_path, broadcast_limit
):
    day_key = plain.day_key("a", MORNING)
    next_day_key = plain.day_key("a", NEXT_DAY)
    unchanged_rows = [
        make_phone_row(next_day_key, cell=TRUNCATED_CELL),
        make_phone_row(None, cell=TRUNCATED_CELL),
    ] * 2
    table.adopt(
        phone_file(
            [
                *unchanged_rows,
                make_phone_row(day_key),
                make_phone_row(day_key, cell=b"", name="twin"),
            ]
        )
    )
    # These invalid dates are synthetic. The first falls on the same day as the corrupt cell.
    invalid_dates = [
        "20171215250000",
        None,
        "",
        "0",
        "19691231000000",
        "99999999999999",
        str(2**63 - 1),
        str(-(2**63)),
    ]
    rejected = [
        (record(seq, date=date), "bad_date")
        for seq, date in enumerate(invalid_dates, 10)
    ]
    rejected += [
        (record(2, date=NEXT_DAY), "unreadable_cell"),
        (record(3, date=NEXT_DAY, kind=None), "missing_field"),
    ]
    rejected += [(record(4, pnum=None), "no_number")]
    source = write_parquet_file(
        tmp_path / "odd.parquet", [record(1), *(row for row, _ in rejected)] * 2
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        packed.append_packed(spark, source, table.path, TIME_ZONE)
        packed.append_packed(spark, source, table.path, TIME_ZONE)

    cell = plain.pack([CALL])
    assert_rows_equal(
        table.read(),
        [
            *unchanged_rows,
            make_phone_row(day_key, cell=cell),
            make_phone_row(day_key, cell=cell, name="twin"),
        ],
    )
    assert_rows_equal(
        table.quarantine("records").read(), [(*row, reason) for row, reason in rejected]
    )
    assert_rows_equal(table.quarantine("records-conflicts").read(), [])


def test_append_packed_rewrites_only_affected_key_range(
    spark, delivery, table, phone_file
):
    unchanged_rows = [
        make_phone_row(str(number), name=str(number**3)) for number in range(20_000)
    ]
    day_key = plain.day_key("a", MORNING)
    next_day_key = plain.day_key("a", NEXT_DAY)
    with settings(spark, NO_COALESCE_CONF):
        table.adopt(
            phone_file(
                [
                    *unchanged_rows,
                    make_phone_row(day_key, CALL, b""),
                    make_phone_row(next_day_key, cell=TRUNCATED_CELL),
                ]
            )
        ).compact()
    files_before = set(table.read().inputFiles())
    run_with_injected_failures(
        lambda: packed.append_packed(spark, delivery, table.path, TIME_ZONE)
    )

    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )
    updated_row = make_phone_row(day_key, CALL, plain.pack([CALL, ("y", *CALL[1:])]))
    assert_rows_equal(
        table.read(),
        [
            *unchanged_rows,
            updated_row,
            make_phone_row(next_day_key, cell=TRUNCATED_CELL),
        ],
    )


def test_append_packed_deduplicates_within_and_across_batches(
    spark, table, phone_file, tmp_path
):
    table.adopt(phone_file([]))
    first, second, third = map(record, (1, 2, 3))
    for batch in (
        [first, second],
        [first, first, second],
        [second, third, record(1, dnum="y")],
    ):
        packed.append_packed(
            spark,
            write_parquet_file(tmp_path / "today.parquet", batch),
            table.path,
            TIME_ZONE,
        )
    assert_rows_equal(table.read().select("day_phone"), [(plain.pack([CALL] * 3),)])
    assert_rows_equal(
        table.quarantine("records-conflicts").read().select("seq", "dnum"), [(1, "y")]
    )


def test_append_packed_updates_call_count(spark, delivery, table, tmp_path):
    packed.load_packed(spark, delivery, table.path, TIME_ZONE)
    next_batch_path = write_parquet_file(
        tmp_path / "more.parquet", [record(8), record(9, pnum="b")]
    )
    packed.append_packed(spark, next_batch_path, table.path, TIME_ZONE)
    expected_counts = [
        (plain.day_key("a", MORNING), 3),
        (plain.day_key("a", NEXT_DAY), 1),
        (plain.day_key("b", MORNING), 1),
    ]
    assert_rows_equal(table.read().select("rowkey", "call_count"), expected_counts)


def test_append_packed_ingests_new_batch_with_reused_filename(
    spark, table, phone_file, tmp_path
):
    table.adopt(phone_file([]))
    for seq in (1, 2):
        packed.append_packed(
            spark,
            write_parquet_file(tmp_path / "today.parquet", [record(seq)]),
            table.path,
            TIME_ZONE,
        )
    assert_rows_equal(table.read().select("day_phone"), [(plain.pack([CALL, CALL]),)])


def test_packed_reads_report_corrupt_cells(spark, phone_file, caplog):
    day_key = plain.day_key("a", MORNING)
    next_day_key = plain.day_key("a", NEXT_DAY)
    source = phone_file(
        [
            make_phone_row(day_key, cell=plain.pack([CALL])),
            make_phone_row(next_day_key, cell=TRUNCATED_CELL),
        ]
    )

    day_result = packed.read_day(spark, source, "a", "20171215", TIME_ZONE)
    assert_rows_equal(day_result.calls, [])
    assert_rows_equal(
        day_result.unreadable, [(next_day_key, TRUNCATED_CELL, "malformed")]
    )
    assert next_day_key in caplog.text

    scan_result = packed.scan_days(
        spark, source, "a", "20171214", "20171216", TIME_ZONE
    )
    assert_rows_equal(scan_result.calls, [(0, day_key, 0, *CALL)])
    assert_rows_equal(
        scan_result.unreadable, [(next_day_key, TRUNCATED_CELL, "malformed")]
    )


def test_conversions_quarantine_invalid_data(spark, phone_file, tmp_path):
    day_key = plain.day_key("a", MORNING)
    next_day_key = plain.day_key("a", NEXT_DAY)
    bad_date_call = ("x", "soon", "5", "1")
    incomplete_call = ("x", MORNING, None, "1")
    source = phone_file(
        [
            make_phone_row(day_key, bad_date_call, plain.pack([CALL, bad_date_call])),
            make_phone_row(next_day_key, incomplete_call, TRUNCATED_CELL),
            make_phone_row("no series key", CALL, plain.pack([incomplete_call])),
        ]
    )

    packed_table = packed.migrate_to_packed(
        spark, source, tmp_path / "packed", TIME_ZONE
    )
    expected_errors = [
        (day_key, "bad_date"),
        (next_day_key, "missing_field"),
        ("no series key", "bad_key"),
    ]
    assert_rows_equal(
        packed_table.quarantine("rows").read().select("rowkey", "problem"),
        expected_errors,
    )

    flat_table = packed.migrate_to_flat(spark, source, tmp_path / "flat", TIME_ZONE)
    rejected_cells = [
        (next_day_key, TRUNCATED_CELL, "malformed"),
        ("no series key", plain.pack([incomplete_call]), "bad_key"),
    ]
    assert_rows_equal(flat_table.quarantine("cells").read(), rejected_cells)
    assert_rows_equal(
        flat_table.quarantine("calls").read(), [(day_key, "a", 1, *bad_date_call)]
    )

    nested_table = packed.decode_table(spark, source, tmp_path / "nested")
    assert_rows_equal(nested_table.read(), [(day_key, [CALL, bad_date_call])])
    assert_rows_equal(
        nested_table.quarantine("cells").read(),
        [rejected_cells[0], (*rejected_cells[1][:2], "incomplete")],
    )
