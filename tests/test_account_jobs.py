"""Test billing, consolidation and erasure against a Python reference. Phone numbers and corrupt cells are synthetic."""

import re
from collections import defaultdict

from linebook.jobs import accounts
from linebook.plans.accounts import queries
from linebook.sources.datasets import PHONE_ROWS, dataset_path
from linebook.sources.table import StoredTable
from tests.support import plain
from tests.support.frames import (
    assert_rows_equal,
    read_dataset_rows,
    write_parquet_file,
    record,
)
from tests.support.stops import run_with_injected_failures


def get_expected_consolidated_calls(data_dir: str) -> list[tuple]:
    rows = read_dataset_rows(data_dir, "phone_rows")
    groups = defaultdict(list)
    source_rows = [("flat", row["rowkey"], [plain.call_of(row)]) for row in rows]
    source_rows += [
        ("packed", row["rowkey"], plain.unpack(row["day_phone"] or b"")[1])
        for row in rows
    ]
    bundles = read_dataset_rows(data_dir, "day_bundles")
    source_rows += [
        ("nested", row["rowkey"], map(plain.call_of, row["calls"] or []))
        for row in bundles
    ]
    for source, key, calls in source_rows:
        for dnum, date, length, call_type in calls:
            if (pnum := plain.extract_subscriber(key)) and (
                start_time := plain.parse_timestamp(date)
            ):
                parsed_fields = (
                    start_time.replace(tzinfo=None),
                    plain.talk({"length": length}),
                    {"1": True, "0": False}.get(call_type),
                )
                groups[pnum, dnum, date, call_type].append(
                    (pnum, dnum, date[:6], *parsed_fields, source)
                )
    return [
        call for group in groups.values() for call in group if call[-1] == group[0][-1]
    ]


def test_consolidation_selects_highest_priority_source_per_call(spark, data_dir):
    assert_rows_equal(
        queries.consolidate_call_history(spark, data_dir),
        get_expected_consolidated_calls(data_dir),
    )


def test_consolidation_retry_adds_no_duplicates_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    source_paths = [
        dataset_path(awkward_dir, name) for name in ("phone_rows", "day_bundles")
    ]
    table = StoredTable(spark, tmp_path)
    run_with_injected_failures(
        lambda: accounts.consolidate_history(spark, *source_paths, table.path)
    )
    assert_rows_equal(table.read(), get_expected_consolidated_calls(awkward_dir))
    assert_rows_equal(
        table.quarantine("calls").read().select("problem").distinct(),
        [("bad_key",), ("bad_date",)],
    )
    assert_rows_equal(
        table.quarantine("cells").read().select("problem").distinct(),
        [("malformed",), ("incomplete",)],
    )


def test_erasure_deletes_and_redacts_former_subscribers(spark, data_dir):
    rows = read_dataset_rows(data_dir, "phone_rows")
    key_prefixes = {row["rowkey"].partition("_")[0] for row in rows}
    former_subscribers = {
        prefix for prefix in key_prefixes if re.fullmatch("186[0-9]{8}", prefix)
    }
    former_subscribers -= {
        person["pnum"] for person in read_dataset_rows(data_dir, "people")
    }
    expected = []
    for row in (
        row for row in rows if row["rowkey"].partition("_")[0] not in former_subscribers
    ):
        cell = row["day_phone"]
        calls = [plain.call_of(row), *plain.unpack(cell or b"")[1]]
        flat_call, *packed_calls = [
            ("", *call[1:]) if call[0] in former_subscribers else call for call in calls
        ]
        cell = plain.pack(packed_calls) if packed_calls != calls[1:] else cell
        redacted_count = sum(call[0] in former_subscribers for call in calls)
        expected.append(
            (
                row["rowkey"],
                row["name"],
                row["age"],
                *flat_call,
                None if cell is None else cell.hex(),
                redacted_count,
            )
        )
    assert_rows_equal(queries.erase_former_subscribers(spark, data_dir), expected)


def test_erasure_completes_on_retry_and_reports_unchecked_cells(spark, tmp_path):
    active_pnum = "18600000001"
    former_pnum = "18600000002"
    unknown_pnum = "18600000003"
    call = ("20171214080000", "5", "1")
    cell = plain.field(9, "unknown") + plain.pack(
        [(former_pnum, *call), (unknown_pnum, *call)]
    )
    unchanged_row = (f"{active_pnum}_2", None, None, unknown_pnum, *call, cell[:-1])
    rows = [
        (f"{active_pnum}_1", None, None, former_pnum, *call, cell),
        unchanged_row,
        (former_pnum, "ann", None, *plain.NULL_CALL, b"\x00"),
    ]
    source_path = write_parquet_file(tmp_path / "rows.parquet", rows, PHONE_ROWS.schema)
    table = StoredTable(spark, tmp_path / "table").adopt(source_path)
    people_path = write_parquet_file(
        tmp_path / "people.parquet", [(active_pnum,), (None,)], "pnum string"
    )
    run_with_injected_failures(
        lambda: accounts.erase_subscribers(spark, people_path, table.path)
    )

    redacted_cell = plain.pack([("", *call), (unknown_pnum, *call)])
    assert_rows_equal(
        table.read(),
        [(f"{active_pnum}_1", None, None, "", *call, redacted_cell), unchanged_row],
    )
    assert_rows_equal(accounts.erasure_log(table).read(), [(f"{active_pnum}_1", 2)])
    assert_rows_equal(
        table.quarantine("unchecked").read(), [(f"{active_pnum}_2", "malformed")]
    )


def test_billing_retry_does_not_duplicate_charges(spark, tmp_path):
    records = [
        record(1, length="1141"),
        record(2, length="121", date="20171201000000"),
        record(3, length="0"),
    ] * 2
    records += [
        record(4, date="20180101000000"),
        record(5, kind="0"),
        record(6, length="4.5"),
        record(7, pnum=""),
    ]
    source_path = write_parquet_file(tmp_path / "calls.parquet", records)
    charges_path = tmp_path / "charges"
    invoices_path = tmp_path / "invoices"
    run_with_injected_failures(
        lambda: accounts.bill_calls(spark, source_path, charges_path, invoices_path)
    )

    charges_table = StoredTable(spark, charges_path)
    assert_rows_equal(
        charges_table.read().drop("pnum", "month"),
        [(2, 3, 3, 0), (1, 20, 17, 45), (3, 0, 0, 0), (4, 1, 1, 0)],
    )
    assert_rows_equal(
        StoredTable(spark, invoices_path).read(),
        [("a", "201712", 3, 23, 20, 45), ("a", "201801", 1, 1, 1, 0)],
    )
    assert_rows_equal(
        charges_table.quarantine("records").read().select("seq", "problem"),
        [(6, "bad_length"), (7, "no_number")],
    )
