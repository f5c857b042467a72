"""Compare queries that decode packed days with a pure Python reference that uses the official protobuf library."""

from collections import Counter, defaultdict

from linebook.plans.audits.queries import reconcile_flat_and_packed
from linebook.plans.defaults import SWITCHBOARD
from linebook.plans.packed import queries
from tests.support import plain
from tests.support.frames import assert_rows_equal, read_dataset_rows


def read_decoded_cells(data_dir: str) -> dict[str, tuple[str, list[tuple]]]:
    rows = read_dataset_rows(data_dir, "phone_rows")
    return {
        row["rowkey"]: plain.unpack(row["day_phone"])
        for row in rows
        if row["day_phone"] is not None
    }


def read_valid_packed_calls(data_dir: str) -> list[tuple[str, tuple]]:
    """Return (subscriber, call) for each packed call with a time-series key and a valid date, ordered by key and position."""
    return [
        (plain.extract_subscriber(key), call)
        for key, (_, calls) in sorted(read_decoded_cells(data_dir).items())
        for call in calls
        if plain.extract_subscriber(key) and plain.parse_timestamp(call[1])
    ]


def test_read_packed_day(spark, data_dir):
    _, calls = read_decoded_cells(data_dir).get(
        "18600000007_9223370523673975807", ("absent", [])
    )
    expected = [
        (
            position,
            dnum,
            date,
            length,
            call_type,
            f"{dnum} - {date} - {call_type} - {length}",
        )
        for position, (dnum, date, length, call_type) in enumerate(calls)
    ]
    assert_rows_equal(queries.read_packed_day(spark, data_dir), expected)


def test_scan_packed_month(spark, data_dir):
    june_key = plain.key(SWITCHBOARD, "20170601000000")
    may_key = plain.key(SWITCHBOARD, "20170501000000")
    expected = [
        (key, stored_position, *call)
        for key, (_, calls) in sorted(read_decoded_cells(data_dir).items())
        if june_key < key <= may_key
        for stored_position, call in sorted(
            enumerate(calls), key=lambda entry: entry[1][1], reverse=True
        )
    ]
    assert_rows_equal(
        queries.scan_packed_month(spark, data_dir),
        [(position, *row) for position, row in enumerate(expected)],
    )


def test_append_calls_to_packed_days(spark, data_dir):
    days = read_decoded_cells(data_dir)
    for _, record in sorted(
        {row["seq"]: row for row in read_dataset_rows(data_dir, "call_records")}.items()
    ):
        if (
            record["pnum"]
            and plain.parse_timestamp(record["date"])
            and None not in plain.call_of(record)
        ):
            status, calls = days.setdefault(
                plain.day_key(record["pnum"], record["date"]), ("empty", [])
            )
            if status in ("ok", "empty"):
                calls.append(plain.call_of(record))
    expected = [
        (key, position, *call)
        for key, (_, calls) in days.items()
        for position, call in enumerate(calls)
    ]
    assert_rows_equal(queries.append_calls_to_packed_days(spark, data_dir), expected)


def test_migrate_packed_to_flat(spark, data_dir):
    calls_by_key = defaultdict(list)
    for subscriber, call in read_valid_packed_calls(data_dir):
        calls_by_key[plain.key(subscriber, call[1])].append(call)
    expected = [
        (key, *calls[-1], len(calls) - 1) for key, calls in calls_by_key.items()
    ]
    assert_rows_equal(queries.migrate_packed_to_flat(spark, data_dir), expected)


def test_reconcile_flat_and_packed(spark, data_dir):
    flat = defaultdict(Counter)
    packed = defaultdict(Counter)
    for row in read_dataset_rows(data_dir, "phone_rows"):
        if plain.extract_subscriber(row["rowkey"]) and plain.parse_timestamp(
            row["date"]
        ):
            flat[plain.extract_subscriber(row["rowkey"]), row["date"][:8]][
                plain.call_of(row)
            ] += 1
    for subscriber, call in read_valid_packed_calls(data_dir):
        packed[subscriber, call[1][:8]][call] += 1
    matched_days = [
        (key, flat[key], packed[key]) for key in flat.keys() & packed.keys()
    ]
    expected = [
        (*key, a.total(), b.total(), (a - b).total(), (b - a).total())
        for key, a, b in matched_days
    ]
    assert_rows_equal(reconcile_flat_and_packed(spark, data_dir), expected)
