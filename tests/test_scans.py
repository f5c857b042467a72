import pytest

from linebook.model import TableSpec
from linebook.operators import scans
from linebook.operators.series import scan_time_range
from linebook.sources.datasets import PEOPLE
from tests.support import plain
from tests.support.frames import (
    TIME_ZONE,
    assert_rows_equal,
    make_dataframe,
    get_max_partition_fraction,
    write_parquet_file,
    get_physical_plan,
    settings,
    started_jobs,
    collect_tuples,
)

CALLS_SCHEMA = (
    "rowkey string, dnum string, date string, length string, type string, note string"
)
MAY_CALLS = {
    "20170601000001": "1",
    "20170601000000": "1",
    "20170520120000": "0",
    "20170510120000": None,
    "20170501000001": "1",
    "20170501000000": "1",
}


@pytest.fixture
def calls(spark, tmp_path):
    rows = [
        (plain.key(pnum, date), "x", date, "5", call_type, "")
        for pnum in ("186", "1860")
        for date, call_type in MAY_CALLS.items()
    ]
    rows.append((plain.key("186", "20170515000000"), None, None, None, None, "no call"))
    return spark.read.parquet(
        write_parquet_file(tmp_path / "calls.parquet", rows, CALLS_SCHEMA)
    )


def scan_may_dates(calls_df, **options) -> list[str]:
    rows = scan_time_range(
        calls_df, "186", "20170501", "20170601", TIME_ZONE, **options
    ).collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    return [row.date for row in rows]


def test_time_range_excludes_start_and_includes_end_by_default(calls):
    assert scan_may_dates(calls) == [
        "20170601000000",
        "20170520120000",
        "20170510120000",
        "20170501000001",
    ]
    assert scan_may_dates(calls, closed="left") == [
        "20170520120000",
        "20170510120000",
        "20170501000001",
        "20170501000000",
    ]


def test_value_filter_keeps_nulls_by_default(calls):
    lenient = scans.has_value("type", "1")
    strict = scans.has_value("type", "1", keep_missing=False)
    assert scan_may_dates(calls, predicates=[lenient]) == [
        "20170601000000",
        "20170510120000",
        "20170501000001",
    ]
    assert scan_may_dates(calls, predicates=[strict]) == [
        "20170601000000",
        "20170501000001",
    ]


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, calls):
    filters = [scans.has_prefix("186"), scans.has_value("type", "1")]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(
            scan_time_range(
                calls, "186", "20170501", "20170601", TIME_ZONE, predicates=filters
            )
        )
    assert "GreaterThanOrEqual(rowkey,186_9223370540608375807)" in plan
    assert "LessThan(rowkey,186_9223370543286775807)" in plan
    assert "StringStartsWith(rowkey,186)" in plan
    assert "Or(EqualTo(type,1),IsNull(type))" in plan
    assert "note" not in plan


def test_time_range_is_scanned_once_and_numbered_in_parallel(spark, tmp_path):
    dates = [
        f"201705{day:02d}{hour:02d}3000"
        for day in range(31, 0, -1)
        for hour in range(23, -1, -1)
    ]
    rows = [(plain.key("186", date), "x", date, "5", "1", "") for date in dates]
    calls_df = spark.read.parquet(
        write_parquet_file(tmp_path / "may.parquet", rows[::-1], CALLS_SCHEMA)
    )
    with started_jobs(spark) as jobs:
        result_df = scan_time_range(calls_df, "186", "20170501", "20170601", TIME_ZONE)
    assert not jobs and get_physical_plan(result_df).count(") Scan parquet") == 1
    assert collect_tuples(result_df.select("position", "date")) == list(
        enumerate(dates)
    )
    assert get_max_partition_fraction(result_df) < 0.2


def test_keys_sort_in_utf8_byte_order(spark, tiny_tasks):
    keys = ["", " 1", "01", "1", "10", "9", "Z", "a", "é", "￮", "😀"]
    df = make_dataframe(spark, [(key,) for key in reversed(keys)], "rowkey string")
    assert collect_tuples(scans.order_by_key(df)) == list(enumerate(keys))
    assert_rows_equal(scans.scan_range(df, stop="10"), [(key,) for key in keys[:4]])
    assert_rows_equal(scans.scan_range(df, "10", "😀"), [(key,) for key in keys[4:-1]])
    assert_rows_equal(scans.scan_range(df, "9", "1"), [])


def test_prefix_filter_treats_wildcards_as_literals(spark):
    df = make_dataframe(
        spark, [("a_%1",), ("a_%",), ("ab%1",), ("a_b",), ("A_%",)], "rowkey string"
    )
    assert_rows_equal(scans.filter_prefix(df, "a_%"), [("a_%1",), ("a_%",)])


def test_drops_rows_when_all_selected_columns_are_null(spark):
    df = make_dataframe(
        spark,
        [("a", None, None, "170", None, None), ("b", "", None, None, None, "note")],
        PEOPLE.schema,
    )
    assert_rows_equal(scans.get_row(df, "a", ["name", "age"]), [])
    assert_rows_equal(scans.get_row(df, "b", ["name", "age"]), [("b", "", None)])
    assert_rows_equal(scans.get_row(df, "c"), [])
    assert_rows_equal(scans.select_family(df, PEOPLE, "cf2"), [("b", None, "note")])


def test_table_spec_rejects_unknown_family_and_duplicate_columns():
    with pytest.raises(ValueError, match="unknown column family"):
        PEOPLE.family("cf3")
    with pytest.raises(ValueError, match="no name twice"):
        TableSpec({"a": ["name"], "b": ["name"]})
