import itertools

import pytest
from pyspark.sql import functions as F

from linebook.functions.cells import parse_unsigned_int
from linebook.functions.clock import (
    format_date,
    is_valid_date,
    local_seconds,
    parse_date,
)
from linebook.functions.keys import is_series_key, extract_key_subscriber
from linebook.operators.series import key_at, with_series_key
from tests.support import awkward, plain
from tests.support.frames import (
    TIME_ZONE,
    assert_rows_equal,
    make_dataframe,
    record,
    settings,
    collect_tuples,
)

YEARS = ["1969", "1970", "2000", "2016", "2017", "2100", "9999"]
CANDIDATE_DAYS = [
    f"{year}{month:02d}{day:02d}"
    for year, month, day in itertools.product(YEARS, range(14), range(33))
]
DATES = [
    day + time for day in CANDIDATE_DAYS for time in ("000000", "023000", "235959")
]
DATES += [
    *awkward.INVALID_DATES,
    "20170514126000",
    "+2017051412000",
    " 2017051412000",
    "2017051412000.",
    "2.017051412E13",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_validation_matches_reference_and_valid_dates_round_trip(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        dates_df = make_dataframe(spark, [(date,) for date in DATES], "date string")
        validated_df = dates_df.select("date", is_valid_date("date"))
        assert_rows_equal(
            validated_df,
            [(date, plain.parse_timestamp(date) is not None) for date in DATES],
        )
        round_trip_df = dates_df.filter(is_valid_date("date")).select(
            format_date(local_seconds("date"))
        )
        assert_rows_equal(
            round_trip_df, [(date,) for date in DATES if plain.parse_timestamp(date)]
        )


def test_series_keys_match_python_reference(spark):
    records_df = make_dataframe(
        spark, [record(seq, date=date) for seq, date in enumerate(DATES)]
    )
    expected = [
        (
            (plain.key("a", date), plain.day_key("a", date), None)
            if plain.parse_timestamp(date)
            else (None, None, "bad_date")
        )
        for date in DATES
    ]
    assert_rows_equal(
        with_series_key(records_df, TIME_ZONE).select("rowkey", "day_key", "problem"),
        expected,
    )


@pytest.mark.parametrize(
    ("date", "zone", "digits"),
    [
        ("20171214000000", "+08:00", "9223370523673975807"),
        ("20171214", "Asia/Shanghai", "9223370523673975807"),
        ("20171214", "UTC", "9223370523645175807"),
        ("20170601", "+08:00", "9223370540608375807"),
        ("20170501", "+08:00", "9223370543286775807"),
    ],
)
def test_key_at_matches_known_values(spark, date, zone, digits):
    assert collect_tuples(spark.range(1).select(key_at("186", date, zone))) == [
        (f"186_{digits}",)
    ]


@pytest.mark.parametrize(
    "text", ["", "2017", "20170230", "20170514240000", "19700101", "２０１７０５１４"]
)
def test_parse_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_extract_key_subscriber_returns_text_before_last_separator(spark):
    digits = "9223370523673975807"
    keys = [
        f"a_{digits}",
        f"a_b_{digits}",
        f"😀\n_{digits}",
        f"__{digits}",
        f"a_{'9' * 19}",
    ]
    keys += [
        f"_{digits}",
        f"a-{digits}",
        f"a_{digits}\n",
        f"a_{digits[1:]}",
        f"a_-{digits[1:]}",
        f"a_{'９' * 19}",
        "",
    ]
    keys_df = make_dataframe(spark, [(key,) for key in keys], "rowkey string")
    actual_df = keys_df.select(
        "rowkey", F.when(is_series_key("rowkey"), extract_key_subscriber("rowkey"))
    )
    assert_rows_equal(actual_df, [(key, plain.extract_subscriber(key)) for key in keys])


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    expected = {"0": 0, "007": 7, "999999999": 999_999_999}
    expected |= dict.fromkeys(
        ["1000000000", "-1", "+1", "4.5", " 5", "5\n", "５", "", None]
    )
    cells_df = make_dataframe(spark, [(text,) for text in expected], "cell string")
    assert_rows_equal(
        cells_df.select("cell", parse_unsigned_int("cell")), expected.items()
    )
