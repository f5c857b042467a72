import re
from collections import Counter

import pytest

from linebook.sources.datasets import read_dataset
from linebook.sources.generator import generate_calls, generate_subscribers
from tests.support import plain
from tests.support.frames import assert_rows_equal, read_dataset_rows, collect_tuples


def test_calls_generated_for_year_cover_expected_value_ranges(spark):
    calls = generate_calls(generate_subscribers(spark, 30), 100, "2017").collect()
    assert sorted(call.seq for call in calls) == list(range(3_000))
    assert list(Counter(call.pnum for call in calls).values()) == [100] * 30
    assert all(
        re.fullmatch("186[0-9]{8} 177[0-9]{8}", f"{call.pnum} {call.dnum}")
        for call in calls
    )
    assert {call.length for call in calls} == {str(seconds) for seconds in range(99)}
    assert {call.type for call in calls} == {"0", "1"}
    timestamps = [plain.parse_timestamp(call.date) for call in calls]
    assert {(timestamp.year, timestamp.month) for timestamp in timestamps} == {
        (2017, month) for month in range(1, 13)
    }
    assert {timestamp.day for timestamp in timestamps} == set(range(1, 29))


def test_calls_generated_for_day_fall_within_that_day(spark):
    calls = generate_calls(generate_subscribers(spark, 10), 100, "20171231").collect()
    assert {call.date[:10] for call in calls} == {
        f"20171231{hour:02d}" for hour in range(24)
    }


def test_generated_calls_depend_on_seed_not_partitioning(spark, tiny_tasks):
    subscribers_df = generate_subscribers(spark, 20)
    calls = collect_tuples(generate_calls(subscribers_df, 5, "2017", seed=7))
    assert_rows_equal(
        generate_calls(subscribers_df.repartition(3), 5, "2017", seed=7), calls
    )
    assert not set(calls) & set(
        collect_tuples(generate_calls(subscribers_df, 5, "2017", seed=8))
    )


@pytest.mark.parametrize(
    ("calls_each", "period"), [(0, "2017"), (1, "201712"), (1, "20170230"), (1, "year")]
)
def test_generate_calls_rejects_invalid_parameters(spark, calls_each, period):
    with pytest.raises(ValueError):
        generate_calls(generate_subscribers(spark, 1), calls_each, period)


def test_generates_calls_for_every_phone_number_in_people_table(spark, data_dir):
    phone_numbers = {
        person["pnum"]
        for person in read_dataset_rows(data_dir, "people")
        if person["pnum"]
    }
    subscribers_df = read_dataset(spark, data_dir, "people").filter("pnum <> ''")
    assert_rows_equal(
        generate_calls(subscribers_df, 100, "2017").groupBy("pnum").count(),
        [(pnum, 100) for pnum in phone_numbers],
    )
