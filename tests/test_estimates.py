"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from linebook.analytics.sketches import QUANTILES, find_frequent_numbers
from linebook.plans.estimates import queries
from tests.support import plain
from tests.support.frames import read_dataset_rows, collect_tuples


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    calls_by_period = defaultdict(list, all=plain.read_valid_calls(data_dir))
    for call in calls_by_period["all"]:
        calls_by_period[call["date"][:6]].append(call)

    estimates = queries.approx_distinct_contacts(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, len(calls)) for period, calls in calls_by_period.items()
    )
    for row in estimates:
        for estimate, column in ((row.subscribers, "pnum"), (row.contacts, "dnum")):
            exact_count = len(
                {call[column] for call in calls_by_period[row.period] if call[column]}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    lengths_by_group = defaultdict(list)
    for call in plain.read_valid_calls(data_dir):
        if call["type"] in ("0", "1") and plain.talk(call) is not None:
            lengths_by_group[call["date"][:6], call["type"]].append(plain.talk(call))

    estimates = queries.approx_length_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, len(lengths)) for group, lengths in lengths_by_group.items()
    )
    for row in estimates:
        lengths, rank_tolerance = (
            sorted(lengths_by_group[row.month, row.type]),
            0.002 * row.calls + 1,
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(lengths, row[name]) + 1
            max_rank = bisect_right(lengths, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.calls
                <= max_rank + rank_tolerance
            )


def assert_frequency_estimates(actual_rows: list[tuple], records: list[dict]) -> None:
    for role in ("pnum", "dnum"):
        exact_counts = Counter(record[role] for record in records if record[role])
        estimates, error_bound = {
            number: count for name, number, count in actual_rows if name == role
        }, 0.001 * exact_counts.total()
        assert {
            number for number, count in exact_counts.items() if count >= 2 * error_bound
        } <= estimates.keys()
        assert all(
            exact_counts[number] >= error_bound
            and abs(count - exact_counts[number]) <= error_bound
            for number, count in estimates.items()
        )


def test_approx_frequent_numbers_are_within_tolerance(spark, data_dir):
    records_by_seq = {
        row["seq"]: row for row in read_dataset_rows(data_dir, "call_records")
    }
    assert_frequency_estimates(
        collect_tuples(queries.approx_frequent_numbers(spark, data_dir)),
        list(records_by_seq.values()),
    )


def test_finds_numbers_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    at_threshold_expr = "CASE WHEN id % 500 < 100 THEN concat('just-', id % 500) ELSE string(id) END AS pnum"
    below_threshold_expr = "CASE WHEN id % 1001 < 300 THEN concat('not-', id % 1001) ELSE string(id) END AS dnum"
    records_df = spark.range(200_000).selectExpr(
        "id AS seq", at_threshold_expr, below_threshold_expr
    )
    assert_frequency_estimates(
        collect_tuples(find_frequent_numbers(records_df)),
        records_df.toArrow().to_pylist(),
    )
