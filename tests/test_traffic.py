"""Tests that the traffic report keeps tasks small and distinct counts exact regardless of partitioning."""

from collections import defaultdict
from random import Random

from linebook.analytics.usage import traffic_by_period
from tests.support.frames import assert_rows_equal, make_dataframe, record, started_jobs


def test_task_count_scales_with_input_without_changing_results(spark):
    rng = Random(1)
    dates = [
        f"{month}{day}{hour}3000"
        for month in (201712, 201801, 201812)
        for day in (10, 31)
        for hour in (10, 23)
    ]
    calls = [
        (seq, rng.choice(["busy", f"s{rng.randrange(90)}"]), rng.choice(dates))
        for seq in range(600)
    ]
    records = [
        record(seq, pnum, date=date, kind=str(seq % 3))
        for seq, pnum, date in calls + calls[:200]
    ]

    calls_by_period = defaultdict(list)
    for seq, pnum, date in calls:
        for period in (
            ("hour", date[:10]),
            ("day", date[:8]),
            ("month", date[:6]),
            ("total", "all"),
        ):
            calls_by_period[period].append((pnum, seq % 3))
    expected = []
    for period, rows in calls_by_period.items():
        subscribers, call_types = zip(*rows)
        expected.append(
            (
                *period,
                len(rows),
                call_types.count(1),
                call_types.count(0),
                5 * len(rows),
                len(set(subscribers)),
            )
        )

    with started_jobs(spark) as job_ids:
        assert_rows_equal(
            traffic_by_period(make_dataframe(spark, records), records_per_task=10),
            expected,
        )
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert sum(stage.numTasks >= 80 for stage in stages if stage) >= 2
