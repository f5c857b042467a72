"""Evaluate models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from linebook.learning.anomalies import detect_anomalous_days
from linebook.learning.direction import infer_directions
from linebook.learning.forecast import forecast_traffic
from linebook.learning.silence import predict_inactivity_risk
from linebook.plans.models import queries
from linebook.sources.datasets import read_dataset
from tests.support import plain
from tests.support.frames import (
    assert_rows_equal,
    make_dataframe,
    record,
    collect_tuples,
)


@pytest.fixture
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture
def records(spark, samples):
    return read_dataset(spark, samples / "sf0.01", "call_records")


def group_calls_by_subscriber(data_dir: str) -> dict[str, list[dict]]:
    calls = defaultdict(list)
    for call in plain.read_valid_calls(data_dir):
        calls[call["pnum"]].append(call)
    return calls


def compute_roc_auc(scores, labels) -> float:
    ranks, num_positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_segment_features_match_reference(spark, data_dir):
    expected = []
    for pnum, calls in group_calls_by_subscriber(data_dir).items():
        durations = [plain.talk(call) for call in calls if plain.talk(call) is not None]
        is_outgoing = [call["type"] == "1" for call in calls]
        is_daytime = ["08" <= call["date"][8:10] <= "17" for call in calls]
        if len(calls) >= 10:
            expected.append(
                (
                    pnum,
                    len(calls),
                    np.mean(is_outgoing),
                    np.mean(is_daytime),
                    np.mean(durations or [0]),
                )
            )
    segments_df = queries.segment_subscribers(spark, data_dir)
    assert_rows_equal(
        segments_df.where("segment BETWEEN 0 AND 4").drop("segment"), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, samples, scale):
    segments_pdf = queries.segment_subscribers(spark, samples / scale).toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.calls),
            segments_pdf.outgoing_share,
            segments_pdf.daytime_share,
            np.log1p(segments_pdf.mean_length),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))

    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.6 * (
        features**2
    ).sum()


def test_inactivity_risk_covers_every_active_subscriber(spark, data_dir):
    expected = []
    for pnum, calls in group_calls_by_subscriber(data_dir).items():
        history = [
            call["date"] for call in calls if "201701" <= call["date"] < "201711"
        ]
        if len(history) >= 5:
            expected.append(
                (
                    pnum,
                    max(history),
                    not any("201711" <= call["date"] < "2018" for call in calls),
                )
            )
    risks_df = queries.predict_silent_subscribers(spark, data_dir)
    assert_rows_equal(risks_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_inactivity_risk_meets_auc_and_brier_score_thresholds(spark, large_dir):
    risks_pdf = queries.predict_silent_subscribers(spark, large_dir).toPandas()
    recency_auc = compute_roc_auc(
        -risks_pdf.last_date.astype("int64"), risks_pdf.silent
    )
    assert compute_roc_auc(risks_pdf.risk, risks_pdf.silent) >= recency_auc - 0.05
    assert ((risks_pdf.risk - risks_pdf.silent) ** 2).mean() < risks_pdf.silent.var(
        ddof=0
    )


def test_inactivity_risk_ignores_calls_after_cutoff(records):
    def predict_risks(calls_df):
        return dict(
            collect_tuples(
                predict_inactivity_risk(
                    calls_df, "20170101", "20171101", "20180101"
                ).select("pnum", "risk")
            )
        )

    assert predict_risks(records.where("date < '201711'")) == pytest.approx(
        predict_risks(records), abs=1e-9
    )


def test_infers_direction_for_every_call_outside_training_set(spark, data_dir):
    calls = plain.read_valid_calls(data_dir)
    calls_to_score = [
        call
        for call in calls
        if call["type"] not in ("0", "1") or call["date"] >= "201712"
    ]
    expected = [(call["seq"], call["type"]) for call in calls_to_score]
    predictions_df = queries.infer_call_direction(spark, data_dir)
    assert_rows_equal(
        predictions_df.where("p_outgoing BETWEEN 0 AND 1").drop("p_outgoing"), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_direction_model_outperforms_base_rate(spark, samples, scale):
    labelled_calls = [
        call
        for call in plain.read_valid_calls(samples / scale)
        if call["type"] in ("0", "1")
    ]
    base_rate = np.mean(
        [call["type"] == "1" for call in labelled_calls if call["date"] < "201712"]
    )
    predictions_pdf = (
        queries.infer_call_direction(spark, samples / scale)
        .where("type IN ('0', '1')")
        .toPandas()
    )
    is_outgoing = predictions_pdf.type == "1"
    assert ((predictions_pdf.p_outgoing - is_outgoing) ** 2).mean() <= 0.95 * (
        (base_rate - is_outgoing) ** 2
    ).mean()


def test_direction_model_ignores_holdout_labels(records):
    def predict_directions(calls_df):
        return dict(
            collect_tuples(
                infer_directions(calls_df, "20171201").select("seq", "p_outgoing")
            )
        )

    masked_df = records.withColumn(
        "type", F.when(F.col("date") < "201712", F.col("type"))
    )
    assert predict_directions(masked_df) == pytest.approx(
        predict_directions(records), abs=1e-9
    )


def test_forecast_covers_every_hour_of_december(spark, data_dir):
    counts = Counter(call["date"][:10] for call in plain.read_valid_calls(data_dir))
    hours = [f"201712{day:02d}{hour:02d}" for day in range(1, 32) for hour in range(24)]
    forecast_df = queries.forecast_hourly_traffic(spark, data_dir)
    assert_rows_equal(
        forecast_df.where("forecast BETWEEN 0 AND 1e9").drop("forecast"),
        [(hour, counts[hour]) for hour in hours],
    )


@pytest.mark.parametrize(("scale", "ratio"), [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_forecast_outperforms_mean_baseline(spark, samples, scale, ratio):
    hourly_mean = (
        sum(
            "201701" <= call["date"] < "201712"
            for call in plain.read_valid_calls(samples / scale)
        )
        / 8_016
    )
    forecast_pdf = queries.forecast_hourly_traffic(spark, samples / scale).toPandas()
    assert np.linalg.norm(
        forecast_pdf.forecast - forecast_pdf.actual
    ) <= ratio * np.linalg.norm(hourly_mean - forecast_pdf.actual)


def test_forecast_ignores_holdout_month(records):
    def run_forecast(calls_df):
        return forecast_traffic(calls_df, "20170101", "20171201", "20180101").drop(
            "actual"
        )

    assert_rows_equal(
        run_forecast(records.where("date < '201712'")),
        collect_tuples(run_forecast(records)),
    )


def test_anomaly_detection_uses_per_subscriber_baseline(spark):
    def make_daily_calls(
        pnum: str,
        day_offset: int,
        num_calls: int,
        hour: int = 10,
        length: str = "60",
        num_callees: int = 2,
    ) -> list[tuple]:
        start = datetime(2017, 3, 1, hour) + timedelta(days=day_offset)
        dates = [
            (start + timedelta(seconds=i)).strftime("%Y%m%d%H%M%S")
            for i in range(num_calls)
        ]
        return [
            (pnum, str(i % num_callees), date, length, "1")
            for i, date in enumerate(dates)
        ]

    calls = [
        ("quiet", "1", "soon", "60", "1"),
        (None, "1", "20170301100000", "60", "1"),
    ] * 50
    for day_offset in range(30):
        calls += make_daily_calls(
            "switchboard", day_offset, 90 + day_offset, num_callees=80
        )
        for pnum in ("quiet", "spammer", "owl", "talker"):
            calls += make_daily_calls(pnum, day_offset, 2 + day_offset % 3)
    calls += make_daily_calls(
        "spammer", 40, 60, length="3", num_callees=60
    ) + make_daily_calls("owl", 41, 12, hour=3)
    calls += make_daily_calls("talker", 42, 3, length="9000") + make_daily_calls(
        "newcomer", 43, 60, num_callees=60
    )
    records = [record(seq, *call) for seq, call in enumerate(calls)]
    duplicates = [row for row in records if row[2] == "quiet"][-1:] * 100

    anomalies_df = detect_anomalous_days(
        make_dataframe(spark, records + duplicates)
    ).select("pnum", "day", "reason")
    expected = [
        ("spammer", "20170410", "numbers_dialled"),
        ("owl", "20170411", "night_calls"),
        ("talker", "20170412", "outgoing_seconds"),
    ]
    assert_rows_equal(anomalies_df, expected)


def test_anomalous_days_are_rare_and_have_exact_call_counts(spark, data_dir):
    daily_counts = Counter(
        (call["pnum"], call["date"][:8]) for call in plain.read_valid_calls(data_dir)
    )
    anomalies = queries.flag_unusual_subscribers(spark, data_dir).collect()
    assert len(anomalies) <= 0.05 * len(daily_counts)
    assert all(
        row.calls == daily_counts[row.pnum, row.day] and row[row.reason] > row.usual
        for row in anomalies
    )


def test_large_sample_has_anomalous_days(spark, samples):
    assert not queries.flag_unusual_subscribers(spark, str(samples / "sf0.1")).isEmpty()
