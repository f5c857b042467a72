"""Detect days with unusually high call activity relative to each subscriber's baseline, for fraud review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebook.functions.cells import total
from linebook.functions.clock import day_of, hour_of_day
from linebook.operators.calls import deduplicate_calls, is_outgoing, talk_seconds
from linebook.operators.ordering import top_n_per_group

NIGHT_HOURS = (0, 5)

# Monitored metrics, each with the minimum value required to flag a day, however low the subscriber's baseline is.
METRICS = {
    "calls": 20,
    "numbers_dialled": 10,
    "night_calls": 8,
    "outgoing_seconds": 3_600,
}

# Short histories give unreliable variances, so add a prior of a few pseudo-days with this standard deviation.
_PRIOR_DAYS = 5
_PRIOR_SPREAD = 0.6


def daily_activity(records: DataFrame) -> DataFrame:
    """Aggregate `METRICS` per subscriber and `day`, for days with at least one call."""
    calls = deduplicate_calls(
        records,
        "pnum",
        day_of("date").alias("day"),
        hour_of_day("date").between(*NIGHT_HOURS).alias("at_night"),
        F.when(is_outgoing(), F.nullif("dnum", F.lit(""))).alias("dialled"),
        F.when(is_outgoing(), talk_seconds()).alias("talk"),
    )
    return calls.groupBy("pnum", "day").agg(
        F.count("*").alias("calls"),
        F.count_distinct("dialled").alias("numbers_dialled"),
        F.count_if("at_night").alias("night_calls"),
        total("talk").alias("outgoing_seconds"),
    )


def detect_anomalous_days(
    records: DataFrame, threshold: float = 3.5, min_baseline_days: int = 3
) -> DataFrame:
    """Return days where a metric is at least `threshold` standard deviations above the subscriber's baseline.

    Metrics are log-transformed so the same test applies to switchboards and private lines. The baseline uses only
    the subscriber's other active days (leave-one-out), so an outlier cannot mask itself. `reason` is the metric with
    the highest `score`, and `usual` is its baseline value. Each window partition holds one row per day, regardless
    of call volume.
    """
    subscriber_window = Window.partitionBy("pnum")

    def build_metric_stats(metric: str, min_value: int) -> Column:
        # The offset keeps near-zero days from dominating the variance.
        offset = min_value / 10
        log_value = F.log(F.col(metric) + offset)
        return F.struct(
            F.lit(metric).alias("reason"),
            (F.col(metric) >= min_value).alias("matters"),
            F.lit(offset).alias("offset"),
            log_value.alias("level"),
            (F.sum(log_value).over(subscriber_window) - log_value).alias(
                "other_levels"
            ),
            (
                F.sum(log_value * log_value).over(subscriber_window)
                - log_value * log_value
            ).alias("other_squares"),
        )

    stats = F.array(
        *(
            build_metric_stats(metric, min_value)
            for metric, min_value in METRICS.items()
        )
    )
    daily = daily_activity(records).withColumns(
        {"readings": stats, "others": F.count("*").over(subscriber_window) - 1}
    )

    n_days = F.col("others")
    mean = F.try_divide("other_levels", n_days)
    variance = (
        F.col("other_squares") - n_days * mean**2 + _PRIOR_DAYS * _PRIOR_SPREAD**2
    ) / (n_days + _PRIOR_DAYS)
    z_score = F.round((F.col("level") - mean) / F.sqrt(variance), 3)
    baseline = F.round(F.exp(mean) - F.col("offset"), 1)
    anomalies = (
        daily.select("pnum", "day", *METRICS, n_days, F.inline("readings"))
        .filter(
            F.col("matters") & (n_days >= min_baseline_days) & (z_score >= threshold)
        )
        .select(
            "pnum",
            "day",
            z_score.alias("score"),
            "reason",
            baseline.alias("usual"),
            *METRICS,
        )
    )
    return top_n_per_group(
        anomalies, 1, order=[F.desc("score"), "reason"], group=["pnum", "day"]
    ).drop("place")
