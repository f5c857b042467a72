"""Forecast hourly network traffic from weekly seasonality and recent call volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linebook.functions.clock import (
    SECONDS_PER_HOUR,
    format_date,
    hour_of,
    local_seconds,
    parse_date,
)
from linebook.operators.calls import deduplicate_calls

_HOURS_PER_WEEK = 168

# Smoothing pseudo-count: an hour-of-week estimate outweighs the hour-of-day prior after about this many calls.
_RELIABLE_CALL_COUNT = 10


def forecast_traffic(
    records: DataFrame, since: str, cutoff: str, until: str, half_life_weeks: float = 12
) -> DataFrame:
    """Return `forecast` and `actual` call counts for each `hour` in [cutoff, until), trained on [since, cutoff).

    The forecast is the exponentially weighted mean count for the same hour of the week. Where data is sparse,
    it shrinks toward the hour-of-day mean. After the initial aggregation, the cost depends only on the number
    of hours.
    """
    start, split, end = (
        parse_date(date) // SECONDS_PER_HOUR for date in (since, cutoff, until)
    )
    if not start + _HOURS_PER_WEEK <= split < end:
        raise ValueError("a forecast needs a week of history and an hour to predict")
    hour, actual = F.col("id"), F.col("actual")
    calls = deduplicate_calls(
        records, F.floor(local_seconds("date") / SECONDS_PER_HOUR).alias("id")
    )
    hourly_counts = (
        calls.filter(hour.between(start, end - 1))
        .select(hour, F.lit(1).alias("calls"))
        .union(records.sparkSession.range(start, end).select(hour, F.lit(0)))
        .groupBy(hour)
        .agg(F.sum("calls").alias("actual"))
    )

    weight = F.when(
        hour < split, F.pow(0.5, (split - hour) / (_HOURS_PER_WEEK * half_life_weeks))
    )
    daily_window = Window.partitionBy("of_day")
    weekly_window = Window.partitionBy("of_day", "of_week")
    daily_mean = F.sum(weight * actual).over(daily_window) / F.sum(weight).over(
        daily_window
    )
    observed = F.sum(weight * actual).over(weekly_window)
    expected = daily_mean * F.sum(weight).over(weekly_window)
    forecast = (
        daily_mean
        * (observed + _RELIABLE_CALL_COUNT)
        / (expected + _RELIABLE_CALL_COUNT)
    )
    return (
        hourly_counts.withColumns(
            {"of_day": hour % 24, "of_week": hour % _HOURS_PER_WEEK}
        )
        .withColumn("forecast", forecast)
        .filter(hour >= split)
        .select(
            hour_of(format_date(hour * SECONDS_PER_HOUR)).alias("hour"),
            "actual",
            "forecast",
        )
    )
