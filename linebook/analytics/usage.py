"""Usage reports. Calls are partially aggregated across tasks to avoid skew from high-volume subscribers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebook.functions.cells import is_non_empty, total, parse_unsigned_int
from linebook.functions.clock import day_of, hour_of, month_of
from linebook.model import KEY
from linebook.operators.calls import (
    deduplicate_calls,
    is_incoming,
    is_outgoing,
    latest_date,
    talk_seconds,
    filter_valid_records,
)
from linebook.operators.ordering import top_n_per_group
from linebook.operators.sampling import compute_task_count

UNKNOWN_AGE_BAND = -1
MAX_AGE = 120

RECORDS_PER_TASK = 250_000

# Number of salt buckets per subscriber and hour, so that those calls can be aggregated by different tasks.
_SALT_BUCKETS_PER_HOUR = 32


def monthly_usage(records: DataFrame) -> DataFrame:
    """Aggregate call counts by direction, talk time and distinct contacts per subscriber and month."""
    contact = F.nullif("dnum", F.lit("")).alias("contact")
    calls = deduplicate_calls(
        records,
        "pnum",
        month_of("date").alias("month"),
        contact,
        "type",
        _talk_time_column(),
    )
    return calls.groupBy("pnum", "month").agg(
        *_traffic_aggregates(),
        total(F.when(is_outgoing(), F.col("talk"))).alias("outgoing_length"),
        F.count_distinct("contact").alias("contacts"),
    )


def favourite_contacts(records: DataFrame, count: int) -> DataFrame:
    """Return each subscriber's top `count` contacts by call count.

    Ties are broken by the longest total talk time, then the smallest number.
    """
    contact_stats = (
        deduplicate_calls(
            records.filter(is_non_empty("dnum")),
            "pnum",
            "dnum",
            "date",
            _talk_time_column(),
        )
        .groupBy("pnum", "dnum")
        .agg(
            F.count("*").alias("calls"),
            total("talk").alias("total_length"),
            latest_date().alias("last_date"),
        )
    )
    top_contacts = top_n_per_group(
        contact_stats,
        count,
        [F.desc("calls"), F.desc("total_length"), "dnum"],
        group=["pnum"],
    )
    return top_contacts.select(
        "pnum", "place", "dnum", "calls", "total_length", "last_date"
    )


def traffic_by_period(
    records: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Aggregate calls, talk time and distinct subscribers per hour, day and month, and overall.

    The records are counted first so that the number of partitions, rather than their size, grows with the input.
    """
    num_partitions = compute_task_count(records, records_per_task)
    salt = F.pmod(F.xxhash64("seq"), F.lit(_SALT_BUCKETS_PER_HOUR)).alias("lot")
    partial_aggregates = (
        filter_valid_records(records)
        .select(
            "seq",
            "pnum",
            hour_of("date").alias("hour"),
            salt,
            "type",
            _talk_time_column(),
        )
        .repartition(num_partitions, "pnum", "hour", "lot")
        .distinct()
        .groupBy("pnum", "hour", "lot")
        .agg(*_traffic_aggregates())
    )

    # Count each subscriber only in their first active hour of a period, making distinct counts additive across hours.
    periods = _period_columns("hour")
    prev_periods = _period_columns("previous")
    metric_sums = [
        F.sum(metric).alias(metric)
        for metric in ("calls", "outgoing", "incoming", "total_length")
    ]
    first_seen_counts = [
        F.count_if(~periods[grain].eqNullSafe(prev_periods[grain])).alias(
            f"new_{grain}"
        )
        for grain in periods
    ]
    hourly = (
        partial_aggregates.repartition(num_partitions, "pnum")
        .withColumn(
            "previous", F.lag("hour").over(Window.partitionBy("pnum").orderBy("hour"))
        )
        .groupBy("hour")
        .agg(*metric_sums, *first_seen_counts)
    )
    grains = [
        F.struct(
            F.lit(grain).alias("grain"),
            period.alias("period"),
            F.col(f"new_{grain}").alias("subscribers"),
        )
        for grain, period in periods.items()
    ]
    return (
        hourly.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(*metric_sums, total("subscribers").alias("subscribers"))
    )


def usage_by_age(records: DataFrame, people: DataFrame) -> DataFrame:
    """Aggregate subscribers, calls and talk time by the account holder's ten-year age band.

    If a number has several holders, the one with the smallest row key is used. Numbers with no holder or no valid
    age are assigned to `UNKNOWN_AGE_BAND`.
    """
    subscriber_usage = (
        deduplicate_calls(records, "pnum", _talk_time_column())
        .groupBy("pnum")
        .agg(F.count("*").alias("calls"), total("talk").alias("total_length"))
    )
    age = F.min_by(parse_unsigned_int("age", max_digits=3), KEY)
    subscriber_ages = (
        people.filter(is_non_empty("pnum")).groupBy("pnum").agg(age.alias("age"))
    )
    age_band = F.when(
        F.col("age") <= MAX_AGE, F.col("age") - F.col("age") % 10
    ).otherwise(UNKNOWN_AGE_BAND)
    return (
        subscriber_usage.join(subscriber_ages, "pnum", "left")
        .groupBy(age_band.cast("int").alias("age_band"))
        .agg(
            F.count("*").alias("subscribers"),
            F.sum("calls").alias("calls"),
            F.sum("total_length").alias("total_length"),
        )
    )


def _period_columns(hour_col: str) -> dict[str, Column]:
    """Map each time grain to the period that contains `hour_col`. Periods are null when the hour is null."""
    all_time = F.when(F.col(hour_col).isNotNull(), "all")
    return {
        "hour": F.col(hour_col),
        "day": day_of(hour_col),
        "month": month_of(hour_col),
        "total": all_time,
    }


def _talk_time_column() -> Column:
    return talk_seconds().alias("talk")


def _traffic_aggregates() -> list[Column]:
    return [
        F.count("*").alias("calls"),
        F.count_if(is_outgoing()).alias("outgoing"),
        F.count_if(is_incoming()).alias("incoming"),
        total("talk").alias("total_length"),
    ]
