"""Generate synthetic call records for load tests and demos.

Values are derived by hashing the seed and the row's identity, so the output is deterministic across clusters and
retries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.functions.clock import (
    SECONDS_PER_DAY,
    format_date,
    parse_date,
    seconds_to_timestamp_ntz,
)
from linebook.operators.ordering import number_rows

# Generated calls use a prefix plus 8 digits for each party, days 1 to 28, and durations of 0 to 98 seconds.
SUBSCRIBER_PREFIX = "186"
OTHER_PARTY_PREFIX = "177"
NUMBERS_PER_PREFIX = 99_999_999
DAYS_PER_MONTH = 28
NUM_CALL_LENGTHS = 99

# Coprime to NUMBERS_PER_PREFIX, so this stride generates every number exactly once per cycle.
_NUMBER_STEP = 61_803_401


def generate_subscribers(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate `count` distinct phone numbers in a `pnum` column."""
    if count > NUMBERS_PER_PREFIX:
        raise ValueError(f"there are only {NUMBERS_PER_PREFIX} subscriber numbers")
    digits = (
        F.col("id") * _NUMBER_STEP + F.pmod(F.xxhash64(F.lit(seed)), NUMBERS_PER_PREFIX)
    ) % NUMBERS_PER_PREFIX
    return spark.range(count).select(
        _format_phone_number(SUBSCRIBER_PREFIX, digits).alias("pnum")
    )


def generate_calls(
    subscribers_df: DataFrame, calls_per_subscriber: int, period: str, seed: int = 0
) -> DataFrame:
    """Generate raw call records for each distinct `pnum` within `period`, a year (`yyyy`) or a day (`yyyyMMdd`)."""
    if len(period) not in (4, 8) or calls_per_subscriber < 1:
        raise ValueError(
            "generate at least one call, for a period written as yyyy or yyyyMMdd"
        )
    period_start = parse_date((period + "0101")[:8])

    def random_int(field: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}/{field}"), "pnum", "call"), upper_bound)

    if len(period) == 4:
        date = F.make_date(
            F.lit(int(period)),
            random_int("month", 12) + 1,
            random_int("day", DAYS_PER_MONTH) + 1,
        )
        day_start = F.unix_date(date).cast("long") * SECONDS_PER_DAY
    else:
        day_start = F.lit(period_start)
    calls_df = (
        number_rows(subscribers_df.select("pnum").distinct(), order=["pnum"])
        .withColumn(
            "call", F.explode(F.sequence(F.lit(0), F.lit(calls_per_subscriber - 1)))
        )
        .withColumns(
            {
                "start": day_start + random_int("time", SECONDS_PER_DAY),
                "seconds": random_int("length", NUM_CALL_LENGTHS),
            }
        )
    )
    return calls_df.select(
        (F.col("position") * calls_per_subscriber + F.col("call")).alias("seq"),
        seconds_to_timestamp_ntz(F.col("start") + F.col("seconds")).alias("logged_at"),
        "pnum",
        _format_phone_number(
            OTHER_PARTY_PREFIX, random_int("dnum", NUMBERS_PER_PREFIX)
        ).alias("dnum"),
        format_date("start").alias("date"),
        F.col("seconds").cast("string").alias("length"),
        random_int("type", 2).cast("string").alias("type"),
    )


def _format_phone_number(prefix: str, digits: Column) -> Column:
    return F.concat(F.lit(prefix), F.lpad(digits.cast("string"), 8, "0"))
