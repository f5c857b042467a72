"""Date helpers for `yyyyMMddHHmmss` strings in local time.

Arithmetic uses *local seconds*: seconds since 1970-01-01 00:00:00 in the same wall-clock time. A time
zone is only needed to convert to an instant and is always passed explicitly, so results never depend on
the session time zone.

Nearly every job processes every date. Validating with one regex and extracting fields by integer
division is faster than Spark's date parser and cannot fail on malformed input.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from linebook.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# From this date on, midnight is after the epoch in every time zone, so its reverse timestamp fits in 64 bits.
EARLIEST_DATE = "19700102000000"

_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
_TIMESTAMP_PATTERN = f"(?:[0-9]{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229){_TIME_OF_DAY_PATTERN}"


def is_valid_date(date: ColumnOrName) -> Column:
    """Check whether a date is a valid timestamp of 14 ASCII digits, on or after `EARLIEST_DATE`. Never returns null."""
    date = as_column(date)
    return (
        date.isNotNull()
        & (date >= EARLIEST_DATE)
        & date.rlike(rf"\A{_TIMESTAMP_PATTERN}\z")
    )


def local_seconds(column: str) -> Column:
    """Convert a column of valid dates to local seconds."""
    hour, minute, second = (_digits(column, start, 2) for start in (9, 11, 13))
    return day_start(column) + F.expr(f"({hour} * 60 + {minute}) * 60 + {second}")


def day_start(column: str) -> Column:
    """Truncate a column of valid dates to midnight, in local seconds."""
    year = _digits(column, 1, 4)
    month = _digits(column, 5, 2)
    day = _digits(column, 7, 2)
    first_of_month = (
        f"add_months(DATE '1970-01-01', int(({year} - 1970) * 12 + {month} - 1))"
    )
    return F.expr(f"(unix_date({first_of_month}) + {day} - 1) * {SECONDS_PER_DAY}")


def hour_of_day(column: str) -> Column:
    """Extract the hour (0 to 23) from a column of valid dates."""
    return F.expr(_digits(column, 9, 2))


def month_of(date: ColumnOrName) -> Column:
    """Truncate a valid date to `yyyyMM`."""
    return F.substring(date, 1, 6)


def day_of(date: ColumnOrName) -> Column:
    """Truncate a valid date to `yyyyMMdd`."""
    return F.substring(date, 1, 8)


def hour_of(date: ColumnOrName) -> Column:
    """Truncate a valid date to `yyyyMMddHH`."""
    return F.substring(date, 1, 10)


def format_date(seconds: ColumnOrName) -> Column:
    """Format local seconds as `yyyyMMddHHmmss`. Avoids `date_format`, which applies the session time zone."""
    seconds = as_column(seconds)
    day = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
    numeric_date = F.year(day).cast("long")
    for part in (
        F.month(day),
        F.day(day),
        F.floor(seconds / SECONDS_PER_HOUR) % 24,
        F.floor(seconds / 60) % 60,
    ):
        numeric_date = numeric_date * 100 + part
    return (numeric_date * 100 + seconds % 60).cast("string")


def seconds_to_timestamp_ntz(seconds: ColumnOrName) -> Column:
    """Convert local seconds to a timestamp without time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 SECOND"
    ) * as_column(seconds)


def epoch_millis(seconds: ColumnOrName, zone: str) -> Column:
    """Convert local seconds to epoch milliseconds. `zone` is a UTC offset (`+08:00`) or a region ID."""
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_seconds(seconds), zone))


def parse_date(text: str) -> int:
    """Parse a job parameter in `yyyyMMddHHmmss` or `yyyyMMdd` (midnight) format into local seconds."""
    date = text + "000000" if len(text) == 8 else text
    if not re.fullmatch(_TIMESTAMP_PATTERN, date) or date < EARLIEST_DATE:
        raise ValueError(
            f"{text!r} is not a yyyyMMddHHmmss time from {EARLIEST_DATE} on"
        )
    return (
        datetime.strptime(date, "%Y%m%d%H%M%S") - datetime(1970, 1, 1)
    ) // timedelta(seconds=1)


def _digits(column: str, start: int, length: int) -> str:
    """Build SQL that extracts `length` digits of a date as an integer, from the 1-based position `start`."""
    return f"(try_cast(`{column}` AS BIGINT) div {10 ** (15 - start - length)} % {10**length})"
