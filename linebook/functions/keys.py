"""Time-series row keys: `<subscriber>_<2**63 - 1 minus epoch milliseconds>`.

The subscriber prefix and reverse timestamp keep each subscriber's rows contiguous and sorted newest
first, so a time range for one subscriber maps to a single key range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linebook.functions import ColumnOrName, as_column
from linebook.functions.clock import epoch_millis

# Series key format: the subscriber/timestamp delimiter and the value that epoch milliseconds are subtracted from.
SEPARATOR = "_"
MAX_TIMESTAMP = 2**63 - 1
TIME_DIGITS = len(str(MAX_TIMESTAMP))
SUFFIX_LENGTH = len(SEPARATOR) + TIME_DIGITS


def reverse_timestamp(seconds: ColumnOrName, zone: str) -> Column:
    """Convert local seconds in `zone` to the 19-digit reverse timestamp used in row keys."""
    return F.try_subtract(F.lit(MAX_TIMESTAMP), epoch_millis(seconds, zone)).cast(
        "string"
    )


def series_key(subscriber: ColumnOrName, seconds: ColumnOrName, zone: str) -> Column:
    """Build a row key from a subscriber and local seconds in `zone`."""
    return F.concat(subscriber, F.lit(SEPARATOR), reverse_timestamp(seconds, zone))


def is_series_key(key: ColumnOrName) -> Column:
    """Check whether `key` consists of a non-empty subscriber, the separator and 19 ASCII digits."""
    suffix = F.substring(key, -SUFFIX_LENGTH, SUFFIX_LENGTH)
    return (F.length(key) > SUFFIX_LENGTH) & suffix.rlike(
        rf"\A{SEPARATOR}[0-9]{{{TIME_DIGITS}}}\z"
    )


def extract_key_subscriber(key: ColumnOrName) -> Column:
    """Extract the subscriber from a series key. The subscriber may itself contain the separator."""
    return as_column(key).substr(F.lit(1), F.length(key) - SUFFIX_LENGTH)


def extract_key_timestamp(key: ColumnOrName) -> Column:
    """Extract the 19-digit reverse timestamp as a string, since a corrupt key can overflow 64 bits."""
    return F.substring(key, -TIME_DIGITS, TIME_DIGITS)
