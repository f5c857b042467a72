"""Subscriber erasure for call tables: delete their rows and redact their numbers from other subscribers' calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.wire import encode_day
from linebook.model import KEY, PACKED_DAY
from linebook.operators.skew import salted_join

# A subscriber number is 186 followed by eight digits. It is the whole key or the prefix before the first separator.
_SUBSCRIBER_KEY_PATTERN = r"\A(186[0-9]{8})(?:_|\z)"


def former_numbers(df: DataFrame, people: DataFrame) -> DataFrame:
    """Return each subscriber `number` that has rows in `df` but no matching `pnum` in `people`."""
    subscribers = (
        df.select(_owner().alias("number")).filter(F.col("number") != "").distinct()
    )
    return subscribers.join(
        people.select(F.col("pnum").alias("number")).distinct(), "number", "left_anti"
    )


def drop_subscriber_rows(df: DataFrame, numbers: DataFrame) -> DataFrame:
    """Drop the rows that belong to any of the given subscriber numbers."""
    with_owner = df.withColumn("_owner", _owner())
    return salted_join(
        with_owner,
        numbers.toDF("_owner"),
        on=["_owner"],
        spread_by=[KEY],
        how="left_anti",
    ).drop("_owner")


def redact_numbers(df: DataFrame, decoded: DataFrame, numbers: DataFrame) -> DataFrame:
    """Blank every `dnum` found in `numbers`, in flat rows and their `decoded` cells, counting them in `blanked`.

    Only packed days that contain a matching call are re-encoded. All other cells keep their original bytes.
    """
    numbers = numbers.toDF("dnum")
    counterparties = decoded.select(
        KEY, F.explode(F.array_distinct("calls.dnum")).alias("dnum")
    )
    matches = salted_join(
        counterparties, numbers, on=["dnum"], spread_by=[KEY], how="left_semi"
    )
    affected_days = decoded.join(
        matches.groupBy(KEY).agg(F.collect_list("dnum").alias("erased")), KEY
    )

    def should_redact(call: Column) -> Column:
        return F.array_contains("erased", call["dnum"])

    def redact_call(call: Column) -> Column:
        return F.when(should_redact(call), call.withField("dnum", F.lit(""))).otherwise(
            call
        )

    redacted_calls = F.transform("calls", redact_call)
    new_cells = affected_days.withColumn("cleaned", redacted_calls).select(
        KEY,
        encode_day("cleaned").alias("_cell"),
        F.array_size(F.filter("calls", should_redact)).alias("_in_cell"),
    )
    flagged = salted_join(
        df,
        numbers.withColumn("_in_row", F.lit(1)),
        on=["dnum"],
        spread_by=[KEY],
        how="left",
    )
    updates = {
        "dnum": F.when(F.col("_in_row").isNull(), F.col("dnum")).otherwise(""),
        PACKED_DAY: F.coalesce("_cell", PACKED_DAY),
        "blanked": (F.zeroifnull("_in_row") + F.zeroifnull("_in_cell")).cast("long"),
    }
    return (
        flagged.join(new_cells, KEY, "left")
        .withColumns(updates)
        .select(*df.columns, "blanked")
    )


def _owner() -> Column:
    return F.regexp_extract(KEY, _SUBSCRIBER_KEY_PATTERN, 1)
