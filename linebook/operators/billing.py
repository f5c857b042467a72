"""Billing of outgoing calls with a monthly allowance of free minutes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.clock import month_of
from linebook.operators.calls import (
    is_outgoing,
    rejection_reason,
    talk_seconds,
    filter_valid_records,
)
from linebook.operators.ordering import order_rows


@dataclass(frozen=True)
class Tariff:
    """The monthly free minutes per subscriber and the per-minute overage rate. Partial minutes are rounded up."""

    free_minutes: int = 20
    cents_per_minute: int = 15

    def __post_init__(self) -> None:
        if min(self.free_minutes, self.cents_per_minute) < 0:
            raise ValueError("neither the allowance nor the price can be negative")


def compute_call_charges(records: DataFrame, tariff: Tariff) -> DataFrame:
    """Compute `minutes`, `free_minutes` and `charge_cents` for each billable outgoing call, after deduplication.

    A subscriber's calls consume the allowance in order of `date`, then `seq`. A call is billed entirely to the month
    in which it starts, and may be partly free.
    """
    billable = filter_valid_records(records).filter(
        is_outgoing() & talk_seconds().isNotNull()
    )
    rounded_minutes = F.ceil(talk_seconds() / 60).alias("minutes")
    calls = billable.select(
        "seq", "pnum", month_of("date").alias("month"), "date", rounded_minutes
    )
    minutes = F.col("minutes")
    ordered_calls = order_rows(
        calls.distinct(), order=["date", "seq"], group=["pnum", "month"], like=calls
    )
    usage = ordered_calls.with_running_sum("used", minutes).to_frame()
    overage = F.least(
        minutes, F.greatest(F.col("used") - tariff.free_minutes, F.lit(0))
    )
    amounts = (minutes - overage).alias("free_minutes"), (
        overage * tariff.cents_per_minute
    ).alias("charge_cents")
    return usage.select("seq", "pnum", "month", "minutes", *amounts)


def find_unbillable_calls(records: DataFrame) -> DataFrame:
    """Return the outgoing calls that cannot be billed, with the `problem`: `no_number`, `bad_date` or `bad_length`."""
    problem = F.coalesce(
        rejection_reason(), F.when(talk_seconds().isNull(), "bad_length")
    )
    return (
        records.filter(is_outgoing())
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def compute_invoice_totals(charges: DataFrame) -> DataFrame:
    """Aggregate the call count, minutes and charges per subscriber and month."""
    sums = [
        F.sum(name).alias(name) for name in ("minutes", "free_minutes", "charge_cents")
    ]
    return charges.groupBy("pnum", "month").agg(F.count("*").alias("calls"), *sums)
