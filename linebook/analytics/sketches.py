"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import is_non_empty, total
from linebook.functions.clock import day_of, month_of
from linebook.model import INCOMING, OUTGOING
from linebook.operators.calls import deduplicate_calls, talk_seconds

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sketches(records: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the call count and HyperLogLog sketches of subscribers and contacts for each `day`.

    A sketch uses at most 2**precision bytes; at precision 14 its standard error is 0.8%.
    """
    contact = F.nullif("dnum", F.lit("")).alias("contact")
    calls = deduplicate_calls(records, day_of("date").alias("day"), "pnum", contact)
    return calls.groupBy("day").agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg("pnum", precision).alias("subscribers"),
        F.hll_sketch_agg("contact", precision).alias("contacts"),
    )


def estimate_distinct_parties(sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` into call counts and estimated distinct parties, per month and overall (`all`)."""
    aggregates = [
        total("calls").alias("calls"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("subscribers", "contacts")
        ),
    ]
    monthly = sketches.groupBy(month_of("day").alias("period")).agg(*aggregates)
    return monthly.union(sketches.agg(F.lit("all"), *aggregates))


def estimate_duration_quantiles(
    records: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate call duration `QUANTILES` per month and direction, with relative rank error at most `rank_error`."""
    directed = records.filter(
        F.col("type").isin(INCOMING, OUTGOING) & talk_seconds().isNotNull()
    )
    calls = deduplicate_calls(
        directed, month_of("date").alias("month"), "type", talk_seconds().alias("talk")
    )
    quantiles = F.percentile_approx(
        "talk", list(QUANTILES.values()), round(1 / rank_error)
    )
    return calls.groupBy("month", "type").agg(
        F.count("*").alias("calls"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_numbers(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the `pnum` and `dnum` values that occur in at least `share` of the records, with estimated `calls`.

    A frequent-items sketch with 20 / share counters has an error below share / 6. A cutoff of 0.75 * share
    therefore keeps every heavy hitter and excludes numbers with a frequency below share / 2.
    """
    roles = ("pnum", "dnum")
    calls = records.select(
        "seq", *(F.when(is_non_empty(role), F.col(role)).alias(role) for role in roles)
    ).distinct()
    summaries = [
        F.struct(
            F.lit(role).alias("role"),
            F.count(role).alias("rows"),
            F.expr(
                f"approx_top_k({role}, {round(2 / share)}, {round(20 / share)})"
            ).alias("top"),
        )
        for role in roles
    ]
    return (
        calls.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("role", "rows", F.inline("top").alias("number", "calls"))
        .filter(
            F.col("number").isNotNull()
            & (F.col("calls") >= 0.75 * share * F.col("rows"))
        )
        .drop("rows")
    )
