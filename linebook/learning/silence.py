"""Predict the risk of subscriber inactivity (churn).

Outcomes after the cutoff are not available for training. The model is therefore trained at earlier cutoffs,
where the labels are known, and then applied at the requested cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import total
from linebook.functions.clock import (
    SECONDS_PER_DAY,
    format_date,
    local_seconds,
    parse_date,
)
from linebook.learning.logistic import fit_logistic
from linebook.operators.calls import deduplicate_calls
from linebook.workspace import materialize

_NUM_TRAINING_CUTOFFS = 2


def predict_inactivity_risk(
    records: DataFrame, since: str, cutoff: str, until: str, min_calls: int = 5
) -> DataFrame:
    """Predict the `risk` of no calls in [cutoff, until) for subscribers with at least `min_calls` in [since, cutoff).

    `silent` is the observed outcome. It is included for model evaluation and does not affect `risk`.
    """
    start, split, end = map(parse_date, (since, cutoff, until))
    if not start < split < end:
        raise ValueError("since, cutoff and until must ascend")
    horizon, ts = end - split, F.col("second")

    # Bucket time into periods of one horizon each. Period 0 starts at the cutoff, and period -1 ends there.
    calls = deduplicate_calls(
        records, "pnum", local_seconds("date").alias("second")
    ).filter(ts.between(start, end - 1))
    period_stats = calls.groupBy(
        "pnum", F.floor((ts - split) / horizon).alias("stretch")
    ).agg(
        F.count("*").alias("calls"), F.min(ts).alias("first"), F.max(ts).alias("last")
    )
    is_before_cutoff = F.col("stretch") < F.col("asked")
    snapshots = materialize(
        period_stats.withColumn(
            "asked", F.explode(F.sequence(F.lit(-_NUM_TRAINING_CUTOFFS), F.lit(0)))
        )
        .groupBy("pnum", "asked")
        .agg(
            total(F.when(is_before_cutoff, F.col("calls"))).alias("calls"),
            F.min(F.when(is_before_cutoff, F.col("first"))).alias("first"),
            F.max(F.when(is_before_cutoff, F.col("last"))).alias("last"),
            F.bool_and(F.col("stretch") != F.col("asked")).alias("silent"),
        )
        .filter(F.col("calls") >= min_calls),
        "histories",
    )

    idle_days = (
        F.col("asked").cast("long") * horizon + split - F.col("last")
    ) / SECONDS_PER_DAY
    calls_per_day = F.col("calls") / (
        (F.col("last") - F.col("first")) / SECONDS_PER_DAY + 7
    )
    # Recency is a weak signal for low-usage subscribers, so also include the expected call count over the idle period.
    features = [
        F.log1p(idle_days),
        F.sqrt(idle_days),
        F.log1p(idle_days * calls_per_day),
        F.log(calls_per_day),
    ]
    risk = fit_logistic(
        snapshots.filter(F.col("asked") < 0), features, label=F.col("silent")
    )
    return snapshots.filter(F.col("asked") == 0).select(
        "pnum", format_date("last").alias("last_date"), "silent", risk.alias("risk")
    )
