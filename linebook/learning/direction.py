"""Estimate the probability that a call was outgoing, for records with a missing or malformed type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import total
from linebook.functions.clock import local_seconds, parse_date
from linebook.learning.logistic import fit_logistic
from linebook.operators.calls import (
    deduplicate_calls,
    is_incoming,
    is_outgoing,
    talk_seconds,
    filter_valid_records,
)
from linebook.operators.skew import HotKeys
from linebook.workspace import materialize

# Grouping keys for target encoding the call direction: the subscriber, the other party, and the pair.
_GROUPING_LEVELS = {"line": ["pnum"], "party": ["party"], "pair": ["pnum", "party"]}

_SHORT_CALL_SECONDS = 6


def infer_directions(records: DataFrame, learn_until: str) -> DataFrame:
    """Return `seq`, the original `type` and the predicted `p_outgoing` for each call outside the training set.

    The model is trained on calls of known type before `learn_until`. Later calls of known type are also
    returned as a holdout set: the model never sees their types.
    """
    is_training = (is_incoming() | is_outgoing()) & (
        local_seconds("date") < parse_date(learn_until)
    )
    party = F.coalesce("dnum", F.lit("")).alias("party")
    label = F.when(is_training, is_outgoing().cast("int")).alias("label")
    secs = talk_seconds()
    bucket = (
        F.when(secs == 0, "none")
        .when(secs <= _SHORT_CALL_SECONDS, "brief")
        .otherwise("other")
        .alias("answer")
    )

    # Calls that match on these columns are indistinguishable to the model, so aggregate them into weighted rows.
    group_cols = ["pnum", "party", "answer"]
    calls = deduplicate_calls(records, "pnum", party, bucket, label)
    enriched = call_groups = materialize(
        calls.groupBy(*group_cols, "label").count(), "call-kinds"
    )
    for level, keys in _GROUPING_LEVELS.items():
        direction_counts = call_groups.groupBy(*keys).agg(
            total(F.col("count") * F.col("label")).alias(f"{level}_out"),
            total(F.col("count") * (1 - F.col("label"))).alias(f"{level}_in"),
        )
        enriched = HotKeys(call_groups, keys).join(
            enriched, direction_counts, spread_by=group_cols
        )
    enriched = materialize(enriched, "described-kinds")

    features = [
        *map(_leave_one_out_log_odds, _GROUPING_LEVELS),
        F.col("answer") == "none",
        F.col("answer") == "brief",
    ]
    is_unlabeled = F.col("label").isNull()
    p_outgoing = fit_logistic(
        enriched.filter(~is_unlabeled),
        features,
        label=F.col("label"),
        weight=F.col("count"),
    )
    scores = enriched.filter(is_unlabeled).select(
        *group_cols, p_outgoing.alias("p_outgoing")
    )
    to_score = (
        filter_valid_records(records)
        .filter(~is_training)
        .select("seq", "type", "pnum", party, bucket)
    )
    return (
        HotKeys(to_score, group_cols)
        .join(to_score.distinct(), scores, ["seq"])
        .select("seq", "type", "p_outgoing")
    )


def _leave_one_out_log_odds(level: str) -> Column:
    """Return the smoothed outgoing log-odds at `level`, excluding the call's own label to avoid target leakage."""
    outgoing = F.col(f"{level}_out") - F.coalesce("label", F.lit(0))
    incoming = F.col(f"{level}_in") - F.coalesce(1 - F.col("label"), F.lit(0))
    return F.log((outgoing + 1) / (incoming + 1))
