"""Segment subscribers by calling behavior using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.clock import hour_of_day
from linebook.operators.calls import deduplicate_calls, is_outgoing, talk_seconds
from linebook.workspace import materialize

DAYTIME_HOURS = (8, 17)


def build_calling_features(records: DataFrame, min_calls: int = 10) -> DataFrame:
    """Compute call count, outgoing and daytime shares, and mean duration per subscriber with at least `min_calls`."""
    calls = deduplicate_calls(
        records,
        "pnum",
        is_outgoing().alias("is_outgoing"),
        hour_of_day("date").between(*DAYTIME_HOURS).alias("is_daytime"),
        talk_seconds().alias("talk"),
    )
    features = calls.groupBy("pnum").agg(
        F.count("*").alias("calls"),
        F.avg(F.col("is_outgoing").cast("int")).alias("outgoing_share"),
        F.avg(F.col("is_daytime").cast("int")).alias("daytime_share"),
        F.coalesce(F.avg("talk"), F.lit(0.0)).alias("mean_length"),
    )
    return features.filter(F.col("calls") >= min_calls)


def assign_segments(
    features: DataFrame, segments: int = 5, n_init: int = 2
) -> DataFrame:
    """Add a zero-based `segment` column to the output of `build_calling_features`.

    Counts and durations are log-transformed, and all features are scaled to unit variance. A poor initialization
    can waste a cluster on a single switchboard, so the lowest-cost model of `n_init` runs is used.
    """
    features = materialize(features, "habits")
    feature_cols = [
        F.log("calls"),
        F.col("outgoing_share"),
        F.col("daytime_share"),
        F.log1p("mean_length"),
    ]
    stddevs = features.agg(*map(F.stddev_pop, feature_cols)).first()
    scaled_cols = [
        feature / stddev
        for feature, stddev in zip(feature_cols, stddevs)
        if stddev and stddev > 1e-12
    ]
    if not scaled_cols:
        return features.withColumn("segment", F.lit(0))
    assembled = features.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    estimator = KMeans(k=segments, maxIter=50, tol=0.01, predictionCol="segment")
    models = [
        estimator.fit(assembled, {estimator.seed: seed}) for seed in range(n_init)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled)
        .drop("features")
    )
