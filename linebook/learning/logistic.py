"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import total
from linebook.workspace import materialize


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a binary logistic regression and return a column expression for the predicted probability."""
    features = [feature.cast("double") for feature in features]
    columns = (
        F.array(*features).alias("x"),
        label.cast("int").alias("label"),
        F.lit(weight).alias("count"),
    )
    training_data = materialize(examples.select(*columns), "examples")
    total_weight, positive_weight = training_data.agg(
        total("count"), total(F.col("count") * F.col("label"))
    ).first()
    if positive_weight in (0, total_weight):
        return F.lit((positive_weight + 1) / (total_weight + 2))

    # L2 regularization weakens as the sample grows, and keeps the coefficients finite for separable classes.
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / total_weight, maxIter=50, tol=1e-5
    )
    model = estimator.fit(training_data.withColumn("features", array_to_vector("x")))
    log_odds = sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))
