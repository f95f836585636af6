"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logits(
    examples: DataFrame, features: Sequence[Column], label: Column, classes: int
) -> list[Column]:
    """Fit the model and return one logit (unnormalized log-probability) expression per class, indexed from 0.

    Features should be centered near zero, and nulls are imputed as zero. One all-zero example per class
    is added as a prior, so the fit succeeds even if ``examples`` is empty or is missing a class.
    """
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    prior = examples.sparkSession.range(0, classes, numPartitions=1).select(
        "id", F.lit([0.0] * len(inputs))
    )
    training = examples.select(
        label.cast("long").alias("label"), F.array(*inputs).alias("features")
    ).union(prior)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30).fit(
        training.withColumn("features", array_to_vector(F.col("features")))
    )
    coefficients = model.coefficientMatrix.toArray().tolist()
    intercepts = model.interceptVector.toArray().tolist()
    return [
        sum(
            (weight * value for weight, value in zip(weights, inputs)), F.lit(intercept)
        )
        for weights, intercept in zip(coefficients, intercepts)
    ]
