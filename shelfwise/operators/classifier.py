"""Binary classification probabilities from Spark ML logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit

REGULARIZATION = 0.001
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The expression supports codegen and works on any DataFrame with the features' input columns.
    Features must not be null. If either class is missing, the smoothed positive rate is returned
    instead. ``examples`` is scanned twice, so pass a materialized DataFrame.
    """
    n_total, n_positive = examples.agg(count("*"), count_if(label)).first()
    if n_positive in (0, n_total):
        return lit((n_positive + 1) / (n_total + 2))

    feature_cols = [feature.cast("double") for feature in features]
    training_data = examples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = estimator.fit(training_data)
    terms = (
        col * float(weight)
        for col, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
