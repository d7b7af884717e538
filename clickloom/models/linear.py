"""Linear models fitted by MLlib and applied as column expressions.

Features are named columns. A fitted model stores only an intercept and coefficients, so it is easy to inspect and
scoring runs in Spark's generated code.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: Mapping[str, float] = field(default_factory=dict)

    def predict(self, features: Features) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        return sum(
            (features[name] * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(df: DataFrame, outcome: Column, features: Features) -> LinearModel:
    """Fit a logistic regression for a boolean outcome, or a smoothed intercept-only model if a class is missing.

    Each coefficient has a standard normal prior, so features should have roughly unit scale.
    """
    positives, negatives = df.agg(F.count_if(outcome), F.count_if(~outcome)).first()
    if not positives or not negatives:
        return LinearModel(log((positives + 1) / (negatives + 1)))
    estimator = LogisticRegression(
        regParam=1 / (positives + negatives), standardization=False, tol=1e-4
    )
    vector = array_to_vector(
        F.array(*[feature.cast("double") for feature in features.values()])
    )
    model = estimator.fit(
        df.select(vector.alias("features"), outcome.cast("double").alias("label"))
    )
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )
