"""L2-regularised logistic regression on standardised predictors.

The objective is the total log loss plus half the sum of squared weights; the intercept is not penalised.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, lit, when

from subtide.learning.scaling import Scaling, TrainingSummary, summarize
from subtide.operators.frames import create_local_df

INTERCEPT = "intercept"


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate at 0 or 1 instead of raising an error."""
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and its feature scaling. The intercept is infinite if trained on a single class."""

    scaling: Scaling
    intercept: float
    weights: Sequence[float]

    @classmethod
    def base_rate(cls, summary: TrainingSummary) -> "LogisticModel":
        """Build the intercept-only baseline model."""
        num_negatives = summary.rows - summary.positives
        if summary.positives and num_negatives:
            intercept = math.log(summary.positives / num_negatives)
        else:
            intercept = math.inf if summary.positives else -math.inf
        return cls(summary.scaling, intercept, (0.0,) * len(summary.scaling.predictors))

    @classmethod
    def from_frame(cls, terms_df: DataFrame) -> "LogisticModel":
        """Load a model from a DataFrame produced by `to_frame`."""
        intercept_row, *rows = sorted(
            terms_df.select("position", "term", "mean", "deviation", "weight").collect()
        )
        _, predictors, means, stddevs, weights = zip(*rows)
        return cls(Scaling(predictors, means, stddevs), intercept_row.weight, weights)

    @property
    def saw_both_labels(self) -> bool:
        return math.isfinite(self.intercept)

    def probability(self) -> Column:
        """Compute the positive-class probability from the unscaled predictor columns."""
        return sigmoid(self.scaling.linear(self.intercept, self.weights))

    def unscaled(self) -> tuple[float, list[float]]:
        """Return the equivalent intercept and weights for unscaled predictors."""
        weights = [
            weight * factor
            for weight, factor in zip(self.weights, self.scaling.factors)
        ]
        return (
            self.intercept
            - sum(weight * mean for weight, mean in zip(weights, self.scaling.means)),
            weights,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Export the full model as a table with one row per term, readable by any SQL client."""
        scaling = self.scaling
        terms = [(INTERCEPT, None, None, self.intercept)]
        terms += zip(
            scaling.predictors, scaling.means, scaling.deviations, self.weights
        )
        schema = (
            "position int, term string, mean double, deviation double, weight double"
        )
        terms_df = create_local_df(
            spark, [(position, *term) for position, term in enumerate(terms)], schema
        )
        return terms_df.withColumn(
            "odds_ratio", when(lit(self.saw_both_labels), exp("weight"))
        )


def build_regularised_estimator(
    num_rows: int, tolerance: float = 1e-7
) -> LogisticRegression:
    """Build a Spark ML estimator that matches this module's objective on `num_rows` training rows.

    Spark ML minimises the mean loss, so the penalty is also divided by the row count.
    """
    return LogisticRegression(
        regParam=1 / num_rows, standardization=False, maxIter=1000, tol=tolerance
    )


def fit_logistic(df: DataFrame, predictors: Sequence[str], label: str) -> LogisticModel:
    """Standardise the predictors in `df` and fit a logistic regression with Spark ML."""
    summary = summarize(df, predictors, label)
    baseline = LogisticModel.base_rate(summary)
    if not baseline.saw_both_labels:
        return baseline
    train_df = df.select(
        array_to_vector(array(*summary.scaling.columns())), label
    ).toDF("features", "label")
    model = build_regularised_estimator(summary.rows).fit(train_df)
    return LogisticModel(
        summary.scaling, model.intercept, tuple(model.coefficients.toArray().tolist())
    )
