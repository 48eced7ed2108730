"""Ridge regression, solved in closed form from means and covariances."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from subtide.learning.scaling import TrainingSummary, summary_aggregates


def ridge_prediction(df: DataFrame, predictors: Sequence[str], target: str) -> Column:
    """Fit in one pass on rows with a non-null `target` and return the prediction column (null if there are none).

    The objective is the sum of squared errors plus the sum of squared weights of the standardised predictors.
    Spark ML's `LinearRegression` would also scale this L2 penalty by the target's standard deviation.
    """
    train_df = df.filter(col(target).isNotNull())
    stats = train_df.agg(
        *summary_aggregates(predictors, label=None),
        avg(col(target).cast("double")).alias("target_mean"),
        array(*[covar_pop(name, target) for name in predictors]).alias("with_target"),
        array(
            *[covar_pop(left, right) for left in predictors for right in predictors]
        ).alias("with_each_other"),
    ).first()
    if not stats.row_count:
        return lit(None).cast("double")

    scaling = TrainingSummary.from_row(stats, predictors).scaling
    factors = np.array(scaling.factors)
    correlations = np.reshape(stats.with_each_other, (len(factors), -1)) * np.outer(
        factors, factors
    )
    penalty = np.eye(len(factors)) / stats.row_count
    weights = np.linalg.solve(correlations + penalty, factors * stats.with_target)
    return scaling.linear(stats.target_mean, weights.tolist())
