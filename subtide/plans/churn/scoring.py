"""Churn model training, risk scoring (0 to 100) and risk band assignment for customer profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from subtide.functions.numbers import safe_divide, integer_part
from subtide.learning.logistic import LogisticModel, fit_logistic
from subtide.learning.metrics import confusion_counts
from subtide.learning.scaling import Scaling, summarize
from subtide.operators.frames import aggregate
from subtide.plans.churn.features import (
    LABEL,
    PREDICTORS,
    SCALED_PREDICTORS,
    is_holdout,
)
from subtide.settings import AS_OF, BAND_LIMITS, RISK_BANDS

# Default model for scoring between training runs: the intercept, then one weight per unscaled predictor.
DEFAULT_WEIGHTS = (-2.3, 0.07, -0.25, 0.15, -0.001, -0.0001, 0.03)


def build_fixed_model(weights: Sequence[float] = DEFAULT_WEIGHTS) -> LogisticModel:
    """Build a model from an intercept and one weight per unscaled predictor."""
    if len(weights) != 1 + len(PREDICTORS):
        raise ValueError(
            f"expected an intercept and weights for {', '.join(PREDICTORS)}"
        )
    return LogisticModel(Scaling.identity(PREDICTORS), weights[0], tuple(weights[1:]))


def train(profiles: DataFrame) -> LogisticModel:
    """Fit the feature scaling and the model, excluding the holdout set."""
    return fit_logistic(profiles.filter(~is_holdout()), PREDICTORS, LABEL)


def build_training_matrix(profiles: DataFrame) -> DataFrame:
    """Standardise all customers' predictors using training set statistics, as `train` does."""
    scaling = summarize(profiles.filter(~is_holdout()), PREDICTORS).scaling
    scaled_columns = [
        column.alias(name) for column, name in zip(scaling.columns(), SCALED_PREDICTORS)
    ]
    return profiles.select(
        "customer_id", LABEL, is_holdout().alias("is_holdout"), *scaled_columns
    )


def risk_band(score: Column, limits: Sequence[int] = BAND_LIMITS) -> Column:
    """Map a score to its risk band. `limits` are inclusive upper bounds, and a score of 0 is Low."""
    if len(limits) != 2 or limits[0] > limits[1]:
        raise ValueError(
            f"expected the highest Low score and the highest Medium score, got {limits}"
        )
    low, medium, high = RISK_BANDS
    return (
        when(score <= limits[0], low)
        .when(score <= limits[1], medium)
        .when(score > limits[1], high)
    )


def score(profiles: DataFrame, model: LogisticModel, as_of: date = AS_OF) -> DataFrame:
    """Add the churn probability, risk score (the truncated percentage), risk band and scoring date."""
    return (
        profiles.withColumn("churn_probability", model.probability())
        .withColumn(
            "churn_risk_score",
            integer_part(expr("100 * churn_probability")).cast("int"),
        )
        .withColumns(
            {"risk_band": risk_band(col("churn_risk_score")), "scored_date": lit(as_of)}
        )
    )


def compute_holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the train and test row counts, and the holdout confusion matrix and accuracy."""
    return aggregate(
        scored.withColumn("is_holdout", is_holdout()),
        [],
        train_rows="count_if(NOT is_holdout)",
        test_rows="count_if(is_holdout)",
        **confusion_counts("churn_probability", LABEL, among="is_holdout"),
    )


def count_by_band(scored: DataFrame) -> DataFrame:
    """Count customers per risk band, including empty bands."""
    map_entries = ", ".join(
        f"'{band}', count_if(risk_band = '{band}')" for band in RISK_BANDS
    )
    return scored.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (risk_band, customer_count)"
    )


def build_band_table(
    scored: DataFrame, limits: Sequence[int] = BAND_LIMITS
) -> DataFrame:
    """Return each distinct score with its risk band under `limits` and its customer count."""
    band = risk_band(col("churn_risk_score"), limits).alias("risk_band")
    return aggregate(scored, ["churn_risk_score", band], customer_count="count(*)")


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compute the observed churn rate per score, and precision and recall at that threshold (at most 101 rows)."""
    score_counts = aggregate(
        scored,
        ["churn_risk_score"],
        customer_count="count(*)",
        churned_count=f"sum({LABEL})",
    )
    cumulative_window = Window.orderBy(desc("churn_risk_score"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("churned_count").over(cumulative_window)
    return score_counts.withColumns(
        {
            "observed_rate": safe_divide("churned_count", "customer_count"),
            "flagged_precision": safe_divide(
                true_positives, F.sum("customer_count").over(cumulative_window)
            ),
            "flagged_recall": safe_divide(
                true_positives, F.sum("churned_count").over(global_window)
            ),
        }
    )


def compute_band_migration(
    history: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count band transitions for customers scored on `to_date`. Those with no score on `from_date` are New."""
    previous_scores = history.filter(col("scored_date") == from_date).selectExpr(
        "customer_id", "risk_band AS earlier_band", "churn_risk_score AS earlier_score"
    )
    return aggregate(
        history.filter(col("scored_date") == to_date).join(
            previous_scores, "customer_id", "left"
        ),
        [
            expr("coalesce(earlier_band, 'New') AS from_band"),
            expr("risk_band AS to_band"),
        ],
        customer_count="count(*)",
        avg_score_change="avg(churn_risk_score - earlier_score)",
    )
