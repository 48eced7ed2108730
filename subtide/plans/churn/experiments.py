"""Churn model experiments: regularisation tuning, per-tier models, backtesting and segmentation.

Each function scans its input several times, so pass a materialised table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from subtide.learning.batched import (
    ModelSpec,
    to_training_examples,
    fit_models,
    predict_with_models,
)
from subtide.learning.clustering import k_means
from subtide.learning.grouped import fit_predict_by_group
from subtide.learning.logistic import fit_logistic
from subtide.learning.metrics import log_loss
from subtide.learning.scaling import (
    Scaling,
    TrainingSummary,
    summarize,
    summary_aggregates,
)
from subtide.operators.frames import aggregate, create_local_df
from subtide.plans.churn.features import (
    FOLDS,
    LABEL,
    PREDICTORS,
    SCALED_PREDICTORS,
    fold,
)
from subtide.plans.churn.snapshots import OUTCOME

# Candidate values of c for cross-validation, from strongest to weakest regularisation.
C_CANDIDATES = (0.01, 1.0, 100.0)

SEGMENTS = 5


def _summarize_training_folds(profiles_with_fold: DataFrame) -> list[TrainingSummary]:
    training_rows = profiles_with_fold.selectExpr(
        "*", f"explode(array_remove(sequence(0, {FOLDS - 1}), fold)) AS held_out"
    )
    summaries = [TrainingSummary(0, 0, Scaling.identity(PREDICTORS))] * FOLDS
    for row in (
        training_rows.groupBy("held_out")
        .agg(*summary_aggregates(PREDICTORS, LABEL))
        .collect()
    ):
        summaries[row.held_out] = TrainingSummary.from_row(row, PREDICTORS)
    return summaries


def cross_validate(
    profiles: DataFrame, candidates: Sequence[float] = C_CANDIDATES
) -> tuple[DataFrame, DataFrame]:
    """Return out-of-fold probabilities for the best `c`, and the log loss of each candidate.

    `c` is the inverse regularisation strength. Models for all folds and candidates are fitted together
    in shared passes over the data.
    """
    profiles_with_fold = profiles.withColumn("fold", fold())
    summaries = _summarize_training_folds(profiles_with_fold)
    trials = [(c, held_out) for c in candidates for held_out in range(FOLDS)]
    model_specs = [
        ModelSpec(summaries[held_out], sorted(set(range(FOLDS)) - {held_out}), c)
        for c, held_out in trials
    ]
    fitted = fit_models(
        to_training_examples(profiles_with_fold, PREDICTORS, LABEL, "fold"), model_specs
    )
    models = [(held_out, model) for (_, held_out), model in zip(trials, fitted)]

    candidate = expr(f"model_no div {FOLDS} AS candidate")
    all_predictions = predict_with_models(
        profiles_with_fold, PREDICTORS, "fold", models
    )
    losses = dict(
        aggregate(
            all_predictions, [candidate], loss=log_loss(col("probability"), LABEL)
        ).collect()
    )
    best_index = min(range(len(candidates)), key=lambda index: losses.get(index, 0))

    best_models = models[best_index * FOLDS : (best_index + 1) * FOLDS]
    predictions = predict_with_models(
        profiles_with_fold, PREDICTORS, "fold", best_models
    ).selectExpr(
        "customer_id",
        "fold",
        f"{float(candidates[best_index])!r}D AS best_c",
        "probability AS churn_probability",
    )
    report = [
        (float(c), losses.get(index), index == best_index)
        for index, c in enumerate(candidates)
    ]
    return predictions, create_local_df(
        profiles.sparkSession, report, "c double, mean_log_loss double, is_best boolean"
    )


def predict_per_plan(profiles: DataFrame) -> DataFrame:
    """Predict churn with a separate model per plan tier. Probabilities are null for tiers with only one class."""
    predictions = fit_predict_by_group(
        profiles, "customer_id", "plan_tier", PREDICTORS, LABEL
    )
    return predictions.withColumnRenamed("probability", "churn_probability")


def backtest(snapshots: DataFrame, train_date: date, test_date: date) -> DataFrame:
    """Train on the `train_date` snapshot and score the `test_date` snapshot.

    Probabilities are null if the training snapshot contains only one class.
    """
    model = fit_logistic(
        snapshots.filter(col("snapshot_date") == train_date), PREDICTORS, OUTCOME
    )
    probability = when(lit(model.saw_both_labels), model.probability()).alias(
        "churn_probability"
    )
    return snapshots.filter(col("snapshot_date") == test_date).select(
        "customer_id", probability, OUTCOME
    )


def segment(profiles: DataFrame, k: int = SEGMENTS) -> tuple[DataFrame, DataFrame]:
    """Return each customer's k-means segment and distance to its centroid, and each segment's size and centroid.

    Distances use standardised predictors. Centroids are reported in both standardised and original units.
    """
    summary = summarize(profiles, PREDICTORS)
    points = profiles.select("customer_id", *summary.scaling.columns()).toDF(
        "customer_id", *SCALED_PREDICTORS
    )
    clustering = k_means(points, "customer_id", SCALED_PREDICTORS, summary.rows, k)
    assignments = clustering.assign(points).selectExpr(
        "customer_id", "cluster AS segment", "distance"
    )

    centroid_rows = [
        (segment_id, size, centroid, *summary.scaling.natural_units(centroid))
        for segment_id, (size, centroid) in enumerate(
            zip(clustering.sizes, clustering.centres)
        )
    ]
    predictor_fields = ", ".join(f"{name} double" for name in PREDICTORS)
    schema = f"segment int, customer_count bigint, scaled_centre array<double>, {predictor_fields}"
    return assignments, create_local_df(profiles.sparkSession, centroid_rows, schema)
