"""In-memory NumPy reference implementations of the models."""

import numpy as np
import pandas as pd

from subtide.plans.churn.features import PREDICTORS
from tests.support.compare import run_reference_sql


def load_reference_features(data_dir: str) -> pd.DataFrame:
    """Load the churn features from the reference SQL, indexed by customer, and add a `label` column."""
    features = (
        run_reference_sql("churn_features", data_dir)
        .df()
        .set_index("customer_id")
        .sort_index()
    )
    return features.assign(label=(features.is_churned == 1).astype(int))


def predictor_matrix(features: pd.DataFrame) -> np.ndarray:
    return features[list(PREDICTORS)].to_numpy(float)


def standardise(x: np.ndarray, x_train: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(x_train, axis=0) > 0
    return np.where(
        has_variance,
        (x - x_train.mean(axis=0)) / np.where(has_variance, x_train.std(axis=0), 1),
        0,
    )


def predict_probability(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefficients[0] + x @ coefficients[1:]) / 2)) / 2


def fit_logistic_regression(
    x: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with damped Newton steps and return the intercept and weights."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1 / c] * x.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(1_000):
        p = predict_probability(x, coefficients)
        gradient = design.T @ (p - labels) + penalty @ coefficients
        if np.abs(gradient).max() < 1e-9:
            return coefficients
        coefficients -= 0.5 * np.linalg.solve(
            design.T @ (design * (p * (1 - p))[:, None]) + penalty, gradient
        )
    raise AssertionError("no optimum found")


def reference_churn_probabilities(
    train_df: pd.DataFrame,
    scoring_df: pd.DataFrame,
    label_col: str = "label",
    c: float = 1.0,
) -> pd.Series:
    """Fit the reference model on `train_df` and return churn probabilities for `scoring_df`."""
    x = predictor_matrix(train_df)
    coefficients = fit_logistic_regression(
        standardise(x, x), train_df[label_col].to_numpy(), c
    )
    return pd.Series(
        predict_probability(standardise(predictor_matrix(scoring_df), x), coefficients),
        scoring_df.index,
    )


def best_kmeans_cost(points: np.ndarray, k: int, restarts: int = 40) -> float:
    """Return the lowest within-cluster sum of squares over `restarts` runs of k-means++."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(restarts):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(50):
            assignments = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)
