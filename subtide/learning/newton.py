"""Newton's method for L2-regularised logistic regression.

Each step depends on the data only through `compute_loss_sums`, whose output is additive across partitions.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

MAX_ITERATIONS = 100

# A model has converged when a full step would reduce its total loss by less than this.
TOLERANCE = 1e-7

# Pickle this module by value with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_loss_sums(
    x: np.ndarray, labels: np.ndarray, coefficients: Sequence[float]
) -> np.ndarray:
    """Return the total log loss, gradient and flattened Hessian at `coefficients`, concatenated in that order."""
    design_matrix = np.insert(x, 0, 1.0, axis=1)
    margins = design_matrix @ coefficients
    softplus = np.logaddexp(0, margins)
    probabilities = np.exp(margins - softplus)
    loss = (softplus - labels * margins).sum()
    gradient = (probabilities - labels) @ design_matrix
    hessian = (design_matrix.T * (probabilities * (1 - probabilities))) @ design_matrix
    return np.concatenate([[loss], gradient, hessian.ravel()])


@dataclass
class NewtonOptimizer:
    """Optimizer state for one model. Evaluate `compute_loss_sums` at `terms` and call `advance` until `is_done`.

    `terms` holds the intercept followed by the weights, and `c` is the inverse regularisation strength.
    """

    terms: Sequence[float]
    c: float = 1.0
    best_terms: Sequence[float] = ()
    best_objective: float = np.inf
    steps: int = 0
    is_done: bool = False

    def advance(self, loss_sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the previous step if it increased the objective."""
        self.steps += 1
        if self.steps > MAX_ITERATIONS:
            raise ArithmeticError(
                f"logistic regression did not converge in {MAX_ITERATIONS} steps"
            )
        coefficients = np.array(self.terms)
        penalty = np.array([0.0] + [1 / self.c] * (len(coefficients) - 1))
        loss, loss_gradient, loss_hessian = np.split(
            loss_sums, [1, 1 + len(coefficients)]
        )
        objective = loss[0] + penalty @ coefficients**2 / 2
        if objective > self.best_objective * (1 + 1e-10):
            self.terms = ((coefficients + self.best_terms) / 2).tolist()
            return
        gradient = loss_gradient + penalty * coefficients
        step = np.linalg.solve(
            loss_hessian.reshape(len(coefficients), -1) + np.diag(penalty), gradient
        )
        self.best_terms, self.best_objective = self.terms, float(objective)
        self.terms = (coefficients - step).tolist()
        self.is_done = bool(gradient @ step / 2 < TOLERANCE)
