"""Standardise predictors using their mean and population standard deviation.

Spark ML's `StandardScaler` uses the sample standard deviation and can only fit one group at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each predictor. Zero-variance predictors are scaled to 0."""

    predictors: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def identity(cls, predictors: Sequence[str]) -> "Scaling":
        return cls(
            tuple(predictors), (0.0,) * len(predictors), (1.0,) * len(predictors)
        )

    @property
    def factors(self) -> list[float]:
        """The scale factor applied to each predictor after mean centring."""
        return [1 / stddev if stddev else 0.0 for stddev in self.deviations]

    def columns(self) -> list[Column]:
        """Return the standardised predictor columns."""
        return self._centred_times(self.factors)

    def linear(self, intercept: float, weights: Sequence[float]) -> Column:
        """Return the intercept plus the weighted sum of the standardised predictors."""
        slopes = [
            weight * factor
            for weight, factor in zip(weights, self.factors, strict=True)
        ]
        return sum(self._centred_times(slopes), start=lit(intercept))

    def natural_units(self, point: Sequence[float]) -> list[float]:
        """Convert a standardised point back to the original scale."""
        return [
            mean + stddev * value
            for mean, stddev, value in zip(self.means, self.deviations, point)
        ]

    def _centred_times(self, factors: Sequence[float]) -> list[Column]:
        return [
            (col(name) - mean) * factor
            for name, mean, factor in zip(self.predictors, self.means, factors)
        ]


@dataclass(frozen=True)
class TrainingSummary:
    """Training set statistics required before fitting a model."""

    rows: int
    positives: int
    scaling: Scaling

    @classmethod
    def from_row(cls, stats: Row, predictors: Sequence[str]) -> "TrainingSummary":
        """Build a summary from a row of `summary_aggregates` results."""
        scaling = Scaling(
            tuple(predictors), tuple(stats.means), tuple(stats.deviations)
        )
        return cls(stats.row_count, stats.positives, scaling)


def summary_aggregates(predictors: Sequence[str], label: str | None) -> list[Column]:
    """Return the aggregate expressions needed to build a `TrainingSummary`."""
    means = [f"coalesce(avg(double({name})), 0)" for name in predictors]
    # Compare min and max to detect constant columns, since floating-point error can make their stddev non-zero.
    stddevs = [
        f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in predictors
    ]
    return [
        expr("count(*) AS row_count"),
        expr(f"count_if({label or 0} = 1) AS positives"),
        expr(f"array({', '.join(means)}) AS means"),
        expr(f"array({', '.join(stddevs)}) AS deviations"),
    ]


def summarize(
    df: DataFrame, predictors: Sequence[str], label: str | None = None
) -> TrainingSummary:
    """Compute summary statistics for `df` in one pass."""
    return TrainingSummary.from_row(
        df.agg(*summary_aggregates(predictors, label)).first(), predictors
    )
