"""Feature drift detection for the churn model."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count_if, rint, when

from subtide.functions.numbers import safe_divide
from subtide.operators.frames import aggregate
from subtide.plans.churn.features import PREDICTORS

# Bins have equal width in asinh(value): small counts each get their own bin, and large amounts one per 40% increase.
BINS_PER_UNIT = 3

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT = 0.1
MAJOR_DRIFT = 0.25


def _smoothed_bin_share(count_col: str) -> Column:
    """Return each bin's share of customers per predictor, with additive smoothing of 0.5 to avoid zero shares."""
    smoothed_count = col(count_col) + 0.5
    return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("predictor"))


def compute_stability_index(
    snapshots: DataFrame, earlier_date: date, later_date: date
) -> DataFrame:
    """Compute each predictor's mean in two snapshots and the PSI between them. PSI is null if either is empty.

    Bin edges are fixed, so bins are counted in a single pass and PSI values are comparable across runs.
    """
    predictor_cols = [col(name).cast("double").alias(name) for name in PREDICTORS]
    unpivoted = snapshots.unpivot("snapshot_date", predictor_cols, "predictor", "value")
    is_earlier = col("snapshot_date") == earlier_date
    is_later = col("snapshot_date") == later_date
    bins = aggregate(
        unpivoted,
        ["predictor", rint(asinh("value") * BINS_PER_UNIT).cast("int").alias("bin")],
        earlier=count_if(is_earlier),
        later=count_if(is_later),
        earlier_sum=F.sum(when(is_earlier, col("value"))),
        later_sum=F.sum(when(is_later, col("value"))),
    )
    predictor_stats = aggregate(
        bins.withColumns(
            {
                "before": _smoothed_bin_share("earlier"),
                "after": _smoothed_bin_share("later"),
            }
        ),
        ["predictor"],
        earlier_mean=safe_divide(F.sum("earlier_sum"), F.sum("earlier")),
        later_mean=safe_divide(F.sum("later_sum"), F.sum("later")),
        stability_index="if(sum(earlier) > 0 AND sum(later) > 0, sum((after - before) * ln(after / before)), NULL)",
    )
    psi = col("stability_index")
    drift = when(psi >= MAJOR_DRIFT, "major").when(psi >= MODERATE_DRIFT, "moderate")
    return predictor_stats.withColumn("drift", drift.when(psi.isNotNull(), "none"))
