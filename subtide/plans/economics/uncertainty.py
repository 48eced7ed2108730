"""Bootstrap confidence intervals for each channel's LTV:CAC ratio.

The ratio depends on only four sums, so customers are hashed into buckets and aggregated in one
pass, and the buckets are resampled with Poisson weights (Chamandy et al., "Estimating Uncertainty for
Massive Data Streams", 2012). This makes the cost of resampling independent of the number of customers.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, pmod, when, xxhash64

from subtide.operators.frames import aggregate
from subtide.operators.skew import get_shuffle_partitions
from subtide.plans.economics.scorecard import channel_contacts

BUCKETS = 512
RESAMPLES = 1_000

# Minimum sample size for a meaningful bootstrap interval.
MIN_CUSTOMERS = 30


def _poisson_draw(*seed_cols: str) -> Column:
    """Draw a Poisson(1) sample from a hash of `seed_cols`, so results are deterministic across reruns and retries."""
    uniform = xxhash64(*seed_cols) / 2.0**64 + 0.5
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(9))
    return sum((uniform > probability).cast("int") for probability in cdf)


def _aggregate_buckets(touches: DataFrame, lifetime_values: DataFrame) -> DataFrame:
    """Compute the four sums per channel and bucket. Amounts are whole cents, so doubles sum exactly in any order."""
    paying_customers = lifetime_values.filter("total_revenue IS NOT NULL")
    return aggregate(
        channel_contacts(touches.filter("channel IS NOT NULL")).join(
            paying_customers, "customer_id"
        ),
        ["channel", pmod(xxhash64("customer_id"), BUCKETS).alias("bucket")],
        size="count(*)",
        spend="double(coalesce(sum(spend), 0) * 100)",
        touches="sum(touches)",
        value="double(sum(touches * total_revenue) * 100)",
    )


def _bootstrap_ratios(buckets: DataFrame) -> DataFrame:
    """Compute `size` and `ratio` per channel and `resample`. Resample 0 is the observed data, with all weights 1."""
    repartitioned = buckets.repartition(
        get_shuffle_partitions(buckets.sparkSession), "bucket"
    )
    weight = when(col("resample") == 0, 1).otherwise(
        _poisson_draw("bucket", "resample")
    )
    draws = repartitioned.selectExpr(
        "*", f"explode(sequence(0, {RESAMPLES})) AS resample"
    ).withColumn("times", weight)
    resamples = aggregate(
        draws,
        ["channel", "resample"],
        size="sum(times * size)",
        cac="try_divide(sum(times * spend), sum(times * size))",
        ltv="try_divide(sum(times * value), sum(times * touches))",
    )
    return resamples.selectExpr("*", "if(cac > 0, ltv / cac, 0) AS ratio")


def compute_ratio_intervals(
    touches: DataFrame, lifetime_values: DataFrame, confidence: float = 0.9
) -> DataFrame:
    """Compute the LTV:CAC ratio and confidence interval among paying customers for each non-null channel.

    The bounds are null for channels with fewer than `MIN_CUSTOMERS` paying customers.
    """
    is_observed = col("resample") == 0
    customer_count = F.max(when(is_observed, col("size")))
    resampled_ratio = when(~is_observed, col("ratio"))
    return aggregate(
        _bootstrap_ratios(_aggregate_buckets(touches, lifetime_values)),
        ["channel"],
        customer_count=customer_count,
        ltv_cac_ratio=F.max(when(is_observed, col("ratio"))),
        ratio_low=when(
            customer_count >= MIN_CUSTOMERS,
            percentile(resampled_ratio, (1 - confidence) / 2),
        ),
        ratio_high=when(
            customer_count >= MIN_CUSTOMERS,
            percentile(resampled_ratio, (1 + confidence) / 2),
        ),
    )
