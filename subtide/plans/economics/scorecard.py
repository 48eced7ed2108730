"""Customer acquisition cost (CAC) and lifetime value (LTV) per marketing channel.

A customer counts as acquired by every channel that touched them, and a channel's average LTV is
weighted by touch count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from subtide.functions.dates import month_start
from subtide.functions.numbers import money, safe_divide, sum_money
from subtide.operators.frames import aggregate
from subtide.settings import SKETCH_BITS

# Minimum LTV:CAC ratios for the Healthy and Warning statuses.
HEALTHY_RATIO = 3.0
WARNING_RATIO = 1.0


def channel_contacts(touches: DataFrame) -> DataFrame:
    """Aggregate touch count and spend per customer ID and channel, avoiding distinct counts downstream."""
    return aggregate(
        touches, ["customer_id", "channel"], touches="count(*)", spend=sum_money("cost")
    )


def rollup_daily_contacts(daily_contacts: DataFrame) -> DataFrame:
    """Roll up daily touch counts and spend to the grain of `channel_contacts`."""
    return aggregate(
        daily_contacts,
        ["customer_id", "channel"],
        touches="sum(touches)",
        spend=money(F.sum("spend")),
    )


def aggregate_acquisitions(
    touches: DataFrame, lifetime_values: DataFrame, with_leads: bool = False
) -> DataFrame:
    """Aggregate acquisition metrics by channel, tier and signup month, the base grain for this module's reports.

    `lifetime_values` is the output of `compute_lifetime_values`. `with_leads` also includes touches from
    non-customer IDs and anonymous visitors.
    """
    return aggregate_contacts(channel_contacts(touches), lifetime_values, with_leads)


def aggregate_contacts(
    contacts: DataFrame, lifetime_values: DataFrame, with_leads: bool = False
) -> DataFrame:
    """Compute the same result as `aggregate_acquisitions` from the output of `channel_contacts`."""
    return aggregate(
        contacts.join(
            lifetime_values, "customer_id", "left" if with_leads else "inner"
        ),
        ["channel", "plan_tier", col("cohort_month").alias("acquisition_month")],
        spend="sum(spend)",
        acquired="count(customer_id)",
        touch_value="sum(touches * total_revenue)",
        valued_touches="sum(if(total_revenue IS NULL, 0, touches))",
    )


def aggregate_spend(touches: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate spend per customer and channel, with signup month, to compute CAC without reading revenue."""
    signups = customers.select(
        "customer_id", month_start("signup_date").alias("acquisition_month")
    )
    return (
        channel_contacts(touches)
        .join(signups, "customer_id")
        .withColumn("acquired", lit(1))
    )


def _cost_measures() -> dict[str, Column]:
    spend = F.sum("spend")
    acquired = F.sum("acquired")
    cac = when(acquired > 0, safe_divide(spend, acquired)).otherwise(0.0)
    return {"total_spend": money(spend), "customers_acquired": acquired, "cac": cac}


def compute_monthly_cac(acquisitions: DataFrame) -> DataFrame:
    """Compute CAC by channel and signup month from the output of `aggregate_acquisitions` or `aggregate_spend`."""
    return aggregate(acquisitions, ["channel", "acquisition_month"], **_cost_measures())


def health_status(
    ratio_col: str,
    healthy_ratio: float = HEALTHY_RATIO,
    warning_ratio: float = WARNING_RATIO,
) -> Column:
    """Classify an LTV:CAC ratio. Rounding prevents floating-point error from pushing it just below a threshold."""
    rounded = F.round(ratio_col, 10)
    return (
        when(rounded >= healthy_ratio, "Healthy")
        .when(rounded >= warning_ratio, "Warning")
        .otherwise("Unhealthy")
    )


def compute_unit_economics(
    acquisitions: DataFrame,
    group_cols: Sequence[str],
    healthy_ratio: float = HEALTHY_RATIO,
    warning_ratio: float = WARNING_RATIO,
) -> DataFrame:
    """Roll up `aggregate_acquisitions` output into a scorecard. Groups with a null key report cost but a null LTV."""
    keys_not_null = " AND ".join(f"{col_name} IS NOT NULL" for col_name in group_cols)
    avg_ltv = f"if({keys_not_null}, try_divide(double(sum(touch_value)), sum(valued_touches)), NULL)"
    return (
        aggregate(acquisitions, group_cols, **_cost_measures(), avg_ltv=avg_ltv)
        .selectExpr("*", "if(cac > 0, avg_ltv / cac, 0) AS ltv_cac_ratio")
        .withColumn(
            "health_status",
            health_status("ltv_cac_ratio", healthy_ratio, warning_ratio),
        )
    )


def build_acquisition_sketches(touches: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate spend and a HyperLogLog sketch of customer IDs per channel and signup month."""
    return aggregate(
        aggregate_spend(touches, customers),
        ["channel", "acquisition_month"],
        spend=money(F.sum("spend")),
        customers=hll_sketch_agg("customer_id", SKETCH_BITS),
    )


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Compute all subtotals of `build_acquisition_sketches` output, which may combine runs over different touches.

    A customer who appears in several sketches is counted once.
    """
    cube = sketches.cube("channel", "acquisition_month").agg(
        (grouping("channel") == 1).alias("all_channels"),
        (grouping("acquisition_month") == 1).alias("all_months"),
        money(F.sum("spend")).alias("total_spend"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return cube.select(
        "all_channels",
        "all_months",
        "channel",
        "acquisition_month",
        "total_spend",
        "approx_customers",
        safe_divide("total_spend", "approx_customers").alias("approx_cac"),
    )
