"""Lifetime value (LTV). Event logs are aggregated per customer before joining to avoid skew from large accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
)

from subtide.functions.dates import (
    month_from_number,
    month_number,
    date_to_month_number,
    month_start,
    tenure_in_months,
)
from subtide.functions.events import touch_sort_key
from subtide.functions.numbers import (
    money,
    money_or_zero,
    coalesce_zero,
    safe_divide,
    sum_money,
)
from subtide.operators.frames import aggregate, union_all
from subtide.operators.ranks import rank_runs
from subtide.operators.running import running_totals
from subtide.plans.billing import mrr
from subtide.settings import AS_OF

PERCENTILES = (10, 25, 50, 75, 90, 99)


def compute_lifetime_values(
    customers: DataFrame, revenue_totals: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return lifetime revenue and tenure for each customer, including those missing from `revenue_totals`."""
    return customers.join(revenue_totals, "customer_id", "left").select(
        "customer_id",
        "plan_tier",
        "signup_date",
        month_start("signup_date").alias("cohort_month"),
        "total_revenue",
        coalesce_zero("payment_count").alias("payment_count"),
        tenure_in_months(as_of).alias("months_active"),
    )


def compute_plan_averages(lifetime_values: DataFrame) -> DataFrame:
    """Average `lifetime_values` per tier. Customers who never paid are excluded from the average LTV."""
    return aggregate(
        lifetime_values,
        ["plan_tier"],
        customer_count="count(*)",
        avg_ltv=safe_divide(F.sum("total_revenue"), count("total_revenue")),
        avg_lifetime_months="int(avg(months_active))",
        avg_monthly_value="avg(if(months_active > 0, double(total_revenue) / months_active, 0))",
    )


def compute_plan_quantiles(
    lifetime_values: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate LTV percentiles per tier, using mergeable sketches with a rank error of 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    tier_quantiles = aggregate(
        lifetime_values.filter("total_revenue IS NOT NULL"),
        ["plan_tier"],
        customer_count="count(*)",
        quantiles=percentile_approx(
            col("total_revenue").cast("double"), fractions, accuracy=10_000
        ),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "quantiles")).alias(
        "percentile", "approx_ltv"
    )
    return tier_quantiles.select("*", pairs).select(
        "plan_tier", "percentile", "customer_count", "approx_ltv"
    )


def compute_revenue_concentration(lifetime_values: DataFrame) -> DataFrame:
    """Compute revenue and cumulative share per percentile bucket of customers, ranked by descending LTV.

    Customers with equal revenue are interchangeable, so each group of ties is allocated across the buckets
    it spans using its first and last rank. The final unpartitioned window processes at most 100 rows.
    """
    first_bucket = "(100 * (ranks_before + 1) + ranks - 1) div ranks"
    last_bucket = "(100 * (ranks_before + copies) + ranks - 1) div ranks"
    last_rank = "least(ranks_before + copies, top_percent * ranks div 100)"
    preceding_rank = "greatest(ranks_before, (top_percent - 1) * ranks div 100)"
    allocations = (
        rank_runs(lifetime_values, "total_revenue", descending=True)
        .selectExpr(
            "*",
            f"explode(sequence(int({first_bucket}), int({last_bucket}))) AS top_percent",
        )
        .selectExpr(
            "top_percent", "total_revenue", f"{last_rank} - {preceding_rank} AS size"
        )
    )
    buckets = aggregate(
        allocations.filter("size > 0"),
        ["top_percent"],
        customer_count="sum(size)",
        revenue=money(expr("sum(size * total_revenue)")),
        min_revenue="min(total_revenue)",
    )
    running_window = Window.orderBy("top_percent")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets.withColumn(
        "cumulative_share",
        safe_divide(
            F.sum("revenue").over(running_window), F.sum("revenue").over(total_window)
        ),
    )


def build_payback_curve(
    customers: DataFrame, touches: DataFrame, revenue: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compare each cohort's cumulative revenue by month with its acquisition spend.

    Revenue dated before the signup month is assigned to month 0.
    """
    last_month = date_to_month_number(as_of)
    cohort_members = customers.filter(col("signup_date") <= as_of).select(
        "customer_id", month_number("signup_date").alias("cohort"), "plan_tier"
    )
    customer_spend = aggregate(touches, ["customer_id"], spend=sum_money("cost"))
    revenue_in_range = revenue.withColumn("month", month_number("event_date")).filter(
        col("month") <= last_month
    )
    monthly_revenue = aggregate(
        revenue_in_range, ["customer_id", "month"], revenue=sum_money("amount")
    )
    entries = union_all(
        [
            cohort_members.join(customer_spend, "customer_id", "left").selectExpr(
                "*", "1 AS size", "0 AS months_since_signup"
            ),
            cohort_members.join(monthly_revenue, "customer_id").selectExpr(
                "*", "greatest(month - cohort, 0) AS months_since_signup"
            ),
        ]
    )
    monthly_totals = aggregate(
        entries,
        ["cohort", "plan_tier", "months_since_signup"],
        size="sum(size)",
        spend="sum(spend)",
        revenue="sum(revenue)",
    )
    curve = running_totals(
        monthly_totals,
        by=["cohort", "plan_tier"],
        step="months_since_signup",
        totals={"cohort_size": "size", "spent": "spend", "earned": "revenue"},
        last=last_month - col("cohort"),
    )
    return curve.select(
        month_from_number("cohort").alias("cohort_month"),
        "plan_tier",
        "months_since_signup",
        "cohort_size",
        money("spent").alias("acquisition_spend"),
        money("earned").alias("cumulative_revenue"),
        safe_divide("earned", "cohort_size").alias("cumulative_ltv"),
        expr("earned >= spent AS is_paid_back"),
    )


def build_account_overview(
    customers: DataFrame,
    subscriptions: DataFrame,
    touches: DataFrame,
    revenue_totals: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return one row per customer with acquisition cost, MRR on `as_of` and total revenue."""
    marketing = aggregate(
        touches,
        ["customer_id"],
        touch_count="count(*)",
        cost=sum_money("cost"),
        first_channel=F.min(touch_sort_key())["channel"],
    )
    joined = (
        customers.join(marketing, "customer_id", "left")
        .join(mrr.get_mrr_as_of(subscriptions, as_of), "customer_id", "left")
        .join(revenue_totals, "customer_id", "left")
    )
    cost = money_or_zero("cost")
    revenue = money_or_zero("total_revenue")
    return joined.select(
        "customer_id",
        "company_name",
        "plan_tier",
        coalesce_zero("touch_count").alias("touch_count"),
        cost.alias("acquisition_cost"),
        "first_channel",
        "current_mrr",
        revenue.alias("total_revenue"),
        col("last_payment_date").alias("last_revenue_date"),
        money(revenue - cost).alias("net_value"),
    )
