"""Churn and survival metrics. Windows run over aggregated rows, so partition size is bounded by the date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    grouping,
    lag,
    lit,
    product,
    when,
)

from subtide.functions.dates import (
    month_from_number,
    month_number,
    date_to_month_number,
    month_start,
)
from subtide.functions.numbers import money_or_zero, percent, safe_divide
from subtide.operators.frames import aggregate
from subtide.operators.running import running_totals
from subtide.settings import AS_OF, PLAN_CHANGES

CANCELLATION_HORIZON_DAYS = 90


def _filter_observable_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Return customers who signed up by `as_of`, excluding those whose churn date precedes their signup.

    Adds `left_on`, which is the churn date if it is on or before `as_of`, and null otherwise.
    """
    cutoff = lit(as_of)
    valid_customers = customers.filter(
        "churn_date IS NULL OR churn_date >= signup_date"
    )
    observed_churn_date = when(col("churn_date") <= cutoff, col("churn_date"))
    return valid_customers.filter(col("signup_date") <= cutoff).withColumn(
        "left_on", observed_churn_date
    )


def compute_churn_acceleration(customers: DataFrame) -> DataFrame:
    """Count churned customers per month and tier, and compare with the tier's previous month that had churn."""
    churned = customers.filter("is_churned = 1 AND churn_date IS NOT NULL")
    churn_month = month_start("churn_date").alias("churn_month")
    monthly_counts = aggregate(
        churned, [churn_month, "plan_tier"], churned_count="count(*)"
    )
    previous_count = lag("churned_count").over(
        Window.partitionBy("plan_tier").orderBy("churn_month")
    )
    return monthly_counts.withColumn("prev_month_churn", previous_count).selectExpr(
        "*", "churned_count - prev_month_churn AS churn_acceleration"
    )


def compute_customer_flow(customers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute opening, new, churned and closing customer counts per tier for every month since the first signup."""
    intervals = aggregate(
        _filter_observable_customers(customers, as_of),
        [
            "plan_tier",
            month_number("signup_date").alias("joined"),
            month_number("left_on").alias("departed"),
        ],
        size="count(*)",
    )
    deltas = intervals.selectExpr(
        "plan_tier", "stack(2, joined, size, departed, -size) AS (month, change)"
    )
    monthly_counts = aggregate(
        deltas.filter("month IS NOT NULL"),
        ["plan_tier", "month"],
        new_count="sum(greatest(change, 0))",
        churned_count="sum(greatest(-change, 0))",
        change="sum(change)",
    )
    balances = running_totals(
        monthly_counts,
        by=["plan_tier"],
        step="month",
        totals={"closing_count": "change"},
        first=intervals.select(F.min("joined")).scalar(),
        last=lit(date_to_month_number(as_of)),
    )
    opening_count = col("closing_count") - col("change")
    return balances.select(
        month_from_number("month").alias("report_month"),
        "plan_tier",
        opening_count.alias("opening_count"),
        "new_count",
        "churned_count",
        "closing_count",
        safe_divide("churned_count", opening_count).alias("churn_rate"),
    )


def build_survival_curve(customers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per tier, right-censoring active customers at `as_of`."""
    duration = datediff(coalesce("left_on", lit(as_of)), "signup_date").alias(
        "tenure_days"
    )
    exit_counts = aggregate(
        _filter_observable_customers(customers, as_of),
        ["plan_tier", duration],
        exits="count(*)",
        churned_count="count(left_on)",
    )
    tier_window = Window.partitionBy("plan_tier")
    at_risk = F.sum("exits").over(tier_window.orderBy(desc("tenure_days")))
    survival = product(expr("1 - churned_count / at_risk")).over(
        tier_window.orderBy("tenure_days")
    )
    return (
        exit_counts.select(
            "plan_tier", "tenure_days", at_risk.alias("at_risk"), "churned_count"
        )
        .filter("churned_count > 0")
        .withColumn("survival", survival)
    )


def build_plan_industry_cube(
    customers: DataFrame, revenue_totals: DataFrame
) -> DataFrame:
    """Aggregate churn and revenue by tier and industry, with subtotals rolled up from the finest grain."""
    segment_totals = aggregate(
        customers.join(revenue_totals, "customer_id", "left"),
        ["plan_tier", "industry"],
        size="count(*)",
        churned="count_if(is_churned = 1)",
        revenue="sum(total_revenue)",
    )
    cube = segment_totals.cube("plan_tier", "industry").agg(
        (grouping("plan_tier") == 1).alias("all_plans"),
        (grouping("industry") == 1).alias("all_industries"),
        F.sum("size").alias("customer_count"),
        F.sum("churned").alias("churned_count"),
        money_or_zero(F.sum("revenue")).alias("total_revenue"),
    )
    return cube.select(
        "all_plans",
        "all_industries",
        "plan_tier",
        "industry",
        "customer_count",
        "churned_count",
        percent("churned_count", "customer_count").alias("churn_pct"),
        "total_revenue",
    )


def count_cancellations_after_changes(
    subscriptions: DataFrame,
    as_of: date = AS_OF,
    horizon_days: int = CANCELLATION_HORIZON_DAYS,
) -> DataFrame:
    """Count plan changes followed by a cancellation within the horizon, among those observed for the full horizon.

    A per-customer window in descending date order finds the next cancellation. Joining changes to
    cancellations would be quadratic for accounts with many events.
    """
    is_change = col("event_type").isin(*PLAN_CHANGES)
    is_cancellation = col("event_type") == "cancellation"
    daily_events = aggregate(
        subscriptions.filter(
            "customer_id IS NOT NULL AND event_date IS NOT NULL"
        ).filter(is_change | is_cancellation),
        ["customer_id", "event_date", "event_type", "plan_tier"],
        events="count(DISTINCT subscription_id)",
    )
    lookahead_window = Window.partitionBy("customer_id").orderBy(desc("event_date"))
    next_cancellation = F.min(when(is_cancellation, col("event_date"))).over(
        lookahead_window
    )
    changes = daily_events.withColumn(
        "wait", datediff(next_cancellation, "event_date")
    ).filter(is_change & (col("event_date") <= as_of - timedelta(days=horizon_days)))
    return aggregate(
        changes.withColumn("cancelled", expr(f"if(wait <= {horizon_days}, events, 0)")),
        ["event_type", "plan_tier"],
        change_count="sum(events)",
        cancelled_count="sum(cancelled)",
        cancelled_pct="100 * sum(cancelled) / sum(events)",
        avg_days_to_cancel="try_divide(sum(cancelled * wait), sum(cancelled))",
    )
