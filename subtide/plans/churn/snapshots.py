"""Point-in-time feature snapshots, labelled with subsequent churn.

An event is available from the later of its event date and recorded date. Each event is aggregated into the first
snapshot where it is available, and later snapshots use running totals. This scans each log once, not once per date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, struct, to_date

from subtide.operators.frames import aggregate, union_all
from subtide.plans.churn import features

# The label is whether the customer churns within this many days of the snapshot.
HORIZON_DAYS = 90
OUTCOME = "churned_90d"


def get_snapshot_dates(start_date: date, as_of: date) -> list[date]:
    """Return the month ends on or after `start_date` whose 90-day label horizon is complete by `as_of`."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((as_of - start_date).days - HORIZON_DAYS + 1)
    )
    return [day for day in days if (day + timedelta(days=1)).day == 1]


def _aggregate_by_first_snapshot(
    events: DataFrame, days: Sequence[date], **measures: Column
) -> DataFrame:
    """Aggregate `measures` by customer and the first snapshot where each event is available. `days` must be sorted."""
    is_available = (col("event_date") <= days[-1]) & (
        to_date("recorded_at") <= days[-1]
    )
    available_events = events.filter(
        col("customer_id").isNotNull() & is_available
    ).withColumn("known_on", greatest("event_date", to_date("recorded_at")))
    when_clauses = " ".join(
        f"WHEN known_on <= DATE '{day}' THEN DATE '{day}'" for day in days
    )
    return aggregate(
        available_events,
        ["customer_id", expr(f"CASE {when_clauses} END AS snapshot_date")],
        **measures,
    )


def build_feature_snapshots(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Build one row per date and active customer, using the tier of their latest available subscription event."""
    if not days:
        raise ValueError("no day to take a snapshot on")
    days = sorted(set(days))
    active_customers = (
        customers.select(
            "customer_id",
            "signup_date",
            "churn_date",
            explode(lit(days)).alias("snapshot_date"),
        )
        .filter("signup_date <= snapshot_date")
        .filter("churn_date IS NULL OR churn_date > snapshot_date")
    )
    latest_plan = F.max(struct("event_date", "subscription_id", "plan_tier"))
    plans = _aggregate_by_first_snapshot(
        subscriptions, days, plan=latest_plan, **features.plan_measures()
    )
    payments = _aggregate_by_first_snapshot(
        revenue, days, **features.payment_measures()
    )

    # Event aggregates have a null signup date, so they sort before the customer row of the same snapshot.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "snapshot_date", "signup_date"
    )
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = union_all([active_customers, plans, payments]).withColumns(
        {
            **{
                name: F.sum(name).over(cumulative_window)
                for name in ("plan_changes", "mrr_total", "mrr_rows", "lifetime_value")
            },
            "last_paid_on": F.max("last_paid_on").over(cumulative_window),
            "plan_tier": F.max("plan").over(cumulative_window)["plan_tier"],
        }
    )
    return running_totals.filter("signup_date IS NOT NULL").select(
        "snapshot_date",
        "customer_id",
        *[
            column.alias(name)
            for name, column in features.predictors(col("snapshot_date")).items()
        ],
        expr(
            f"if(datediff(churn_date, snapshot_date) <= {HORIZON_DAYS}, 1, 0) AS {OUTCOME}"
        ),
    )
