"""Monthly recurring revenue (MRR) over time.

Each subscription row sets a customer's MRR from its date onward; same-day ties go to the highest id.
The log is reduced to one row per customer and day (or month) before any window function is applied. Totals
are cumulative sums of changes, which avoids generating per-customer rows for months without events.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import bool_or, col, expr, lag, lead, lit, max_by

from subtide.functions.dates import (
    month_from_number,
    month_number,
    date_to_month_number,
)
from subtide.functions.events import is_mrr_change
from subtide.functions.numbers import money, percent
from subtide.operators.frames import aggregate
from subtide.operators.running import running_totals
from subtide.settings import AS_OF

# Maps each type of monthly MRR movement to the SQL condition that identifies it.
MOVEMENTS = {
    "new_mrr": "previous_mrr = 0 AND NOT had_mrr",
    "reactivated_mrr": "previous_mrr = 0 AND had_mrr",
    "expansion_mrr": "previous_mrr != 0 AND mrr != 0 AND mrr > previous_mrr",
    "contraction_mrr": "previous_mrr != 0 AND mrr != 0 AND mrr < previous_mrr",
    "churned_mrr": "mrr = 0",
}


def get_daily_states(subscriptions: DataFrame) -> DataFrame:
    """Return the latest MRR change (highest `subscription_id`) for each customer and day."""
    latest = {
        name: max_by(name, "subscription_id")
        for name in ("event_type", "plan_tier", "mrr_amount")
    }
    return aggregate(
        subscriptions.filter(is_mrr_change()), ["customer_id", "event_date"], **latest
    )


def get_mrr_as_of(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return `current_mrr` on `as_of` for each customer with an MRR change on or before that date."""
    return aggregate(
        subscriptions.filter(is_mrr_change() & (col("event_date") <= as_of)),
        ["customer_id"],
        current_mrr="max_by(mrr_amount, struct(event_date, subscription_id))",
    )


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def _get_monthly_states(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the closing `mrr` and `previous_mrr` for each customer and month with an MRR change."""
    monthly_states = aggregate(
        subscriptions.filter(is_mrr_change() & (col("event_date") <= as_of)),
        ["customer_id", month_number("event_date").alias("month")],
        mrr="max_by(mrr_amount, struct(event_date, subscription_id))",
    )
    return monthly_states.withColumn(
        "previous_mrr", lag("mrr", 1, 0).over(_monthly_window())
    )


def build_validity_periods(subscriptions: DataFrame) -> DataFrame:
    """Build contiguous validity periods per customer (SCD Type 2). `valid_to` is exclusive, and null for the latest."""
    customer_window = Window.partitionBy("customer_id").orderBy("event_date")
    return get_daily_states(subscriptions).select(
        "customer_id",
        col("event_date").alias("valid_from"),
        lead("event_date").over(customer_window).alias("valid_to"),
        "event_type",
        "plan_tier",
        "mrr_amount",
        money(col("mrr_amount") - lag("mrr_amount", 1, 0).over(customer_window)).alias(
            "mrr_change"
        ),
    )


def build_waterfall(subscriptions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build the monthly MRR waterfall: opening MRR, signed `MOVEMENTS` and closing MRR."""
    had_mrr = bool_or(col("previous_mrr") != 0).over(_monthly_window())
    states = _get_monthly_states(subscriptions, as_of).withColumn("had_mrr", had_mrr)
    movements = {
        name: f"sum(mrr - previous_mrr) FILTER (WHERE {condition})"
        for name, condition in MOVEMENTS.items()
    }
    monthly_totals = running_totals(
        aggregate(states, ["month"], change="sum(mrr - previous_mrr)", **movements),
        by=[],
        step="month",
        totals={"closing": "change"},
        last=lit(date_to_month_number(as_of)),
    )
    return monthly_totals.select(
        month_from_number("month").alias("report_month"),
        money(col("closing") - col("change")).alias("opening_mrr"),
        *[money(name).alias(name) for name in MOVEMENTS],
        money("closing").alias("closing_mrr"),
    )


def compute_revenue_retention(
    customers: DataFrame, subscriptions: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute each cohort's monthly revenue retention relative to the closing MRR of its signup month.

    Net retention includes expansion; gross retention caps each customer at their starting MRR.
    """
    customer_cohorts = customers.filter(col("signup_date") <= as_of).select(
        "customer_id", month_number("signup_date").alias("cohort"), "plan_tier"
    )
    starting_mrr = expr("max_by(mrr, if(month <= cohort, month, NULL))").over(
        Window.partitionBy("customer_id")
    )
    states = (
        _get_monthly_states(subscriptions, as_of)
        .join(customer_cohorts, "customer_id")
        .withColumn("start", starting_mrr)
    )
    changes = aggregate(
        states.filter("start > 0"),
        [
            "cohort",
            "plan_tier",
            expr("greatest(month - cohort, 0) AS months_since_signup"),
        ],
        opened="sum(mrr - previous_mrr) FILTER (WHERE month <= cohort)",
        change="sum(mrr - previous_mrr)",
        capped_change="sum(least(mrr, start) - least(previous_mrr, start))",
    )
    retention_curve = running_totals(
        changes,
        by=["cohort", "plan_tier"],
        step="months_since_signup",
        totals={"starting": "opened", "remaining": "change", "capped": "capped_change"},
        last=date_to_month_number(as_of) - col("cohort"),
    )
    return retention_curve.select(
        month_from_number("cohort").alias("cohort_month"),
        "plan_tier",
        "months_since_signup",
        money("starting").alias("starting_mrr"),
        money("remaining").alias("current_mrr"),
        percent("remaining", "starting").alias("net_retention_pct"),
        percent("capped", "starting").alias("gross_retention_pct"),
    )
