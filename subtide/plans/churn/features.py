"""Feature engineering for the churn model's six predictors.

Predictors are derived from per-customer activity aggregates over the subscription and revenue logs.
The aggregates are order-independent, so they can also be computed from a stream.

Over the full history, `avg_mrr` includes the zero MRR of a cancellation and `days_since_last_payment` keeps
growing afterwards. Both cause partial label leakage. Use `snapshots` for leakage-free predictors.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit, when

from subtide.functions.events import plan_tier_rank
from subtide.functions.numbers import money_or_zero, coalesce_zero, sum_money
from subtide.operators.frames import aggregate, union_all
from subtide.plans.totals import compute_revenue_totals
from subtide.settings import AS_OF, BILLING_DAYS, PLAN_CHANGES

# Predictor columns in model weight order, followed by their standardised counterparts.
PREDICTORS = (
    "tenure_months",
    "plan_numeric",
    "plan_change_count",
    "avg_mrr",
    "total_revenue",
    "days_since_last_payment",
)
SCALED_PREDICTORS = ("z_tenure", "z_plan", "z_changes", "z_mrr", "z_revenue", "z_days")
LABEL = "label"

# Holding out one fold gives an 80/20 train/test split.
FOLDS = 5
SPLIT_SEED = 42


def fold() -> Column:
    """Assign a fold (0 to 4) by hashing the customer id, so it is deterministic across runs and row orderings."""
    return expr(f"int(pmod(xxhash64(customer_id, {SPLIT_SEED}), {FOLDS}))")


def is_holdout() -> Column:
    """Return true for the 20% of customers held out when training the scoring model."""
    return fold() == 0


def plan_measures() -> dict[str, Column]:
    """Return the activity aggregate expressions for the subscription log."""
    return {
        "plan_changes": count_if(col("event_type").isin(*PLAN_CHANGES)),
        "mrr_total": sum_money("mrr_amount"),
        "mrr_rows": count("mrr_amount"),
    }


def payment_measures() -> dict[str, Column]:
    """Return the activity aggregate expressions for the revenue log."""
    return {"lifetime_value": sum_money("amount"), "last_paid_on": F.max("event_date")}


def aggregate_activity(subscriptions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Aggregate both logs per customer, using a single aggregation to support streaming inputs."""
    events = union_all(
        [
            subscriptions.select("customer_id", "event_type", "mrr_amount"),
            revenue.select("customer_id", "event_date", "amount"),
        ]
    )
    return aggregate(
        events.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        **plan_measures(),
        **payment_measures(),
    )


def predictors(as_of: Column) -> dict[str, Column]:
    """Return expressions for `PREDICTORS` on `as_of` from signup date, tier and activity. Nulls default to 0."""
    return {
        "tenure_months": coalesce_zero(
            (datediff(as_of, "signup_date") / BILLING_DAYS).cast("int")
        ),
        "plan_numeric": plan_tier_rank(),
        "plan_change_count": coalesce_zero("plan_changes"),
        "avg_mrr": expr(
            "coalesce(try_divide(double(mrr_total * 100), mrr_rows) / 100, 0)"
        ),
        "total_revenue": money_or_zero("lifetime_value"),
        "days_since_last_payment": coalesce_zero(datediff(as_of, "last_paid_on")),
    }


def describe(accounts: DataFrame, as_of: date) -> DataFrame:
    """Build profiles (predictors, label, tier, lifetime value) from customers joined with their activity aggregates."""
    return accounts.select(
        "customer_id",
        "plan_tier",
        "lifetime_value",
        coalesce_zero("is_churned").alias("is_churned"),
        expr(f"if(is_churned = 1, 1, 0) AS {LABEL}"),
        *[value.alias(name) for name, value in predictors(lit(as_of)).items()],
    )


def build_profiles(
    customers: DataFrame,
    subscriptions: DataFrame,
    totals: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build each customer's profile on `as_of`. Subscriptions and revenue `totals` are not filtered by date."""
    plans = aggregate(subscriptions, ["customer_id"], **plan_measures())
    payments = totals.selectExpr(
        "customer_id",
        "total_revenue AS lifetime_value",
        "last_payment_date AS last_paid_on",
    )
    return describe(
        customers.join(plans, "customer_id", "left").join(
            payments, "customer_id", "left"
        ),
        as_of,
    )


def build_point_in_time_profiles(
    customers: DataFrame, subscriptions: DataFrame, revenue: DataFrame, as_of: date
) -> DataFrame:
    """Build profiles excluding signups, churn and events after `as_of`. The plan tier is current, not historical."""
    had_churned = when(col("churn_date") > as_of, 0).otherwise(col("is_churned"))
    existing_customers = customers.filter(col("signup_date") <= as_of).withColumn(
        "is_churned", had_churned
    )
    is_past = col("event_date") <= as_of
    return build_profiles(
        existing_customers,
        subscriptions.filter(is_past),
        compute_revenue_totals(revenue.filter(is_past)),
        as_of,
    )
