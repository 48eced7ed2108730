"""Accrual balances: accounts receivable aging and deferred revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    last,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from subtide.functions.dates import (
    month_from_number,
    month_number,
    date_to_month_number,
)
from subtide.functions.numbers import money, money_or_zero, safe_divide, sum_money
from subtide.operators.frames import aggregate, union_all
from subtide.operators.running import running_totals
from subtide.operators.skew import combine_by_key
from subtide.plans.billing.bills import build_billing_schedule
from subtide.plans.billing.mrr import get_daily_states
from subtide.settings import AS_OF, BILLING_DAYS

# Maps each aging report column to its SQL condition on days past due.
AGING_BUCKETS = {
    "owed_0_30": "age <= 30",
    "owed_31_60": "age BETWEEN 31 AND 60",
    "owed_61_90": "age BETWEEN 61 AND 90",
    "owed_over_90": "age > 90",
}


def _filter_booked_revenue(revenue: DataFrame, as_of: date) -> DataFrame:
    return revenue.filter(col("amount").isNotNull() & (col("event_date") <= as_of))


def _cumulative_window() -> WindowSpec:
    """Return a cumulative window per customer. MRR changes sort before bills on the same day."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "event_date", "billing_no"
    )
    return customer_window.rowsBetween(Window.unboundedPreceding, 0)


def _build_priced_bills(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, billing_days: int
) -> DataFrame:
    """Return bills due by `as_of`, with `price` set to the MRR in effect on the due date.

    Each customer's window partition has at most two rows per day.
    """
    states = get_daily_states(subscriptions).select(
        "customer_id", "event_date", "mrr_amount"
    )
    timeline = union_all(
        [build_billing_schedule(customers, as_of, billing_days), states]
    ).filter(col("event_date") <= as_of)
    price = greatest(
        last("mrr_amount", ignorenulls=True).over(_cumulative_window()), lit(0)
    )
    return timeline.withColumn("price", price).filter("billing_no IS NOT NULL")


def compute_aging(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    as_of: date = AS_OF,
    billing_days: int = BILLING_DAYS,
) -> DataFrame:
    """Compute each billed customer's outstanding balance across `AGING_BUCKETS`, or their credit balance.

    Receipts are applied to the oldest bill first (FIFO). A bill's outstanding amount is the excess of cumulative
    billings over total receipts, capped at its price, so payments need not be matched to individual bills.
    """
    deduplicated = (
        _filter_booked_revenue(revenue, as_of)
        .select("event_id", "customer_id", "amount")
        .distinct()
    )
    receipts = aggregate(deduplicated, ["customer_id"], received=sum_money("amount"))
    ledger = (
        _build_priced_bills(customers, subscriptions, as_of, billing_days)
        .withColumn("billed_so_far", F.sum("price").over(_cumulative_window()))
        .join(receipts, "customer_id", "left")
        .withColumns(
            {
                "received": money_or_zero("received"),
                "age": datediff(lit(as_of), "event_date"),
            }
        )
        .withColumn("owed", expr("least(price, greatest(billed_so_far - received, 0))"))
    )
    return aggregate(
        ledger,
        ["customer_id"],
        billed=money(F.sum("price")),
        received="max(received)",
        **{
            bucket: money(expr(f"sum(if({condition}, owed, 0))"))
            for bucket, condition in AGING_BUCKETS.items()
        },
        oldest_open_date="min(event_date) FILTER (WHERE owed > 0)",
        credit=money(expr("greatest(max(received) - sum(price), 0)")),
    )


def compute_revenue_recognition(
    customers: DataFrame,
    revenue: DataFrame,
    as_of: date = AS_OF,
    service_days: int = BILLING_DAYS,
) -> DataFrame:
    """Compute received, earned and deferred revenue per month and plan tier through `as_of`.

    Payments are recognised straight-line over `service_days`; other events are recognised immediately.
    Rows are pre-aggregated by tier and day before being allocated to months. Amounts are weighted by days
    and divided only at the end, which keeps the balance exact.
    """

    def sum_daily_revenue(df: DataFrame) -> DataFrame:
        return aggregate(
            df.distinct(),
            ["customer_id", "event_date", "days"],
            amount=sum_money("amount"),
        )

    days = when(col("event_type") == "payment", service_days).otherwise(1).alias("days")
    booked = _filter_booked_revenue(revenue, as_of).select(
        "event_id", "customer_id", "event_date", days, "amount"
    )
    revenue_with_tier = combine_by_key(booked, "customer_id", sum_daily_revenue).join(
        customers, "customer_id", "left"
    )
    first_day = month_from_number("month")
    days_served = (
        datediff(least("until", last_day(first_day)), greatest("event_date", first_day))
        + 1
    )
    allocations = (
        aggregate(
            revenue_with_tier,
            ["plan_tier", "event_date", "days"],
            amount=money(F.sum("amount")),
        )
        .withColumn("until", least(date_add("event_date", col("days") - 1), lit(as_of)))
        .withColumn(
            "month",
            explode(sequence(month_number("event_date"), month_number("until"))),
        )
        .withColumn(
            "served", when(col("days") == 1, service_days).otherwise(days_served)
        )
    )
    monthly = aggregate(
        allocations,
        ["plan_tier", "month"],
        received=money_or_zero(
            F.sum(when(col("month") == month_number("event_date"), col("amount")))
        ),
        earned="cast(sum(amount * served) AS decimal(30,2))",
    ).withColumn("unearned", col("received") * service_days - col("earned"))
    balances = running_totals(
        monthly,
        ["plan_tier"],
        "month",
        {"deferred": "unearned"},
        lit(date_to_month_number(as_of)),
    )
    return balances.select(
        month_from_number("month").alias("report_month"),
        "plan_tier",
        money("received").alias("received"),
        *[
            safe_divide(name, lit(service_days)).alias(name)
            for name in ("earned", "deferred")
        ],
    )
