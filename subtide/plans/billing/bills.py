"""Billing schedules, payment reconciliation and payment metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    when,
)

from subtide.functions.dates import service_end_date, month_start
from subtide.functions.events import is_payment
from subtide.functions.numbers import money_or_zero, coalesce_zero, sum_money
from subtide.operators.frames import aggregate, union_all
from subtide.operators.skew import as_of_join, combine_by_key, find_hot_keys
from subtide.plans.billing.mrr import get_daily_states
from subtide.settings import AS_OF, BILLING_DAYS, SKETCH_BITS

ROLLING_DAYS = 30


def _get_billed_customers(
    customers: DataFrame, as_of: date, billing_days: int
) -> DataFrame:
    """Return billed customers with their `periods_due`. A period starts every `billing_days` until service ends."""
    periods_due = ceil(
        datediff(service_end_date(as_of), "signup_date") / billing_days
    ).cast("int")
    return customers.select(
        "customer_id", "signup_date", periods_due.alias("periods_due")
    ).filter("periods_due > 0")


def _due_date(period: Column, billing_days: int) -> Column:
    return date_add("signup_date", (period * billing_days).cast("int"))


def build_billing_schedule(
    customers: DataFrame, as_of: date = AS_OF, billing_days: int = BILLING_DAYS
) -> DataFrame:
    """Return one row per customer and due date, with `billing_no` starting at 1."""
    bills = _get_billed_customers(customers, as_of, billing_days).selectExpr(
        "*", "explode(sequence(1, periods_due)) AS billing_no"
    )
    due_date = _due_date(col("billing_no") - 1, billing_days)
    return bills.select("customer_id", "billing_no", due_date.alias("event_date"))


def _count_payments_per_period(
    billed_customers: DataFrame, revenue: DataFrame, billing_days: int
) -> DataFrame:
    """Count distinct payments per billed customer and zero-based billing `period`.

    `period` is null for payments that fall outside every billing period.
    """

    def count_daily_payments(df: DataFrame) -> DataFrame:
        return aggregate(
            df, ["customer_id", "event_date"], payments="count(DISTINCT event_id)"
        )

    payments = revenue.filter(is_payment()).select(
        "event_id", "customer_id", "event_date"
    )
    daily_counts = combine_by_key(payments, "customer_id", count_daily_payments)
    period_index = floor(datediff("event_date", "signup_date") / billing_days)
    period = when(period_index.between(0, col("periods_due") - 1), period_index).alias(
        "period"
    )
    return aggregate(
        billed_customers.join(daily_counts, "customer_id", "left"),
        [*billed_customers.columns, period],
        payments="sum(payments)",
    )


def reconcile_payments(
    customers: DataFrame,
    revenue: DataFrame,
    as_of: date = AS_OF,
    billing_days: int = BILLING_DAYS,
) -> DataFrame:
    """Report each customer's unpaid periods, periods paid more than once and unmatched payments.

    Avoids exploding the billing schedule: each payment's period is derived from its date, and unpaid
    periods are the gaps between paid ones.
    """
    billed_customers = _get_billed_customers(customers, as_of, billing_days)
    period_counts = _count_payments_per_period(billed_customers, revenue, billing_days)
    gap_start = (
        lag("period").over(Window.partitionBy("customer_id").orderBy("period")) + 1
    )
    accounts = aggregate(
        period_counts.withColumn("gap_start", coalesce_zero(gap_start)),
        billed_customers.columns,
        paid="count(period)",
        paid_twice="count_if(period IS NOT NULL AND payments > 1)",
        longest_gap="max(period - gap_start)",
        first_gap="min(gap_start) FILTER (WHERE gap_start < period)",
        tail_start="coalesce(max(period) + 1, 0)",
        strays="sum(payments) FILTER (WHERE period IS NULL)",
    )
    first_unpaid = expr(
        "coalesce(first_gap, if(tail_start < periods_due, tail_start, NULL))"
    )
    return accounts.select(
        "customer_id",
        "periods_due",
        expr("int(periods_due - paid) AS periods_unpaid"),
        expr("int(paid_twice) AS periods_paid_twice"),
        expr(
            "int(greatest(longest_gap, periods_due - tail_start)) AS longest_unpaid_run"
        ),
        _due_date(first_unpaid, billing_days).alias("first_unpaid_date"),
        coalesce_zero("strays").alias("stray_payments"),
    )


def compute_payment_variance(subscriptions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Aggregate deduplicated payments by month and by how they compare with the MRR on the payment date."""
    columns = ["event_id", "customer_id", "event_date", "amount"]
    payments = revenue.filter("event_type = 'payment'").select(*columns).dropna()
    payments_with_mrr = as_of_join(
        payments.distinct(),
        get_daily_states(subscriptions),
        find_hot_keys(payments, ["customer_id"]),
        key="customer_id",
        when="event_date",
        value="mrr_amount",
        spread_by="event_id",
    )
    outcome = expr("""CASE WHEN coalesce(mrr_amount, 0) = 0 THEN 'no_subscription'
                WHEN amount = mrr_amount THEN 'exact'
                WHEN amount > mrr_amount THEN 'over'
                ELSE 'under' END AS outcome""")
    return aggregate(
        payments_with_mrr,
        [month_start("event_date").alias("payment_month"), outcome],
        payment_count="count(*)",
        paid_total=sum_money("amount"),
        expected_total=money_or_zero(sum_money("mrr_amount")),
    )


def estimate_rolling_payers(
    revenue: DataFrame, first_day: date, last_day: date, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute exact revenue and approximate distinct payers over the trailing `window_days` for each day.

    Payments are pre-aggregated into one HyperLogLog sketch per day, so the sliding window runs over
    one row per calendar day and each payment is processed only once.
    """
    lookback_start = first_day - timedelta(days=window_days - 1)
    payments = revenue.filter(
        is_payment() & col("event_date").between(lookback_start, last_day)
    )
    deduplicated = (
        payments.select("event_id", "customer_id", "event_date", "amount")
        .dropna()
        .distinct()
    )
    calendar = revenue.sparkSession.range(
        (last_day - lookback_start).days + 1, numPartitions=1
    ).select(date_add(lit(lookback_start), col("id").cast("int")).alias("event_date"))
    daily = aggregate(
        union_all([deduplicated, calendar]),
        ["event_date"],
        amount=sum_money("amount"),
        payers=hll_sketch_agg("customer_id", SKETCH_BITS),
    )
    trailing_window = Window.orderBy("event_date").rowsBetween(1 - window_days, 0)
    rolling_metrics = daily.select(
        col("event_date").alias("report_date"),
        money_or_zero(F.sum("amount").over(trailing_window)).alias("revenue"),
        hll_sketch_estimate(hll_union_agg("payers").over(trailing_window)).alias(
            "approx_payers"
        ),
    )
    return rolling_metrics.filter(col("report_date") >= first_day)
