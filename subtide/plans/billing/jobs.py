"""Billing and recurring revenue jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.plans.billing import accruals, bills, lifecycle, mrr
from subtide.settings import AS_OF, BILLING_DAYS, HISTORY_START
from subtide.sources.crm import Crm


def billing_schedule(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    billing_days: int = BILLING_DAYS,
) -> DataFrame:
    """List each customer's billing due dates."""
    return bills.build_billing_schedule(
        Crm(spark, data_dir).customers, as_of, billing_days
    )


def billing_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    billing_days: int = BILLING_DAYS,
) -> DataFrame:
    """Match payments to each customer's billing periods to find duplicate and missing payments."""
    crm = Crm(spark, data_dir)
    return bills.reconcile_payments(crm.customers, crm.revenue, as_of, billing_days)


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    billing_days: int = BILLING_DAYS,
) -> DataFrame:
    """Apply receipts to each customer's bills, oldest first, and report outstanding balances by aging bucket."""
    crm = Crm(spark, data_dir)
    return accruals.compute_aging(
        crm.customers, crm.subscriptions, crm.revenue, as_of, billing_days
    )


def revenue_recognition(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    service_days: int = BILLING_DAYS,
) -> DataFrame:
    """Report earned and deferred revenue per month and plan tier, recognising payments over their service period."""
    crm = Crm(spark, data_dir)
    return accruals.compute_revenue_recognition(
        crm.customers, crm.revenue, as_of, service_days
    )


def payment_mrr_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments with the MRR on the payment date to detect under-billing and charges without a plan."""
    crm = Crm(spark, data_dir)
    return bills.compute_payment_variance(crm.subscriptions, crm.revenue)


def approx_rolling_payers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report rolling 30-day revenue and approximate distinct payers for each day."""
    return bills.estimate_rolling_payers(Crm(spark, data_dir).revenue, first_day, as_of)


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of each customer's MRR and plan tier."""
    return mrr.build_validity_periods(Crm(spark, data_dir).subscriptions)


def mrr_waterfall(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Break down monthly MRR changes into new, reactivated, expansion, contraction and churned MRR."""
    return mrr.build_waterfall(Crm(spark, data_dir).subscriptions, as_of)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report net and gross revenue retention by signup cohort."""
    crm = Crm(spark, data_dir)
    return mrr.compute_revenue_retention(crm.customers, crm.subscriptions, as_of)


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive signups and cancellations from the customer table and reconcile them with the subscription log."""
    crm = Crm(spark, data_dir)
    return lifecycle.derive_lifecycle_events(crm.customers, crm.subscriptions)


def plan_mix_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    months: int = lifecycle.FORECAST_MONTHS,
) -> DataFrame:
    """Forecast how many existing customers will be on each plan tier or cancelled, twelve months ahead by default."""
    return lifecycle.forecast_plan_mix(
        Crm(spark, data_dir).subscriptions, as_of, months
    )
