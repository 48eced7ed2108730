"""Attribution jobs."""

from pyspark.sql import DataFrame, SparkSession

from subtide.plans.attribution import credit, journeys, markov, shares
from subtide.plans.attribution.shares import HALF_LIFE_DAYS
from subtide.plans.totals import compute_revenue_totals
from subtide.plans.views import COMPARISON, CREDIT, commit_and_show
from subtide.sources.crm import Crm
from subtide.sources.schemas import CUSTOMERS, REVENUE, TOUCHES
from subtide.storage.warehouse import Warehouse


def write_reports(
    warehouse: Warehouse,
    crm: Crm,
    days: DataFrame,
    totals: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
) -> None:
    """Write the credit table and its three reports from daily touch counts by channel. The caller must commit."""
    warehouse.replace(
        CREDIT,
        credit.credit_from_touch_days(crm.customers, days, totals, half_life_days),
    )
    all_credit = warehouse.read(CREDIT)
    customer_credit = all_credit.filter("is_customer")
    warehouse.replace_all(
        {
            COMPARISON: credit.model_comparison_report(
                customer_credit, ["channel", "plan_tier"]
            ),
            "first_last_touch": credit.first_last_report(customer_credit),
            "linear_attribution": credit.linear_report(all_credit),
        }
    )


def attribution_comparison_by_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Publish first-touch, last-touch, linear and time-decay revenue attribution by channel and plan tier.

    Also publishes the first/last-touch and linear reports, and exposes the comparison as the view
    `vw_attribution_comparison`.
    """
    crm = Crm(spark, data_dir).check_schemas(CUSTOMERS, TOUCHES, REVENUE)
    warehouse = Warehouse(spark, output_dir)
    daily_touches = shares.aggregate_journey_days(crm.touches, "channel")
    write_reports(
        warehouse,
        crm,
        daily_touches,
        compute_revenue_totals(crm.revenue),
        half_life_days,
    )
    commit_and_show(warehouse)
    return warehouse.read(COMPARISON)


def attribution_comparison(
    spark: SparkSession, data_dir: str, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compare the four attribution models per channel, including paying ids missing from the customer table."""
    crm = Crm(spark, data_dir)
    credit_df = credit.all_model_credit(
        crm.customers, crm.touches, compute_revenue_totals(crm.revenue), half_life_days
    )
    return credit.model_comparison_report(credit_df, ["channel"])


def attribution_return_on_spend(
    spark: SparkSession, data_dir: str, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute each channel's attributed revenue per unit of spend under all four models."""
    crm = Crm(spark, data_dir)
    credit_df = credit.all_model_credit(
        crm.customers, crm.touches, compute_revenue_totals(crm.revenue), half_life_days
    )
    return credit.return_on_spend(credit_df, crm.touches)


def first_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute customers and their revenue to channels using the first-touch and last-touch models."""
    crm = Crm(spark, data_dir)
    return credit.first_last_report(
        credit.first_last_credit(
            crm.customers, crm.touches, compute_revenue_totals(crm.revenue)
        )
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payer's revenue evenly across their touches and sum it per channel."""
    crm = Crm(spark, data_dir)
    return credit.linear_report(
        credit.linear_credit(crm.touches, compute_revenue_totals(crm.revenue))
    )


def time_decay_attribution(
    spark: SparkSession, data_dir: str, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Attribute revenue with weights that halve for every half-life (default seven days) between touch and signup."""
    crm = Crm(spark, data_dir)
    return credit.decay_report(
        crm.customers, crm.touches, compute_revenue_totals(crm.revenue), half_life_days
    )


def time_decay_attribution_1dp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decay attribution with weights rounded to one decimal, to reconcile with a database that did so.

    Touches 31 or more days before signup round to zero weight, so some revenue is left unattributed.
    """
    crm = Crm(spark, data_dir)
    return credit.decay_report(
        crm.customers,
        crm.touches,
        compute_revenue_totals(crm.revenue),
        weight_decimals=1,
    )


def time_decay_half_life_sweep(
    spark: SparkSession,
    data_dir: str,
    half_lives: tuple[int, ...] = credit.SWEEP_HALF_LIVES,
) -> DataFrame:
    """Measure the sensitivity of each channel's time-decay credit to the half-life."""
    crm = Crm(spark, data_dir)
    return credit.half_life_sweep(
        crm.customers, crm.touches, compute_revenue_totals(crm.revenue), half_lives
    )


def touch_credits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Publish touch-level attribution shares under all four models, for auditing channel totals."""
    crm = Crm(spark, data_dir).check_schemas(CUSTOMERS, TOUCHES)
    touch_shares = shares.touch_shares(crm.customers, crm.touches, half_life_days)
    return Warehouse(spark, output_dir).publish("touch_credits", touch_shares)


def conversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's converting touches: those on the latest touch date on or before signup."""
    crm = Crm(spark, data_dir)
    return shares.converting_touches(crm.customers, crm.touches)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signups and revenue for each sequence of channels."""
    crm = Crm(spark, data_dir)
    return journeys.paths(
        crm.customers, crm.touches, compute_revenue_totals(crm.revenue)
    )


def channel_funnel_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each channel opens, assists and closes a customer journey."""
    crm = Crm(spark, data_dir)
    return journeys.funnel_roles(crm.customers, crm.touches)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each customer's revenue to the channels in their journey using Shapley values."""
    crm = Crm(spark, data_dir)
    return journeys.shapley_values(
        crm.customers, crm.touches, compute_revenue_totals(crm.revenue)
    )


def channel_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much exposure to each channel raises the odds that a lead signs up."""
    crm = Crm(spark, data_dir)
    return journeys.conversion_lift(crm.customers, crm.touches)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute signups by removal effect: the drop in conversion probability when a channel is removed."""
    crm = Crm(spark, data_dir)
    return markov.compute_removal_attribution(crm.customers, crm.touches)
