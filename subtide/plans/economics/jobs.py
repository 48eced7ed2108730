"""Customer acquisition cost (CAC) and lifetime value (LTV) jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subtide.operators.skew import combine_by_key
from subtide.plans.economics import budget, prediction, scorecard, uncertainty, value
from subtide.plans.totals import compute_revenue_totals
from subtide.plans.views import CELLS, SCORECARD, commit_and_show
from subtide.settings import AS_OF
from subtide.sources.crm import Crm
from subtide.sources.schemas import CRM_TABLES, CUSTOMERS, REVENUE, TOUCHES
from subtide.storage.scratch import cached
from subtide.storage.warehouse import Warehouse


def _load_lifetime_values(crm: Crm, as_of: date = AS_OF) -> DataFrame:
    return value.compute_lifetime_values(
        crm.customers, compute_revenue_totals(crm.revenue), as_of
    )


def write_reports(
    warehouse: Warehouse, crm: Crm, contacts: DataFrame, totals: DataFrame, as_of: date
) -> None:
    """Write the scorecard, monthly CAC and LTV by plan reports, scanning `contacts` once. The caller must commit."""
    with cached(
        value.compute_lifetime_values(crm.customers, totals, as_of)
    ) as lifetime_values:
        warehouse.replace(
            CELLS, scorecard.aggregate_contacts(contacts, lifetime_values)
        )
        acquisition_totals = warehouse.read(CELLS)
        warehouse.replace_all(
            {
                SCORECARD: scorecard.compute_unit_economics(
                    acquisition_totals, ["channel", "plan_tier"]
                ),
                "cac_by_channel_month": scorecard.compute_monthly_cac(
                    acquisition_totals
                ),
                "ltv_by_plan": value.compute_plan_averages(lifetime_values),
            }
        )


def unit_economics_by_channel_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish CAC, LTV, the LTV:CAC ratio and a health status per channel and plan tier.

    The monthly CAC and LTV by plan reports are published with it, and the scorecard is exposed as the view
    `vw_unit_economics`.
    """
    crm = Crm(spark, data_dir).check_schemas(CUSTOMERS, TOUCHES, REVENUE)
    warehouse = Warehouse(spark, output_dir)
    contacts = combine_by_key(crm.touches, "customer_id", scorecard.channel_contacts)
    write_reports(warehouse, crm, contacts, compute_revenue_totals(crm.revenue), as_of)
    commit_and_show(warehouse)
    return warehouse.read(SCORECARD)


def unit_economics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard per channel from all spend, including spend on leads and anonymous visitors."""
    crm = Crm(spark, data_dir)
    acquisition_totals = scorecard.aggregate_acquisitions(
        crm.touches, _load_lifetime_values(crm), with_leads=True
    )
    return scorecard.compute_unit_economics(acquisition_totals, ["channel"])


def plan_tier_slice(
    spark: SparkSession, data_dir: str, tier: str = "Enterprise"
) -> DataFrame:
    """Compute the channel scorecard for one plan tier."""
    crm = Crm(spark, data_dir)
    acquisition_totals = scorecard.aggregate_acquisitions(
        crm.touches, _load_lifetime_values(crm).filter(col("plan_tier") == tier)
    )
    return scorecard.compute_unit_economics(
        acquisition_totals, ["channel", "plan_tier"]
    )


def cac_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, acquired customers and CAC for each channel and signup month."""
    crm = Crm(spark, data_dir)
    return scorecard.compute_monthly_cac(
        scorecard.aggregate_spend(crm.touches, crm.customers)
    )


def approx_cac_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mergeable sketches per channel and signup month, and estimate CAC for all subtotals."""
    crm = Crm(spark, data_dir).check_schemas(CUSTOMERS, TOUCHES)
    sketches = scorecard.build_acquisition_sketches(crm.touches, crm.customers)
    return scorecard.rollup_sketches(
        Warehouse(spark, output_dir).publish("acquisition_sketches", sketches)
    )


def customer_ltv(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's lifetime revenue, payment count and months active."""
    return _load_lifetime_values(Crm(spark, data_dir), as_of)


def ltv_by_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the mean LTV, customer lifetime and monthly value per plan tier."""
    return value.compute_plan_averages(customer_ltv(spark, data_dir, as_of))


def approx_ltv_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = value.PERCENTILES
) -> DataFrame:
    """Compute approximate LTV quantiles per plan tier, since a few very large accounts can skew the mean."""
    return value.compute_plan_quantiles(customer_ltv(spark, data_dir), percentiles)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue from the top N percent of customers."""
    return value.compute_revenue_concentration(customer_ltv(spark, data_dir))


def cohort_payback_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each cohort's cumulative revenue by month, and whether it has paid back its marketing spend."""
    crm = Crm(spark, data_dir)
    return value.build_payback_curve(crm.customers, crm.touches, crm.revenue, as_of)


def account_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish one row per account with its acquisition cost, current recurring revenue and revenue to date."""
    crm = Crm(spark, data_dir).check_schemas(*CRM_TABLES)
    accounts = value.build_account_overview(
        crm.customers,
        crm.subscriptions,
        crm.touches,
        compute_revenue_totals(crm.revenue),
        as_of,
    )
    return Warehouse(spark, output_dir).publish("account_summary", accounts)


def ltv_cac_ratio_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.9
) -> DataFrame:
    """Compute a confidence interval for each channel's LTV:CAC ratio, to show which health statuses are uncertain."""
    crm = Crm(spark, data_dir)
    return uncertainty.compute_ratio_intervals(
        crm.touches, _load_lifetime_values(crm), confidence
    )


def channel_budget_allocation(
    spark: SparkSession,
    data_dir: str,
    unhealthy_cut: float = budget.UNHEALTHY_CUT,
    warning_cut: float = budget.WARNING_CUT,
    max_growth: float = budget.MAX_GROWTH,
) -> DataFrame:
    """Recommend how to reallocate budget from unhealthy channels to those with the highest LTV:CAC ratio."""
    return budget.reallocate(
        unit_economics_by_channel(spark, data_dir),
        unhealthy_cut,
        warning_cut,
        max_growth,
    )


def ltv_prediction(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each customer's first-year revenue from their first 90 days."""
    crm = Crm(spark, data_dir)
    return prediction.predict_first_year(crm.customers, crm.revenue, as_of)
