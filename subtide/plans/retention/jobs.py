"""Retention jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.plans.retention import attrition, cohorts
from subtide.plans.totals import compute_revenue_totals
from subtide.plans.views import CURVE, commit_and_show
from subtide.settings import AS_OF
from subtide.sources.crm import Crm
from subtide.sources.schemas import CUSTOMERS
from subtide.storage.warehouse import Warehouse


def write_reports(warehouse: Warehouse, crm: Crm, as_of: date) -> None:
    """Write the retention curve, milestone and churn acceleration reports. The caller must commit."""
    warehouse.replace_all(
        {
            CURVE: cohorts.build_retention_curve(crm.customers, as_of),
            "cohort_retention_milestones": cohorts.build_retention_milestones(
                crm.customers, as_of
            ),
            "churn_acceleration": attrition.compute_churn_acceleration(crm.customers),
        }
    )


def cohort_retention_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish retention for months 0 to 18 per signup month and plan tier.

    Also publishes the milestone and churn acceleration reports, and registers the curve as the view
    `vw_cohort_retention`.
    """
    warehouse = Warehouse(spark, output_dir)
    write_reports(warehouse, Crm(spark, data_dir).check_schemas(CUSTOMERS), as_of)
    commit_and_show(warehouse)
    return warehouse.read(CURVE)


def cohort_retention_milestones(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    months: tuple[int, ...] = cohorts.MILESTONES,
) -> DataFrame:
    """Return the percentage of each cohort retained at each of `months` (1, 3, 6 and 12 by default)."""
    return cohorts.build_retention_milestones(
        Crm(spark, data_dir).customers, as_of, months
    )


def cohort_retention_top10(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the first ten rows of the retention curve as a preview."""
    return cohorts.preview_curve(
        cohorts.build_retention_curve(Crm(spark, data_dir).customers, as_of), 10
    )


def cohort_retention_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, tiers: tuple[str, ...] = ()
) -> DataFrame:
    """Return a retention matrix of signup month by months since signup, optionally filtered to plan `tiers`."""
    customers = Crm(spark, data_dir).customers
    return cohorts.build_retention_heatmap(
        customers.filter(customers.plan_tier.isin(*tiers)) if tiers else customers,
        as_of,
    )


def retention_by_first_channel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return customer retention by first-touch channel."""
    crm = Crm(spark, data_dir)
    return cohorts.compute_first_channel_retention(crm.customers, crm.touches, as_of)


def retention_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return survival probability by plan tier and tenure in days, treating active accounts as right-censored."""
    return attrition.build_survival_curve(Crm(spark, data_dir).customers, as_of)


def churn_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customer counts per month and plan tier, and whether churn is accelerating."""
    return attrition.compute_churn_acceleration(Crm(spark, data_dir).customers)


def monthly_churn_rate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return opening, new, churned and closing customer counts and the churn rate per month and plan tier."""
    return attrition.compute_customer_flow(Crm(spark, data_dir).customers, as_of)


def churn_by_plan_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn and revenue by plan tier and industry, with subtotals."""
    crm = Crm(spark, data_dir)
    return attrition.build_plan_industry_cube(
        crm.customers, compute_revenue_totals(crm.revenue)
    )


def churn_after_plan_change(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    horizon_days: int = attrition.CANCELLATION_HORIZON_DAYS,
) -> DataFrame:
    """Return how often a cancellation follows an upgrade or downgrade within `horizon_days` (90 by default)."""
    return attrition.count_cancellations_after_changes(
        Crm(spark, data_dir).subscriptions, as_of, horizon_days
    )
