"""The report pack: seven reports exported as files sorted in presentation order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from subtide.functions.numbers import sum_money
from subtide.operators.frames import union_all
from subtide.plans.attribution import credit
from subtide.plans.attribution.shares import HALF_LIFE_DAYS, aggregate_journey_days
from subtide.plans.economics import scorecard, value
from subtide.plans.retention import attrition, cohorts
from subtide.plans.totals import compute_revenue_totals
from subtide.reporting import sort_report
from subtide.sources.crm import Crm
from subtide.storage.scratch import cached, staged
from subtide.storage.warehouse import Warehouse

# Each report's primary metric followed by its dimension columns, used to build the table of contents.
REPORT_SPECS = {
    "cohort_retention_milestones": (
        "retention_pct_m12",
        "cohort_month AS report_month",
        "plan_tier",
    ),
    "churn_acceleration": ("churned_count", "churn_month AS report_month", "plan_tier"),
    "cac_by_channel_month": ("cac", "acquisition_month AS report_month", "channel"),
    "ltv_by_plan": ("avg_ltv", "plan_tier"),
    "linear_attribution": ("attributed_revenue", "channel"),
    "first_last_touch": ("attributed_revenue", "model", "channel"),
    "attribution_comparison": (
        "attributed_revenue",
        "attribution_model AS model",
        "channel",
    ),
}


def get_export_table_name(report: str) -> str:
    """Return the export table name for a report."""
    return f"pack_{report}"


def write_report_pack(warehouse: Warehouse, crm: Crm, as_of: date) -> None:
    """Sort and write all reports, sharing one aggregate of each event log. The caller must commit."""
    with (
        cached(compute_revenue_totals(crm.revenue)) as totals,
        cached(
            aggregate_journey_days(crm.touches, "channel", spend=sum_money("cost"))
        ) as daily_touches,
        staged(
            crm.spark,
            credit.credit_from_touch_days(
                crm.customers, daily_touches, totals, HALF_LIFE_DAYS
            ),
        ) as attributions,
    ):
        lifetime_values = value.compute_lifetime_values(crm.customers, totals, as_of)
        acquisition_totals = scorecard.aggregate_contacts(
            scorecard.rollup_daily_contacts(daily_touches), lifetime_values
        )
        reports = {
            "cohort_retention_milestones": cohorts.build_retention_milestones(
                crm.customers, as_of
            ),
            "churn_acceleration": attrition.compute_churn_acceleration(crm.customers),
            "cac_by_channel_month": scorecard.compute_monthly_cac(acquisition_totals),
            "ltv_by_plan": value.compute_plan_averages(lifetime_values),
            "linear_attribution": credit.linear_report(attributions),
            "first_last_touch": credit.first_last_report(
                attributions.filter("is_customer")
            ),
            "attribution_comparison": credit.model_comparison_report(
                attributions, ["channel"]
            ),
        }
        warehouse.replace_all(
            {
                get_export_table_name(name): sort_report(name, df)
                for name, df in reports.items()
            }
        )


def build_table_of_contents(warehouse: Warehouse) -> DataFrame:
    """Return every exported row with a `line_no` derived from its physical position in the report's files."""
    position_columns = ["_metadata.file_name", "_metadata.row_index"]
    report_rows = union_all(
        warehouse.read(get_export_table_name(name)).selectExpr(
            f"'{name}' AS report",
            f"double({metric}) AS figure",
            *dimensions,
            *position_columns,
        )
        for name, (metric, *dimensions) in REPORT_SPECS.items()
    )
    # Spark numbers part files in sort order and adds digits as needed, so order by name length first.
    file_window = Window.partitionBy("report").orderBy(length("file_name"), "file_name")
    row_counts = report_rows.groupBy("report", "file_name").count()
    file_offsets = row_counts.withColumn(
        "first_line", F.sum("count").over(file_window) - col("count") + 1
    )
    return report_rows.join(file_offsets, ["report", "file_name"]).selectExpr(
        "report",
        "first_line + row_index AS line_no",
        "report_month",
        "model",
        "channel",
        "plan_tier",
        "figure",
    )
