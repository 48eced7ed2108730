"""Retention analysis by signup cohort.

A customer is retained at month m if their tenure, in calendar-month boundaries, is at least m. Each
report computes the counts for all months in one aggregation before exploding them into rows, which
avoids a row per customer per month.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from subtide.functions.dates import (
    month_start,
    calendar_months_between,
    tenure_in_months,
)
from subtide.functions.events import touch_sort_key
from subtide.functions.numbers import percent
from subtide.operators.frames import aggregate
from subtide.settings import AS_OF

COHORT_KEY = ("cohort_month", "plan_tier")
CURVE_KEY = ("cohort_month", "months_since_signup", "plan_tier")

# Months since signup shown in the milestone report, and the last month of the retention curve.
MILESTONES = (1, 3, 6, 12)
LAST_MONTH = 18


def _assign_cohorts(customers: DataFrame, as_of: date) -> DataFrame:
    cohort_month = month_start("signup_date").alias("cohort_month")
    return customers.select(
        cohort_month, "plan_tier", tenure_in_months(as_of).alias("tenure")
    )


def _retained_counts_expr(months_col: str, last_month: int) -> str:
    """Build a SQL array expression whose element m counts the rows where `months_col` is at least m."""
    return f"array({', '.join(f'count_if({months_col} >= {month})' for month in range(last_month + 1))})"


def _pivot_retention(
    members_df: DataFrame, group_cols: Sequence[str], prefix: str, months: Iterable[int]
) -> DataFrame:
    retention_exprs = {
        f"{prefix}{month}": f"100 * count_if(tenure >= {month}) / count(*)"
        for month in months
    }
    return aggregate(members_df, group_cols, cohort_size="count(*)", **retention_exprs)


def compute_retention_counts(
    customers: DataFrame, as_of: date = AS_OF, last_month: int = LAST_MONTH
) -> DataFrame:
    """Count total and retained customers per cohort and month. Counts are additive across disjoint customer sets."""
    cohorts_df = aggregate(
        _assign_cohorts(customers, as_of),
        COHORT_KEY,
        cohort_size="count(*)",
        retained=_retained_counts_expr("tenure", last_month),
    )
    exploded_df = cohorts_df.selectExpr(
        "*", "posexplode(retained) AS (months_since_signup, retained_count)"
    )
    return exploded_df.select(*CURVE_KEY, "cohort_size", "retained_count")


def with_retention_pct(counts_df: DataFrame) -> DataFrame:
    """Add `retention_pct` to the output of `compute_retention_counts`."""
    return counts_df.withColumn(
        "retention_pct", percent("retained_count", "cohort_size")
    )


def build_retention_curve(
    customers: DataFrame, as_of: date = AS_OF, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute retention per cohort and month. Months that a cohort has not reached yet show 0."""
    return with_retention_pct(compute_retention_counts(customers, as_of, last_month))


def build_retention_milestones(
    customers: DataFrame, as_of: date = AS_OF, months: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return one row per cohort, with a retention column for each of `months`."""
    return _pivot_retention(
        _assign_cohorts(customers, as_of), COHORT_KEY, "retention_pct_m", months
    )


def build_retention_heatmap(
    customers: DataFrame, as_of: date = AS_OF, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return one row per signup month across all plan tiers, with retention in columns m0, m1 and so on."""
    return _pivot_retention(
        _assign_cohorts(customers, as_of), ["cohort_month"], "m", range(last_month + 1)
    )


def build_heatmap_by_plan(
    customers: DataFrame, as_of: date = AS_OF, last_month: int = LAST_MONTH
) -> DataFrame:
    """Build the retention heatmap by signup month and plan tier. Weight rows by `cohort_size` to combine tiers."""
    return _pivot_retention(
        _assign_cohorts(customers, as_of), COHORT_KEY, "m", range(last_month + 1)
    )


def preview_curve(curve_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows of the curve, excluding customers with a null signup date."""
    return (
        curve_df.filter("cohort_month IS NOT NULL").orderBy(*CURVE_KEY).limit(num_rows)
    )


def compute_first_channel_retention(
    customers: DataFrame,
    touches: DataFrame,
    as_of: date = AS_OF,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Compute retention by first-touch channel, among accounts old enough to have reached each month."""
    first_touch_df = aggregate(
        touches, ["customer_id"], channel=F.min(touch_sort_key())["channel"]
    )
    account_age = calendar_months_between("signup_date", lit(as_of))
    members_df = customers.filter("signup_date IS NOT NULL").select(
        "customer_id",
        account_age.alias("age"),
        least(account_age, tenure_in_months(as_of)).alias("observed_tenure"),
    )
    channel_counts_df = aggregate(
        members_df.join(first_touch_df, "customer_id"),
        ["channel"],
        eligible=_retained_counts_expr("age", last_month),
        retained=_retained_counts_expr("observed_tenure", last_month),
    )
    return (
        channel_counts_df.selectExpr(
            "*", "posexplode(eligible) AS (months_since_signup, eligible_count)"
        )
        .withColumn("retained_count", expr("retained[months_since_signup]"))
        .withColumn("retention_pct", percent("retained_count", "eligible_count"))
        .drop("eligible", "retained")
    )
