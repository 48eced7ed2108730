"""Helpers for sorting reports for display and logging small auxiliary results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

MAX_LOGGED_ROWS = 50

# Round metrics to this many decimals when sorting, so floating-point summation order cannot break ties.
RANKED_DECIMALS = 4

# Sort keys for each report; a leading minus sign means descending.
REPORT_SORT_ORDER = {
    "cohort_retention_milestones": ("cohort_month", "plan_tier"),
    "cohort_retention_curve": ("cohort_month", "months_since_signup", "plan_tier"),
    "churn_acceleration": ("plan_tier", "churn_month"),
    "cac_by_channel_month": ("channel", "acquisition_month"),
    "ltv_by_plan": ("-avg_ltv",),
    "first_last_touch": ("model", "-attributed_revenue"),
    "linear_attribution": ("-attributed_revenue",),
    "time_decay_attribution": ("-attributed_revenue",),
    "time_decay_attribution_1dp": ("-attributed_revenue",),
    "attribution_comparison": ("attribution_model", "-attributed_revenue"),
    "attribution_comparison_by_plan": ("attribution_model", "-attributed_revenue"),
}

log = logging.getLogger("subtide")


def sort_report(job_name: str, df: DataFrame) -> DataFrame:
    """Sort a job's result by its `REPORT_SORT_ORDER` keys, then by all columns left to right. Nulls sort lowest."""
    sort_keys = REPORT_SORT_ORDER.get(job_name, ())
    sort_exprs = [
        F.round(key[1:], RANKED_DECIMALS).desc() if key.startswith("-") else asc(key)
        for key in sort_keys
    ]
    return df.orderBy(*sort_exprs, *df.columns)


def log_table(title: str, df: DataFrame) -> None:
    """Log up to `MAX_LOGGED_ROWS` rows at INFO level. The DataFrame is not evaluated if INFO is disabled."""
    if log.isEnabledFor(logging.INFO):
        for row in df.take(MAX_LOGGED_ROWS):
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
