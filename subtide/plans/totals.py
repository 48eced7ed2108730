"""Revenue totals per customer, the shared input to the value, attribution and churn analyses.

Analyses take these totals instead of the revenue log. Pre-aggregating to one row per customer avoids
join skew from large accounts. It also lets several analyses share one scan of the log, or use the table
with the same schema that `customer_ltv_incremental` maintains.
"""

from pyspark.sql import DataFrame

from subtide.functions.numbers import sum_money
from subtide.operators.frames import aggregate


def compute_revenue_totals(revenue: DataFrame) -> DataFrame:
    """Aggregate revenue events of all types by customer ID. `total_revenue` is null if every amount is null."""
    return aggregate(
        revenue.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        total_revenue=sum_money("amount"),
        payment_count="count(*)",
        first_payment_date="min(event_date)",
        last_payment_date="max(event_date)",
    )
