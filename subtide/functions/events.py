"""Column expressions for filtering and ordering CRM events."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, struct, when

from subtide.settings import PLAN_TIERS


def is_payment() -> Column:
    """Match payment events with a positive amount, excluding refunds and adjustments."""
    return expr("event_type = 'payment' AND amount > 0")


def is_mrr_change() -> Column:
    """Match subscription events with a non-null customer id, event date and MRR amount."""
    return expr(
        "customer_id IS NOT NULL AND event_date IS NOT NULL AND mrr_amount IS NOT NULL"
    )


def recorded_before(cutoff: date | str) -> Column:
    """Match events recorded by the source system before `cutoff`, regardless of the session time zone."""
    return col("recorded_at") < lit(str(cutoff)).cast("timestamp_ntz")


def touch_sort_key() -> Column:
    """Build a struct that sorts touchpoints by date (nulls first), then by id.

    Its `min` and `max` give the first and last touch using partial aggregation, whereas a window would
    shuffle all of a customer's touchpoints to a single task.
    """
    return struct("touchpoint_date", "touchpoint_id", "channel")


def plan_tier_rank() -> Column:
    """Rank plan tiers from 1 (cheapest) to 3 (most expensive); any other value maps to 0."""
    rank_expr = lit(0)
    for rank, tier in enumerate(PLAN_TIERS, start=1):
        rank_expr = when(col("plan_tier") == tier, rank).otherwise(rank_expr)
    return rank_expr
