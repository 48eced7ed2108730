"""Streaming queries over revenue events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from subtide.functions.events import is_payment
from subtide.functions.numbers import sum_money
from subtide.operators.copies import drop_copies
from subtide.operators.frames import aggregate
from subtide.operators.skew import find_hot_keys, salted_join
from subtide.sources.schemas import REVENUE
from subtide.storage.scratch import staged
from subtide.streaming.feed import Feed

CLEAN_TABLE = "clean_revenue"
QUARANTINE_TABLE = "incomplete_revenue"
MAX_GAP_DAYS = 45


def _with_tiers(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the plan tier, first filtering to the batch's customers so a small batch doesn't shuffle the full table."""
    customer_ids = events.select("customer_id").distinct()
    tiers = customers.select("customer_id", "plan_tier").join(
        customer_ids, "customer_id", "left_semi"
    )
    return salted_join(
        events,
        tiers,
        find_hot_keys(events, ["customer_id"]),
        ["customer_id"],
        "event_id",
        "left",
    )


def ingest(feed: Feed) -> DataFrame:
    """Deduplicate events, write complete ones with their plan tier and quarantine the rest. Return the clean table."""
    events = drop_copies(feed.stream(REVENUE), "event_id")
    columns_by_table = {
        CLEAN_TABLE: [*REVENUE.columns, "plan_tier"],
        QUARANTINE_TABLE: list(REVENUE.columns),
    }
    is_complete = expr(
        "customer_id IS NOT NULL AND event_date IS NOT NULL AND amount IS NOT NULL"
    )
    target_table = when(is_complete, CLEAN_TABLE).otherwise(QUARANTINE_TABLE)

    def write_batch(batch_df: DataFrame) -> None:
        with staged(feed.spark, batch_df) as staged_df:
            routed_df = _with_tiers(staged_df, feed.crm.customers).withColumn(
                "target", target_table
            )
            feed.warehouse.split(routed_df, "target", columns_by_table, append=True)

    feed.warehouse.declare(
        CLEAN_TABLE, events.selectExpr("*", "string(NULL) AS plan_tier")
    )
    feed.run(CLEAN_TABLE, events, "append", write_batch)
    return feed.warehouse.read(CLEAN_TABLE)


def aggregate_daily_revenue(clean_df: DataFrame) -> DataFrame:
    """Aggregate event count and revenue from the clean table by day and plan tier."""
    return aggregate(
        clean_df,
        ["event_date", "plan_tier"],
        event_count="count(*)",
        revenue=sum_money("amount"),
    )


def find_payment_gaps(
    revenue: DataFrame, as_of: date, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Find each customer's payment gaps longer than `max_gap_days`, measuring the final gap up to `as_of`.

    A customer with no such gaps gets one row of nulls, which retracts alerts invalidated by a late-arriving payment.
    State is the set of payment dates per customer, so it is bounded by the date range regardless of payment volume.
    """
    payments = revenue.filter(
        is_payment() & col("customer_id").isNotNull() & (col("event_date") <= as_of)
    )
    payers = aggregate(
        payments, ["customer_id"], days="sort_array(collect_set(event_date))"
    )
    gaps_sql = f"""transform(days, (day, position) -> struct(
        day AS last_paid_date,
        get(days, position + 1) AS resumed_date,
        datediff(coalesce(get(days, position + 1), DATE '{as_of}'), day) AS gap_days))"""
    return payers.selectExpr(
        "customer_id",
        f"inline_outer(filter({gaps_sql}, gap -> gap.gap_days > {max_gap_days}))",
    )
