"""Streaming queries over marketing touches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
)

from subtide.functions.dates import month_number
from subtide.functions.events import touch_sort_key
from subtide.functions.numbers import money, money_or_zero, coalesce_zero, sum_money
from subtide.operators.copies import drop_copies
from subtide.operators.frames import aggregate, create_local_df, union_all
from subtide.sources.schemas import SUBSCRIPTIONS, TOUCHES
from subtide.storage.scratch import staged
from subtide.streaming.feed import Feed

# Spend window length, and the recording delay after which a touch counts as late.
PERIOD_DAYS = 28
LATE_AFTER_DAYS = 7

# Lookback window for attributing touches to a signup.
LOOKBACK_DAYS = 89

CUSTOMER_DAY = ("customer_id", "event_date")

SIGNUP_TIMELINE = "signup_timeline"
SIGNUP_COSTS = "signup_costs"
SIGNUP_COST_COLUMNS = """subscription_id bigint, customer_id bigint, event_date date,
                         touch_count bigint, touch_cost decimal(20,2), last_touch_date date"""


def aggregate_period_spend(touches: DataFrame) -> DataFrame:
    """Aggregate deduplicated touches and spend per channel over sliding four-week windows starting each Monday."""
    deduplicated = drop_copies(
        touches.filter("touchpoint_date IS NOT NULL").drop("customer_id"),
        "touchpoint_id",
    )
    # Windows align to 1970-01-01, a Thursday, so a four-day offset starts them on Monday.
    window = F.window(
        col("touchpoint_date").cast("timestamp_ntz"),
        f"{PERIOD_DAYS} days",
        "7 days",
        "4 days",
    )
    totals = aggregate(
        deduplicated,
        [window, "channel"],
        touch_count="count(*)",
        total_spend=sum_money("cost"),
        late_count=f"count_if(datediff(date(recorded_at), touchpoint_date) > {LATE_AFTER_DAYS})",
    )
    return totals.selectExpr("date(window.start) AS period_start", "* EXCEPT (window)")


def get_first_last_touches(touches: DataFrame) -> DataFrame:
    """Return each customer's first and last touch, with the count and total cost of their deduplicated touches."""
    journeys = aggregate(
        drop_copies(
            touches.filter("customer_id IS NOT NULL").drop("recorded_at"),
            "touchpoint_id",
        ),
        ["customer_id"],
        opener=F.min(touch_sort_key()),
        closer=F.max(touch_sort_key()),
        touch_count="count(*)",
        total_cost=sum_money("cost"),
    )
    return journeys.selectExpr(
        "customer_id",
        "opener.channel AS first_channel",
        "opener.touchpoint_date AS first_date",
        "closer.channel AS last_channel",
        "closer.touchpoint_date AS last_date",
        "touch_count",
        "total_cost",
    )


def _union_signups_and_touches(
    subscriptions: DataFrame, touches: DataFrame
) -> DataFrame:
    """Deduplicate and union signups and touches, dropping rows with a null customer ID or date."""
    signups = subscriptions.filter("event_type = 'new'").select(
        *CUSTOMER_DAY, "subscription_id"
    )
    touch_events = touches.selectExpr(
        "customer_id", "touchpoint_date AS event_date", "touchpoint_id", "cost"
    )
    events = union_all(
        [
            drop_copies(signups, "subscription_id"),
            drop_copies(touch_events, "touchpoint_id"),
        ]
    )
    return events.dropna(subset=CUSTOMER_DAY)


def _build_timeline_entries(events: DataFrame) -> DataFrame:
    """Build one totals row per customer and day (with a null `subscription_id`), plus one row per signup."""
    rollup_key = explode(array_distinct(array(lit(None), "subscription_id")))
    entries = aggregate(
        events.withColumn("subscription_id", rollup_key),
        [*CUSTOMER_DAY, "subscription_id"],
        signups="count_if(touchpoint_id IS NULL)",
        touches="count(touchpoint_id)",
        cost=sum_money("cost"),
    )
    return entries.withColumn("month", month_number("event_date")).hint(
        "rebalance", "month"
    )


def _get_affected_months(new_entries: DataFrame) -> list[int]:
    """Return the month partitions covering the signups that `new_entries` may affect and their lookback windows."""
    months = sequence(
        *[
            month_number(date_add("event_date", days))
            for days in (-LOOKBACK_DAYS, LOOKBACK_DAYS)
        ]
    )
    return [
        month for (month,) in new_entries.select(explode(months)).distinct().collect()
    ]


def _get_affected_signup_days(timeline: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the signup days that `new_entries` may affect, with touch metrics over each lookback window.

    Uses a sliding window over each customer's days instead of joining signups to touches, which would
    be quadratic for a high-volume account.
    """
    customer_ids = new_entries.select("customer_id").distinct()
    entries = timeline.filter("subscription_id IS NULL").join(
        customer_ids, "customer_id", "left_semi"
    )
    daily_totals = aggregate(
        union_all([entries, new_entries.selectExpr(*CUSTOMER_DAY, "true AS is_new")]),
        CUSTOMER_DAY,
        signups="sum(signups)",
        touches="sum(touches)",
        cost=money(F.sum("cost")),
        is_new="max(is_new)",
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("event_date"))
    lookback_window = customer_window.rangeBetween(-LOOKBACK_DAYS, -1)
    return daily_totals.select(
        *CUSTOMER_DAY,
        "signups",
        F.max("is_new")
        .over(customer_window.rangeBetween(-LOOKBACK_DAYS, 0))
        .alias("is_affected"),
        coalesce_zero(F.sum("touches").over(lookback_window)).alias("touch_count"),
        money_or_zero(F.sum("cost").over(lookback_window)).alias("touch_cost"),
        expr("max(if(touches > 0, event_date, NULL))")
        .over(lookback_window)
        .alias("last_touch_date"),
    ).filter("signups > 0 AND is_affected")


def _join_signup_costs(timeline: DataFrame, signup_days: DataFrame) -> DataFrame:
    """Join each signup to its day's touch metrics in `signup_days`.

    Both sides are materialized, so Spark knows their sizes: it broadcasts `signup_days` for a small batch,
    and for a large one adaptive query execution splits partitions skewed by a day with many signups.
    """
    signups = timeline.filter("subscription_id IS NOT NULL").select(
        "subscription_id", *CUSTOMER_DAY
    )
    matched = signups.join(signup_days, list(CUSTOMER_DAY))
    return matched.select(
        *signups.columns, "touch_count", "touch_cost", "last_touch_date"
    )


def match_signups(feed: Feed) -> DataFrame:
    """Maintain and return a table of signups with metrics for their attributed touches.

    A stream-stream outer join would need a watermark, so both streams are appended to one timeline table
    partitioned by month. Each batch reads the partitions near its event dates and recomputes the affected signups.
    """
    events = _union_signups_and_touches(
        feed.stream(SUBSCRIPTIONS), feed.stream(TOUCHES)
    )
    warehouse = feed.warehouse

    def write_batch(batch_df: DataFrame) -> None:
        new_entries = warehouse.append(
            SIGNUP_TIMELINE, _build_timeline_entries(batch_df), partition_by="month"
        )
        timeline = warehouse.read(
            SIGNUP_TIMELINE, partitions=_get_affected_months(new_entries)
        )
        with staged(
            feed.spark, _get_affected_signup_days(timeline, new_entries)
        ) as signup_days:
            warehouse.upsert(
                SIGNUP_COSTS,
                _join_signup_costs(timeline, signup_days),
                ["subscription_id"],
            )

    warehouse.declare(
        SIGNUP_COSTS, create_local_df(feed.spark, [], SIGNUP_COST_COLUMNS)
    )
    feed.run(SIGNUP_COSTS, events, "append", write_batch)
    return warehouse.read(SIGNUP_COSTS)
