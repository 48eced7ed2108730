"""Allocate attribution credit for each customer across their touches.

A customer's journey is their touches ordered by date (nulls first), then id. The first-touch and
last-touch models give full credit to a single touch, the linear model weights all touches equally, and
the time-decay model halves a touch's weight for every half-life between the touch and the signup.

Touches are pre-aggregated by day before any window or join, which bounds the rows per journey by the
number of days times the number of channels.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, try_divide

from subtide.operators.frames import aggregate
from subtide.operators.skew import combine_by_key, find_hot_keys, salted_join

# A touch this many days before signup gets half the weight of a touch on the signup date.
HALF_LIFE_DAYS = 7

# Limit weights to 2^900, well within the range of a double.
MAX_DECAY_EXPONENT = 900


def _journey_window() -> WindowSpec:
    return Window.partitionBy("customer_id")


def _days_before_signup() -> Column:
    return datediff("signup_date", "touchpoint_date")


def _first_touch_id() -> Column:
    return expr("min_by(first_id, struct(touchpoint_date, first_id))")


def _last_touch_id() -> Column:
    return expr("max_by(last_id, struct(touchpoint_date, last_id))")


def aggregate_daily_touches(
    touches: DataFrame, *extra_group_cols: str, **measures: Column
) -> DataFrame:
    """Count touches per customer id and day, along with the first and last touchpoint ids and any `measures`."""
    return aggregate(
        touches,
        ["customer_id", "touchpoint_date", *extra_group_cols],
        touches="count(*)",
        first_id="min(touchpoint_id)",
        last_id="max(touchpoint_id)",
        **measures,
    )


def aggregate_journey_days(
    touches: DataFrame, *extra_group_cols: str, **measures: Column
) -> DataFrame:
    """Aggregate daily touches for non-null customer ids, partitioned by id. Trades two extra scans for a shuffle."""
    identified = touches.filter("customer_id IS NOT NULL")
    return combine_by_key(
        identified,
        "customer_id",
        lambda df: aggregate_daily_touches(df, *extra_group_cols, **measures),
    )


def join_signups(
    daily_touches: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the time-decay inputs to daily touches: signup details and days from last touch to signup (`least_days`)."""
    signups = customers.selectExpr(
        "customer_id", "signup_date", "plan_tier", "true AS is_customer"
    )
    min_days_before_signup = F.min(_days_before_signup()).over(_journey_window())
    return daily_touches.join(signups, "customer_id", how).withColumn(
        "least_days", min_days_before_signup
    )


def decay_weight(half_life_days: float, decimals: int | None = None) -> Column:
    """Return a touch's time-decay weight, optionally rounded. Touches after signup have a weight above 1.

    A journey that ends decades after signup, for example due to a placeholder date, would overflow. Its
    weights are all scaled down by the same factor, which leaves their shares unchanged.
    """
    offset_days = expr(f"least(least_days + {MAX_DECAY_EXPONENT * half_life_days}D, 0)")
    weight = F.pow(0.5, (_days_before_signup() - offset_days) / half_life_days)
    return weight if decimals is None else F.round(weight, decimals)


def first_touch_share() -> Column:
    """Return 1 for the `aggregate_daily_touches` row containing the journey's first touch, otherwise 0."""
    return (col("first_id") == _first_touch_id().over(_journey_window())).cast("int")


def last_touch_share() -> Column:
    """Return 1 for the `aggregate_daily_touches` row containing the journey's last touch, otherwise 0."""
    return (col("last_id") == _last_touch_id().over(_journey_window())).cast("int")


def linear_share() -> Column:
    """Return a row's `touches` as a fraction of the journey's total."""
    return col("touches") / F.sum("touches").over(_journey_window())


def decay_share(
    half_life_days: float = HALF_LIFE_DAYS, decimals: int | None = None
) -> Column:
    """Return a row's share of the journey's total decay weight; null if a date is missing or the total is zero."""
    weight = col("touches") * decay_weight(half_life_days, decimals)
    return try_divide(weight, F.sum(weight).over(_journey_window()))


def _join_journey_totals(
    journey_totals: DataFrame, touches: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Deduplicate touches, recording each one's row count in `copies`, and join them to `journey_totals`."""
    identified = touches.filter("customer_id IS NOT NULL")
    deduplicated = aggregate(
        identified,
        ["touchpoint_id", "customer_id", "touchpoint_date", *extra_group_cols],
        copies="count(*)",
    )
    return salted_join(
        deduplicated,
        journey_totals,
        find_hot_keys(identified, ["customer_id"]),
        ["customer_id"],
        "touchpoint_id",
    )


def touch_shares(
    customers: DataFrame, touches: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each distinct customer touch with its share under all four models, summed over its duplicates."""
    journey_totals = aggregate(
        join_signups(aggregate_journey_days(touches), customers),
        ["customer_id", "signup_date", "least_days"],
        opening_id=_first_touch_id(),
        closing_id=_last_touch_id(),
        total_touches="sum(touches)",
        total_weight=F.sum(col("touches") * decay_weight(half_life_days)),
    )
    return _join_journey_totals(journey_totals, touches, "channel").select(
        "touchpoint_id",
        "customer_id",
        "channel",
        expr("double(touchpoint_id = opening_id) AS first_share"),
        expr("double(touchpoint_id = closing_id) AS last_share"),
        expr("copies / total_touches AS linear_share"),
        try_divide(col("copies") * decay_weight(half_life_days), "total_weight").alias(
            "decay_share"
        ),
    )


def converting_touches(customers: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each distinct customer touch, flagging those on the latest touch date on or before signup."""
    daily_touches = aggregate_journey_days(touches).join(customers, "customer_id")
    conversion_dates = aggregate(
        daily_touches,
        ["customer_id", "signup_date"],
        converted_on="max(touchpoint_date) FILTER (WHERE touchpoint_date <= signup_date)",
    )
    return _join_journey_totals(conversion_dates, touches).select(
        "touchpoint_id",
        "customer_id",
        _days_before_signup().alias("days_before_signup"),
        expr("if(touchpoint_date = converted_on, 1, 0) AS is_conversion"),
    )
