"""Multi-channel analyses of customer journeys.

An id has converted if it appears in the customer table; all other ids in the touch log are leads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr

from subtide.functions.numbers import money_or_zero
from subtide.learning.indicators import fit_odds_ratios
from subtide.operators.frames import aggregate
from subtide.operators.skew import combine_by_key
from subtide.plans.attribution import shares
from subtide.storage.scratch import materialize

PATH_SEPARATOR = " > "


def filter_valid_touches(touches: DataFrame) -> DataFrame:
    """Return touches with a non-null customer id and channel."""
    return touches.filter("customer_id IS NOT NULL AND channel IS NOT NULL")


def _channel_sets(touches: DataFrame) -> DataFrame:
    """Collect each id's distinct `channels`. Set size is bounded by the channel count, regardless of journey length."""
    return aggregate(
        filter_valid_touches(touches),
        ["customer_id"],
        channels="sort_array(collect_set(channel))",
    )


def _customers_with_revenue(
    customers: DataFrame, revenue_totals: DataFrame
) -> DataFrame:
    return customers.selectExpr("customer_id", "true AS converted").join(
        revenue_totals, "customer_id", "left"
    )


def paths(
    customers: DataFrame, touches: DataFrame, revenue_totals: DataFrame
) -> DataFrame:
    """Aggregate journeys, conversions and revenue by path (a journey's channels in order of first appearance).

    Channels are deduplicated per id before being collected, so the list is no longer than the path itself.
    """
    first_channel_touches = aggregate(
        filter_valid_touches(touches),
        ["customer_id", "channel"],
        entry="min(struct(touchpoint_date, touchpoint_id))",
    )
    path = array_join(
        expr("sort_array(collect_list(struct(entry, channel))).channel"), PATH_SEPARATOR
    )
    journeys = aggregate(first_channel_touches, ["customer_id"], path=path)
    return aggregate(
        journeys.join(
            _customers_with_revenue(customers, revenue_totals), "customer_id", "left"
        ),
        ["path"],
        journey_count="count(*)",
        converted_count="count(converted)",
        conversion_rate="count(converted) / count(*)",
        revenue=money_or_zero(F.sum("total_revenue")),
    )


def funnel_roles(customers: DataFrame, touches: DataFrame) -> DataFrame:
    """Count each channel's distinct touches on or before signup by role: sole touch, opener, assist or closer."""
    projected = touches.select(
        "touchpoint_id", "customer_id", "channel", "touchpoint_date"
    )
    daily_touches = combine_by_key(
        projected,
        "customer_id",
        lambda df: shares.aggregate_daily_touches(df.distinct(), "channel"),
    )
    through_signup = daily_touches.join(customers, "customer_id").filter(
        "touchpoint_date <= signup_date"
    )
    with_roles = through_signup.withColumns(
        {
            "opens": shares.first_touch_share(),
            "closes": shares.last_touch_share(),
            "alone": (
                F.sum("touches").over(Window.partitionBy("customer_id")) == 1
            ).cast("int"),
        }
    )
    return aggregate(
        with_roles,
        ["channel"],
        sole_count="sum(alone)",
        opener_count="sum(opens - alone)",
        assist_count="sum(touches - opens - closes + alone)",
        closer_count="sum(closes - alone)",
        avg_days_before_signup="sum(touches * datediff(signup_date, touchpoint_date)) / sum(touches)",
    )


def shapley_values(
    customers: DataFrame, touches: DataFrame, revenue_totals: DataFrame
) -> DataFrame:
    """Compute exact Shapley values, valuing a channel coalition by the customers it converts on its own.

    Each customer is a unanimity game, which pays out only if all their channels participate, so its value
    is split equally among them. Shapley values are additive across games, so no coalitions are enumerated.
    """
    customer_channels = _channel_sets(touches).join(
        _customers_with_revenue(customers, revenue_totals), "customer_id"
    )
    channel_shares = customer_channels.selectExpr(
        "explode(channels) AS channel",
        "coalesce(double(total_revenue), 0) / size(channels) AS equal_share",
    )
    return aggregate(
        channel_shares,
        ["channel"],
        customers_touched="count(*)",
        attributed_revenue="sum(equal_share)",
    )


def conversion_lift(customers: DataFrame, touches: DataFrame) -> DataFrame:
    """Estimate the signup odds ratio for exposure to each channel, controlling for the other channels.

    Ids with the same channels and outcome are grouped into one weighted example, so the logistic
    regression iterates over a table much smaller than the touch log.
    """
    features = _channel_sets(touches).withColumnRenamed("channels", "names")
    labelled = features.join(
        customers.selectExpr("customer_id", "1 AS label"), "customer_id", "left"
    )
    weighted_examples = materialize(
        aggregate(labelled.fillna({"label": 0}), ["names", "label"], copies="count(*)")
    )
    return fit_odds_ratios(weighted_examples).toDF(
        "channel", "reached_count", "converted_count", "odds_ratio"
    )
