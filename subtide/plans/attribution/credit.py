"""Attribute customers and revenue to channels using the four models in `shares`.

A credit table has the columns `<model>_customers` and `<model>_revenue` at channel grain or finer.
These measures are additive, so all reports can be rolled up from one small credit table. Only ids
present in the revenue totals contribute credit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from subtide.functions.events import touch_sort_key
from subtide.functions.numbers import (
    money,
    money_or_zero,
    safe_divide,
    sum_money,
    integer_part,
)
from subtide.operators.frames import aggregate, union_all
from subtide.plans.attribution import shares
from subtide.plans.attribution.shares import HALF_LIFE_DAYS
from subtide.plans.economics.scorecard import channel_contacts

# Attribution model keys and their display names in reports.
MODELS = {
    "first": "First Touch",
    "last": "Last Touch",
    "linear": "Linear",
    "decay": "Time Decay",
}
SWEEP_HALF_LIVES = (3, 7, 14, 30, 60)


def _paying_journeys(
    customers: DataFrame, touches: DataFrame, revenue_totals: DataFrame
) -> DataFrame:
    return shares.join_signups(
        shares.aggregate_daily_touches(touches, "channel").join(
            revenue_totals, "customer_id"
        ),
        customers,
    )


def _aggregate_credit(
    df: DataFrame, group_cols: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Build a credit table from `<model>_share` and `total_revenue`. Single-touch models keep revenue exact."""
    measures = {}
    for model in models:
        is_single_touch = model in ("first", "last")
        revenue_expr = (
            f"if({model}_share = 1, total_revenue, NULL)"
            if is_single_touch
            else f"{model}_share * total_revenue"
        )
        measures |= {
            f"{model}_customers": f"sum({model}_share)",
            f"{model}_revenue": f"sum({revenue_expr})",
        }
    return aggregate(df, group_cols, **measures)


def _unpivot_by_model(
    credit: DataFrame, group_cols: Sequence[str], model_filters: dict[str, str]
) -> DataFrame:
    """Unpivot to one row per model and group, summing the rows that match the model's predicate in `model_filters`."""
    stack_args = ", ".join(
        f"'{MODELS[model]}', {model}_customers, {model}_revenue, {predicate}"
        for model, predicate in model_filters.items()
    )
    stacked = credit.selectExpr(
        *group_cols,
        f"stack({len(model_filters)}, {stack_args}) AS (model, customers, revenue, is_covered)",
    )
    return aggregate(
        stacked.filter("is_covered"),
        ["model", *group_cols],
        customers="sum(customers)",
        revenue="sum(revenue)",
    )


def all_model_credit(
    customers: DataFrame,
    touches: DataFrame,
    revenue_totals: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute credit for all four models by channel and plan tier, scanning each log once.

    Paying ids missing from the customer table are retained with a null `is_customer`. They have no
    signup date, so they contribute no time-decay credit.
    """
    return credit_from_touch_days(
        customers,
        shares.aggregate_daily_touches(touches, "channel"),
        revenue_totals,
        half_life_days,
    )


def credit_from_touch_days(
    customers: DataFrame,
    daily_touches: DataFrame,
    revenue_totals: DataFrame,
    half_life_days: float,
) -> DataFrame:
    """Compute `all_model_credit` from touches pre-aggregated by channel with `aggregate_daily_touches`."""
    with_shares = shares.join_signups(
        daily_touches.join(revenue_totals, "customer_id"), customers, "left"
    ).withColumns(
        {
            "first_share": shares.first_touch_share(),
            "last_share": shares.last_touch_share(),
            "linear_share": shares.linear_share(),
            "decay_share": shares.decay_share(half_life_days),
        }
    )
    return _aggregate_credit(
        with_shares, ["channel", "plan_tier", "is_customer"], list(MODELS)
    )


def first_last_credit(
    customers: DataFrame, touches: DataFrame, revenue_totals: DataFrame
) -> DataFrame:
    """Compute first-touch and last-touch credit for known customers only, without a window function."""
    endpoints = aggregate(
        touches,
        ["customer_id"],
        opener=F.min(touch_sort_key()),
        closer=F.max(touch_sort_key()),
    )
    paying_customers = endpoints.join(revenue_totals, "customer_id").join(
        customers, "customer_id"
    )
    with_shares = paying_customers.selectExpr(
        "total_revenue",
        "stack(2, opener.channel, 1, 0, closer.channel, 0, 1) AS (channel, first_share, last_share)",
    )
    return _aggregate_credit(with_shares, ["channel"], ["first", "last"])


def linear_credit(touches: DataFrame, revenue_totals: DataFrame) -> DataFrame:
    """Compute linear credit only, which requires neither dates nor the customer table."""
    contacts = channel_contacts(touches).join(revenue_totals, "customer_id")
    return _aggregate_credit(
        contacts.withColumn("linear_share", shares.linear_share()),
        ["channel"],
        ["linear"],
    )


def first_last_report(credit: DataFrame) -> DataFrame:
    """Report first-touch and last-touch attribution in long format, with exact revenue."""
    unpivoted = _unpivot_by_model(
        credit,
        ["channel"],
        {"first": "first_customers > 0", "last": "last_customers > 0"},
    )
    return unpivoted.select(
        "model",
        "channel",
        col("customers").alias("attributed_customers"),
        money("revenue").alias("attributed_revenue"),
    )


def linear_report(credit: DataFrame) -> DataFrame:
    """Report linear attribution per channel, with fractional customer counts."""
    return aggregate(
        credit,
        ["channel"],
        weighted_conversions="sum(linear_customers)",
        attributed_revenue="sum(linear_revenue)",
    )


def model_comparison_report(credit: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report the four models from `all_model_credit` in long format, with integer customer counts."""
    model_filters = {
        "first": "first_customers > 0",
        "last": "last_customers > 0",
        "linear": "true",
        "decay": "is_customer",
    }
    exact_cols = ("first_customers", "first_revenue", "last_customers", "last_revenue")
    as_doubles = credit.withColumns(
        {name: col(name).cast("double") for name in exact_cols}
    )
    return _unpivot_by_model(as_doubles, group_cols, model_filters).select(
        col("model").alias("attribution_model"),
        *group_cols,
        col("revenue").alias("attributed_revenue"),
        integer_part("customers").alias("attributed_customers"),
    )


def return_on_spend(credit: DataFrame, touches: DataFrame) -> DataFrame:
    """Divide customer revenue from `all_model_credit` by total channel spend, including spend on non-customers."""
    spend = aggregate(touches, ["channel"], spend=sum_money("cost"))
    column_prefixes = {
        "first": "first_touch",
        "last": "last_touch",
        "linear": "linear",
        "decay": "time_decay",
    }
    return_exprs = {
        f"{prefix}_return": f"if(sum(spend) > 0, double(coalesce(sum({model}_revenue), 0)) / sum(spend), NULL)"
        for model, prefix in column_prefixes.items()
    }
    credit_and_spend = union_all([credit.filter("is_customer"), spend])
    return aggregate(
        credit_and_spend,
        ["channel"],
        total_spend=money_or_zero(F.sum("spend")),
        **return_exprs,
    )


def decay_report(
    customers: DataFrame,
    touches: DataFrame,
    revenue_totals: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    weight_decimals: int | None = None,
) -> DataFrame:
    """Report time-decay attribution per channel, optionally rounding weights to `weight_decimals` places."""
    share = shares.decay_share(half_life_days, weight_decimals)
    with_shares = _paying_journeys(customers, touches, revenue_totals).withColumn(
        "decay_share", share
    )
    return _aggregate_credit(with_shares, ["channel"], ["decay"]).select(
        "channel",
        col("decay_revenue").alias("attributed_revenue"),
        integer_part("decay_customers").alias("attributed_customers"),
    )


def half_life_sweep(
    customers: DataFrame,
    touches: DataFrame,
    revenue_totals: DataFrame,
    half_lives: Sequence[int] = SWEEP_HALF_LIVES,
) -> DataFrame:
    """Compute time-decay revenue per channel and half-life. Half-lives are columns to avoid shuffling extra rows."""
    with_shares = _paying_journeys(customers, touches, revenue_totals).withColumns(
        {f"share_{days}": shares.decay_share(days) for days in half_lives}
    )
    map_args = ", ".join(
        f"{days}, sum(share_{days} * total_revenue)" for days in half_lives
    )
    sweep_results = aggregate(
        with_shares, ["channel"], by_half_life=f"map({map_args})"
    ).selectExpr(
        "channel", "explode(by_half_life) AS (half_life_days, attributed_revenue)"
    )
    share = safe_divide(
        "attributed_revenue",
        F.sum("attributed_revenue").over(Window.partitionBy("half_life_days")),
    )
    return sweep_results.select(
        "half_life_days", "channel", "attributed_revenue", share.alias("revenue_share")
    )
