"""Marketing budget reallocation from channels with low LTV:CAC ratios to those with high ratios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, greatest, least, lit, when

from subtide.functions.numbers import money, money_or_zero

# Maximum cuts for Unhealthy and Warning channels, and maximum increase for Healthy ones, as fractions of spend.
UNHEALTHY_CUT = 0.5
WARNING_CUT = 0.2
MAX_GROWTH = 0.5


def _allocate_by_priority(limit_col: str, total_col: str, *priority: Column) -> Column:
    """Greedily allocate `total_col` across channels in `priority` order, capping each at `limit_col`."""
    preceding_capacity = F.sum(limit_col).over(
        Window.orderBy(*priority, "channel")
    ) - col(limit_col)
    return greatest(lit(0), least(col(limit_col), col(total_col) - preceding_capacity))


def reallocate(
    scorecard: DataFrame,
    unhealthy_cut: float = UNHEALTHY_CUT,
    warning_cut: float = WARNING_CUT,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Recommend a new spend for each channel in the scorecard, preserving the total to the cent.

    Channels with the lowest LTV:CAC ratio are cut first and those with the highest are funded first,
    which maximises expected value within the limits. The limits approximate diminishing returns:
    current CAC is only assumed to hold near current spend. Zero-cost and null channels are unchanged.
    The unpartitioned windows process only one row per channel.
    """
    is_eligible = expr("channel IS NOT NULL AND cac > 0")
    cut_rate = expr(
        f"CASE health_status WHEN 'Unhealthy' THEN {unhealthy_cut} WHEN 'Warning' THEN {warning_cut} END"
    )
    growth_rate = expr(f"CASE health_status WHEN 'Healthy' THEN {max_growth} END")
    global_window = Window.partitionBy()
    channel_limits = scorecard.withColumns(
        {
            "can_give": money_or_zero(when(is_eligible, col("total_spend") * cut_rate)),
            "can_take": money_or_zero(
                when(is_eligible, col("total_spend") * growth_rate)
            ),
        }
    ).withColumn(
        "moved",
        least(
            F.sum("can_give").over(global_window), F.sum("can_take").over(global_window)
        ),
    )
    increase = _allocate_by_priority("can_take", "moved", desc("ltv_cac_ratio"))
    decrease = _allocate_by_priority("can_give", "moved", asc("ltv_cac_ratio"))
    current_spend = money_or_zero("total_spend")
    return channel_limits.withColumn("spend_change", money(increase - decrease)).select(
        "channel",
        "health_status",
        "ltv_cac_ratio",
        expr(
            "CASE sign(spend_change) WHEN 1 THEN 'increase' WHEN -1 THEN 'reduce' ELSE 'hold' END AS action"
        ),
        current_spend.alias("current_spend"),
        "spend_change",
        money(current_spend + col("spend_change")).alias("recommended_spend"),
        expr("coalesce(try_divide(spend_change, cac), 0) AS expected_customer_change"),
        expr("coalesce(spend_change * ltv_cac_ratio, 0) AS expected_value_change"),
    )
