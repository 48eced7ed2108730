"""Attribution by removal effect in a first-order Markov chain over channels.

See Anderl et al., "Mapping the customer journey", 2016. Spark reduces the touch log to transition counts
between channels, so the chain has one state per channel regardless of the log's size.

Removing a channel loses exactly the signups that pass through it. Given the chain's fundamental matrix N,
their probability is N[start, channel] / N[channel, channel] * N[channel, won]. Computing N once therefore
gives the removal effects of all channels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from subtide.functions.numbers import safe_divide
from subtide.operators.frames import aggregate, union_all
from subtide.operators.sequences import count_transitions
from subtide.operators.walks import expected_visits
from subtide.plans.attribution.journeys import filter_valid_touches
from subtide.storage.scratch import materialize

# Sentinel day number that sorts a signup after every touch.
END_DAY_SENTINEL = 2**31 - 1


def count_channel_transitions(customers: DataFrame, touches: DataFrame) -> DataFrame:
    """Count transitions (`steps`) from `source` to `target`. States are 'start', 'won' and '#<channel>'.

    Each customer's signup is appended to their touches as a final event to avoid a join. Journeys
    that end in a channel state are treated as drop-offs at that channel.
    """
    touch_events = filter_valid_touches(touches).selectExpr(
        "customer_id",
        "unix_date(touchpoint_date) AS day",
        "touchpoint_id",
        "'#' || channel AS state",
    )
    signups = customers.selectExpr(
        "customer_id", f"{END_DAY_SENTINEL} AS day", "'won' AS state"
    )
    counts = count_transitions(
        union_all([touch_events, signups]),
        "customer_id",
        "day",
        "touchpoint_id",
        "state",
    )
    transitions = counts.selectExpr(
        "coalesce(previous, 'start') AS source", "state AS target", "steps"
    )
    return transitions.filter("source != 'start' OR target != 'won'")


def _transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute each transition's probability (`chance`). Self-loops are dropped as they do not affect the outcome."""
    state_changes = transitions.filter("source != target")
    inbound = state_changes.selectExpr(
        "stack(2, target, steps, 'start', if(source = 'start', steps, 0)) AS (source, steps)"
    )
    inbound_totals = aggregate(inbound, ["source"], entries="sum(steps)")
    return state_changes.join(inbound_totals, "source").selectExpr(
        "source", "target", "steps / entries AS chance"
    )


def compute_removal_attribution(customers: DataFrame, touches: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and proportional share of signups; null if there are no signups."""
    transitions = materialize(count_channel_transitions(customers, touches))
    visits = expected_visits(_transition_probabilities(transitions), "start", "won")
    states = visits.selectExpr("state", "from_start / from_itself * to_end AS passing")
    channels = states.filter(col("state").startswith("#"))

    def sum_as_scalar(df: DataFrame, column: str) -> Column:
        return df.select(F.sum(column)).scalar()

    share = safe_divide("passing", sum_as_scalar(channels, "passing"))
    return channels.select(
        expr("substr(state, 2) AS channel"),
        safe_divide(
            "passing", sum_as_scalar(states.filter("state = 'start'"), "passing")
        ).alias("removal_effect"),
        share.alias("attribution_share"),
        (share * sum_as_scalar(transitions.filter("target = 'won'"), "steps")).alias(
            "attributed_customers"
        ),
    )
