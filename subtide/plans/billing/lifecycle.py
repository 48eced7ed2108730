"""Customer lifecycle events, plan transitions and plan mix forecasting."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, struct, when

from subtide.functions.dates import month_number, date_to_month_number
from subtide.operators.frames import aggregate, create_local_df
from subtide.settings import AS_OF, PLAN_TIERS

STATES = (*PLAN_TIERS, "Other", "Cancelled")
FORECAST_MONTHS = 12


def derive_lifecycle_events(
    customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Derive each customer's signup and any cancellation, with their match status in the subscription log."""
    derived_events = customers.selectExpr(
        "customer_id",
        """stack(2, 'new', signup_date, true, 'cancellation', churn_date, is_churned = 1 AND churn_date IS NOT NULL)
           AS (event_type, event_date, happened)""",
    )
    logged_events = (
        subscriptions.filter("event_type IN ('new', 'cancellation')")
        .selectExpr(
            "customer_id",
            "event_type",
            "event_date AS logged_date",
            "true AS is_logged",
        )
        .distinct()
    )
    return aggregate(
        derived_events.filter("happened").join(
            logged_events, ["customer_id", "event_type"], "left"
        ),
        ["customer_id", "event_type", "event_date"],
        log_status="""CASE WHEN bool_or(logged_date = event_date) THEN 'matched'
                           WHEN bool_or(is_logged) THEN 'other_date'
                           ELSE 'missing' END""",
    )


def count_monthly_transitions(
    subscriptions: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Count monthly transitions by `state` and `next_state`.

    Each month in which a customer has an event starts a new interval. `spells` counts these intervals and
    `stays` counts the monthly self-transitions within them. `next_state` is null for the current interval.
    """
    state = (
        when(col("event_type") == "cancellation", "Cancelled")
        .when(col("plan_tier").isin(*PLAN_TIERS), col("plan_tier"))
        .otherwise("Other")
    )
    monthly_states = aggregate(
        subscriptions.filter(
            col("customer_id").isNotNull() & (col("event_date") <= as_of)
        ),
        ["customer_id", month_number("event_date").alias("month")],
        state=max_by(state, struct("event_date", "subscription_id")),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    intervals = monthly_states.select(
        "state",
        lead("state").over(customer_window).alias("next_state"),
        (
            lead("month", 1, date_to_month_number(as_of) + 1).over(customer_window)
            - col("month")
            - 1
        ).alias("stays"),
    )
    return aggregate(
        intervals, ["state", "next_state"], spells="count(*)", stays="sum(stays)"
    )


def forecast_plan_mix(
    subscriptions: DataFrame, as_of: date = AS_OF, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast expected customers per state with a Markov chain fitted to historical transitions.

    At most 30 rows of transition counts are collected to the driver.
    """
    current_counts = np.zeros(len(STATES))
    transition_counts = np.zeros((len(STATES), len(STATES)))
    for row in count_monthly_transitions(subscriptions, as_of).collect():
        source_index = STATES.index(row.state)
        transition_counts[source_index, source_index] += row.stays
        if row.next_state is None:
            current_counts[source_index] += row.spells
        else:
            transition_counts[source_index, STATES.index(row.next_state)] += row.spells
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (months_ahead, state, expected)
        for months_ahead in range(months + 1)
        for state, expected in zip(
            STATES,
            current_counts @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    ]
    return create_local_df(
        subscriptions.sparkSession,
        rows,
        "months_ahead int, state string, expected_customers double",
    )
