"""Attribution tests: rule-based models against hand-calculated results, data-driven models against brute force."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pytest

from subtide.plans.attribution import jobs
from subtide.sources.schemas import CUSTOMERS, TOUCHES
from tests.support.compare import assert_same_rows, collect_by_key, run_reference_sql
from tests.support.models import fit_logistic_regression
from tests.support.tables import make_customer, make_payment, read_rows, make_touch


@pytest.fixture
def journey(export):
    """Return a factory that exports the given touches for one customer, who signed up on 15 March and paid 700."""
    return lambda *touches: export(
        customers=[make_customer(1, "2024-03-15")],
        marketing_touchpoints=list(touches),
        revenue_events=[make_payment(1, 1, "2024-04-01", 700)],
    )


def build_reference_journeys(data_dir: str) -> list[tuple[int, list[str], bool]]:
    """Return (lead id, ordered channels, converted) for each lead, after deduplicating touches."""
    customer_ids = {row["customer_id"] for row in read_rows(data_dir, CUSTOMERS)}
    touches = {
        row["touchpoint_id"]: row for row in read_rows(data_dir, TOUCHES)
    }.values()
    journeys = defaultdict(list)
    for row in sorted(
        touches,
        key=lambda row: (row["touchpoint_date"] or date.min, row["touchpoint_id"]),
    ):
        if row["customer_id"] is not None and row["channel"] is not None:
            journeys[row["customer_id"]].append(row["channel"])
    return [
        (lead_id, channels, lead_id in customer_ids)
        for lead_id, channels in journeys.items()
    ]


def test_rule_based_models_on_single_journey(spark, journey):
    export_dir = journey(
        make_touch(1, 1, "A", "2024-03-01"),
        make_touch(2, 1, "B", "2024-03-08"),
        make_touch(3, 1, "C", "2024-03-15"),
    )
    assert_same_rows(
        jobs.attribution_comparison(spark, export_dir).collect(),
        [
            ("First Touch", "A", 700.0, 1),
            ("Last Touch", "C", 700.0, 1),
            *[("Linear", channel, 700 / 3, 0) for channel in "ABC"],
            ("Time Decay", "A", 100.0, 0),
            ("Time Decay", "B", 200.0, 0),
            ("Time Decay", "C", 400.0, 0),
        ],
    )


def test_null_dates_sort_first_and_ids_break_ties(spark, journey):
    undated_touch = make_touch(9, 1, "Undated", None)
    export_dir = journey(
        undated_touch,
        undated_touch,
        make_touch(5, 1, "Later id", "2024-03-01"),
        make_touch(4, 1, "Earlier id", "2024-03-01"),
    )
    expected = [("First Touch", "Undated", 1, 700), ("Last Touch", "Later id", 1, 700)]
    assert_same_rows(jobs.first_last_touch(spark, export_dir).collect(), expected)


def test_fractional_shares_sum_to_one_attributed_customer(spark, journey):
    export_dir = journey(
        *[make_touch(day, 1, "A", f"2024-03-{day:02}") for day in range(1, 11)]
    )
    assert {
        row.attributed_customers
        for row in jobs.attribution_comparison(spark, export_dir).collect()
    } == {1}


def test_rounded_decay_weights_drop_customers_with_only_old_touches(spark, journey):
    export_dir = journey(make_touch(1, 1, "A", "2024-02-13"))
    assert jobs.time_decay_attribution(spark, export_dir).collect() == [("A", 700.0, 1)]
    assert jobs.time_decay_attribution_1dp(spark, export_dir).collect() == [
        ("A", None, None)
    ]


def test_sentinel_date_does_not_overflow_time_decay(spark, journey):
    export_dir = journey(
        make_touch(1, 1, "A", "2024-03-01"), make_touch(2, 1, "B", "9999-12-31")
    )
    assert_same_rows(
        jobs.time_decay_attribution(spark, export_dir).collect(),
        [("A", 0.0, 0), ("B", 700.0, 1)],
    )


def test_shapley_values_equal_average_marginal_contribution(spark, messy):
    revenue = dict(
        run_reference_sql("customer_ltv", messy)
        .select("customer_id, coalesce(total_revenue, 0)")
        .fetchall()
    )
    conversions = [
        (set(channels), float(revenue[lead_id]))
        for lead_id, channels, converted in build_reference_journeys(messy)
        if converted
    ]
    all_channels = set().union(*(channel_set for channel_set, _ in conversions))

    def compute_coalition_value(coalition):
        return sum(
            amount for channel_set, amount in conversions if channel_set <= coalition
        )

    def compute_shapley_value(channel):
        sizes = range(len(all_channels))
        weighted_contributions = [
            (
                compute_coalition_value({*coalition, channel})
                - compute_coalition_value(set(coalition))
            )
            / math.comb(len(all_channels) - 1, size)
            for size in sizes
            for coalition in combinations(all_channels - {channel}, size)
        ]
        return sum(weighted_contributions) / len(sizes)

    expected = [
        (
            channel,
            sum(channel in channel_set for channel_set, _ in conversions),
            compute_shapley_value(channel),
        )
        for channel in all_channels
    ]
    assert_same_rows(jobs.shapley_attribution(spark, messy).collect(), expected)


def compute_reference_markov_attribution(data_dir: str) -> list[tuple]:
    """Compute Markov attribution by solving one linear system per removed channel."""
    paths = [
        [("start",), *channels, ("won",) if converted else ("lost",)]
        for _, channels, converted in build_reference_journeys(data_dir)
    ]
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    channels = [state for state in outgoing_counts if isinstance(state, str)]

    def compute_conversion_probability(removed_channel):
        states = [
            ("start",),
            *(channel for channel in channels if channel != removed_channel),
        ]
        transition_matrix = np.array(
            [
                [
                    transition_counts[source, target] / outgoing_counts[source]
                    for target in states
                ]
                for source in states
            ]
        )
        direct_conversion_probs = [
            transition_counts[source, ("won",)] / outgoing_counts[source]
            for source in states
        ]
        return np.linalg.solve(
            np.eye(len(states)) - transition_matrix, direct_conversion_probs
        )[0]

    removal_effects = 1 - np.array(
        [compute_conversion_probability(channel) for channel in channels]
    ) / compute_conversion_probability(None)
    shares = removal_effects / removal_effects.sum()
    return list(
        zip(
            channels,
            removal_effects,
            shares,
            shares * sum(path[-1] == ("won",) for path in paths),
        )
    )


def test_markov_removal_effects_match_reference(spark, data_dir):
    assert_same_rows(
        jobs.markov_attribution(spark, data_dir).collect(),
        compute_reference_markov_attribution(data_dir),
    )


def compute_reference_conversion_lift(data_dir: str) -> list[tuple]:
    """Compute conversion lift from a logistic regression with one training example per lead."""
    journeys = build_reference_journeys(data_dir)
    channels = sorted({channel for _, path, _ in journeys for channel in path})
    x = np.array(
        [[channel in path for channel in channels] for _, path, _ in journeys],
        dtype=int,
    )
    labels = np.array([converted for _, _, converted in journeys], dtype=int)
    return list(
        zip(
            channels,
            x.sum(axis=0),
            labels @ x,
            np.exp(fit_logistic_regression(x, labels)[1:]),
        )
    )


def test_conversion_lift_matches_per_lead_reference(spark, data_dir):
    assert_same_rows(
        jobs.channel_conversion_lift(spark, data_dir).collect(),
        compute_reference_conversion_lift(data_dir),
        tolerance=1e-6,
    )


def test_markov_and_lift_match_reference_with_hundreds_of_channels(spark, export):
    rng = random.Random(0)
    channel_ids = rng.choices(
        range(260), weights=[200] * 5 + [1] * 255, k=3_000
    ) + list(range(260))
    touches = [
        make_touch(i, rng.randrange(900), f"Campaign {channel_id}", "2024-03-01")
        for i, channel_id in enumerate(channel_ids)
    ]
    export_dir = export(
        customers=[make_customer(customer_id) for customer_id in range(0, 900, 3)],
        marketing_touchpoints=touches,
    )
    assert_same_rows(
        jobs.markov_attribution(spark, export_dir).collect(),
        compute_reference_markov_attribution(export_dir),
    )
    assert_same_rows(
        jobs.channel_conversion_lift(spark, export_dir).collect(),
        compute_reference_conversion_lift(export_dir),
        tolerance=1e-6,
    )


def test_channel_effects_are_null_without_conversions(spark, export):
    export_dir = export(
        marketing_touchpoints=[
            make_touch(1, 1, "A", "2024-03-01"),
            make_touch(2, 2, "B", None),
        ]
    )
    assert collect_by_key(jobs.markov_attribution(spark, export_dir), "channel")[
        "A"
    ] == ("A", None, None, None)
    assert collect_by_key(jobs.channel_conversion_lift(spark, export_dir), "channel")[
        "A"
    ] == ("A", 1, 0, None)
