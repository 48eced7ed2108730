"""Tests for risk bands, risk reasons, revenue at risk, feature drift and band migration on small, hand-checkable datasets."""

import math
from datetime import date, timedelta

import pytest

from subtide.plans.churn import jobs
from subtide.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import make_customer, make_payment, make_subscription

TODAY = date(2024, 6, 30)

# Log odds = 0.01 * revenue; all other weights are zero.
REVENUE_ONLY_WEIGHTS = (0, 0, 0, 0, 0, 0.01, 0)

# Revenue that produces each band boundary score, e.g. -82 gives 1 / (1 + e^0.82) = 0.306.
REVENUE_FOR_SCORE = {0: -900, 30: -82, 31: -78, 60: 42, 61: 46, 100: 5_000}


@pytest.fixture
def on_the_edges(export):
    """Export one customer per boundary score in `REVENUE_FOR_SCORE`, using the score as the customer ID."""
    payments = [
        make_payment(score, score, "2024-02-01", amount)
        for score, amount in REVENUE_FOR_SCORE.items()
    ]
    return export(
        customers=[make_customer(score) for score in REVENUE_FOR_SCORE],
        revenue_events=payments,
    )


def test_fixed_weights_determine_scores_and_bands(spark, on_the_edges):
    scores_df = jobs.churn_rescore_fixed_model(
        spark, on_the_edges, weights=REVENUE_ONLY_WEIGHTS
    )
    bands = ["Low", "Low", "Medium", "Medium", "High", "High"]
    expected = [
        (score, 1 / (1 + math.exp(-revenue / 100)), score, band, TODAY)
        for (score, revenue), band in zip(REVENUE_FOR_SCORE.items(), bands)
    ]
    assert_same_rows(scores_df.collect(), expected)


@pytest.mark.parametrize(
    ("limits", "bands"),
    [
        ((30, 60), "Low Low Medium Medium High High"),
        ((0, 61), "Low Medium Medium Medium Medium High"),
        ((31, 31), "Low Low Low High High High"),
    ],
)
def test_score_at_threshold_falls_in_lower_band(spark, on_the_edges, limits, bands):
    bands_df = jobs.risk_band(
        spark, on_the_edges, weights=REVENUE_ONLY_WEIGHTS, limits=limits
    )
    assert_same_rows(
        bands_df.collect(),
        [(score, band, 1) for score, band in zip(REVENUE_FOR_SCORE, bands.split())],
    )


@pytest.mark.parametrize(
    "options", [{"limits": (60, 30)}, {"limits": (30,)}, {"weights": (1.0, 2.0)}]
)
def test_invalid_limits_and_weights_are_rejected(spark, empty, options):
    with pytest.raises(ValueError, match="expected"):
        jobs.risk_band(spark, empty, **options)


def test_top_risk_reason_is_largest_contribution_relative_to_active_customer_mean(
    spark, export
):
    days_since_payment = {1: 90, 2: 0, 3: 0, 4: 150}
    input_dir = export(
        customers=[
            make_customer(1),
            make_customer(2),
            make_customer(3),
            make_customer(4, churn="2024-03-01"),
        ],
        subscriptions=[
            make_subscription(i, 2, "2024-02-01", 49, "downgrade") for i in range(3)
        ],
        revenue_events=[
            make_payment(customer_id, customer_id, TODAY - timedelta(days))
            for customer_id, days in days_since_payment.items()
        ],
    )
    # Log odds = -2 + plan_change_count + 0.02 * days_since_last_payment.
    reasons_df = jobs.churn_risk_reasons(
        spark, input_dir, weights=(-2, 0, 0, 1, 0, 0, 0.02)
    )
    expected = [
        (1, 45, "Medium", "days_since_last_payment", 90.0, 30.0, 1.2),
        (2, 73, "High", "plan_change_count", 3.0, 1.0, 2.0),
    ]
    assert_same_rows(reasons_df.collect(), expected)


def test_revenue_at_risk_weights_current_mrr_by_churn_probability(spark, export):
    input_dir = export(
        customers=[
            make_customer(1),
            make_customer(2),
            make_customer(3, tier="Enterprise"),
            make_customer(4, churn="2024-03-01"),
        ],
        subscriptions=[
            make_subscription(1, 1, "2024-01-15", 100),
            make_subscription(2, 1, "2024-05-01", 160, "upgrade"),
            make_subscription(3, 1, "2024-07-01", 999, "upgrade"),
            make_subscription(4, 3, "2024-01-15", 400),
            make_subscription(5, 4, "2024-01-15", 70),
        ],
    )
    # Churn odds are 1:1 for Growth and 3:1 for Enterprise.
    weights = (-2 * math.log(3), 0, math.log(3), 0, 0, 0, 0)
    expected = [
        ("Growth", "Medium", 2, 160, 80.0),
        ("Enterprise", "High", 1, 400, 300.0),
    ]
    assert_same_rows(
        jobs.revenue_at_risk(spark, input_dir, weights=weights).collect(), expected
    )


def test_drift_is_zero_for_stable_feature_and_major_for_shifted_feature(spark, export):
    input_dir = export(
        customers=[make_customer(i, "2023-12-30") for i in range(4)],
        subscriptions=[make_subscription(i, i, "2023-12-30", 49) for i in range(4)],
    )
    drift = collect_by_key(jobs.churn_feature_drift(spark, input_dir), "predictor")
    assert drift["plan_numeric"][1:] == (2.0, 2.0, 0.0, "none")
    # With additive smoothing of 0.5 per bin, the proportions shift from (0.9, 0.1) to (0.1, 0.9).
    assert drift["tenure_months"][1:] == (
        0.0,
        3.0,
        pytest.approx(2 * 0.8 * math.log(9)),
        "major",
    )


def test_rescoring_overwrites_only_the_rescored_date(spark, on_the_edges, output_dir):
    migration_df = jobs.risk_band_migration(
        spark, on_the_edges, output_dir, weights=REVENUE_ONLY_WEIGHTS
    )
    assert_same_rows(
        migration_df.collect(),
        [(band, band, 2, 0.0) for band in ("Low", "Medium", "High")],
    )

    jobs.risk_band_migration(
        spark, on_the_edges, output_dir, TODAY, date(2024, 7, 31), weights=(0,) * 7
    )
    history_df = (
        Warehouse(spark, output_dir)
        .read(jobs.SCORE_HISTORY)
        .selectExpr("month(scored_date)", "churn_risk_score")
    )
    assert_same_rows(
        history_df.collect(),
        [(3, score) for score in REVENUE_FOR_SCORE] + [(6, 50), (7, 50)] * 6,
    )
