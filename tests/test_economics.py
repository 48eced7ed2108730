"""Tests for channel health status and budget allocation against hand-calculated results."""

from decimal import Decimal

import pytest

from subtide.plans.economics import jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import make_customer, make_payment, make_touch


@pytest.fixture
def channels(export):
    """Return a factory that exports one acquired customer per named channel, given its (cost, revenue) pair."""

    def write_channel_export(**channel_metrics):
        rows = [
            (i, name, *metrics)
            for i, (name, metrics) in enumerate(channel_metrics.items())
        ]
        return export(
            customers=[make_customer(i) for i, *_ in rows],
            marketing_touchpoints=[
                make_touch(i, i, name, None, cost) for i, name, cost, _ in rows
            ],
            revenue_events=[
                make_payment(i, i, None, revenue) for i, _, _, revenue in rows
            ],
        )

    return write_channel_export


def get_spend_changes(allocation_df) -> dict[str, Decimal]:
    return dict(allocation_df.select("channel", "spend_change").collect())


def test_health_status_at_threshold_boundaries(spark, channels):
    export_dir = channels(
        three=("0.1", "0.3"),
        under=(100, "299.99"),
        one=(7, 7),
        loss=(7, "6.99"),
        free=(0, 9),
        unpaid=(7, None),
    )
    assert_same_rows(
        jobs.unit_economics_by_channel(spark, export_dir)
        .select("channel", "ltv_cac_ratio", "health_status")
        .collect(),
        [
            ("three", 3.0, "Healthy"),
            ("under", 2.9999, "Warning"),
            ("one", 1.0, "Warning"),
            ("loss", 6.99 / 7, "Unhealthy"),
            ("free", 0.0, "Unhealthy"),
            ("unpaid", None, "Unhealthy"),
        ],
    )


def test_ltv_is_touch_weighted_and_tier_slice_excludes_unconverted_leads(spark, export):
    export_dir = export(
        customers=[make_customer(1), make_customer(2)],
        marketing_touchpoints=[
            make_touch(i, customer_id, "Search", None, 30)
            for i, customer_id in enumerate([1, 1, 1, 2, 99])
        ],
        revenue_events=[make_payment(1, 1, None, 100), make_payment(2, 2, None, 500)],
    )
    assert jobs.unit_economics_by_channel(spark, export_dir).first()[1:5] == (
        150,
        3,
        50,
        200,
    )
    assert jobs.plan_tier_slice(spark, export_dir, "Growth").first()[2:6] == (
        120,
        2,
        60,
        200,
    )


def test_allocation_increases_best_channel_first(spark, channels):
    export_dir = channels(
        poor=(100, 10), fair=(100, 200), good=(100, 400), best=(100, 900), free=(0, 50)
    )
    allocation_df = jobs.channel_budget_allocation(spark, export_dir)
    assert get_spend_changes(allocation_df) == {
        "poor": -50,
        "fair": -20,
        "good": 20,
        "best": 50,
        "free": 0,
    }
    assert sum(
        row.expected_value_change for row in allocation_df.collect()
    ) == pytest.approx(-5 - 40 + 80 + 450)


def test_allocation_cuts_worst_channel_first_and_only_by_amount_reallocated(
    spark, channels
):
    export_dir = channels(poor=(100, 10), fair=(100, 200), best=(100, 900))
    allocation_df = jobs.channel_budget_allocation(spark, export_dir, max_growth=0.3)
    assert get_spend_changes(allocation_df) == {"poor": -30, "fair": 0, "best": 30}


def test_allocation_preserves_total_spend_and_never_reduces_expected_value(
    spark, data_dir
):
    rows = jobs.channel_budget_allocation(spark, data_dir).collect()
    assert sum(row.recommended_spend for row in rows) == sum(
        row.current_spend for row in rows
    )
    assert sum(row.expected_value_change for row in rows) >= 0
