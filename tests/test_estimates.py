"""Tests comparing sketches, bootstrap intervals and forecasts with brute-force reference results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from numpy.testing import assert_allclose

from subtide.plans.billing import jobs as billing
from subtide.plans.economics import jobs as economics
from subtide.plans.economics.scorecard import (
    build_acquisition_sketches,
    rollup_sketches,
)
from subtide.sources.crm import Crm
from subtide.sources.schemas import SUBSCRIPTIONS
from subtide.storage.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    index_by_customer,
    collect_by_key,
    run_reference_sql,
)
from tests.support.models import standardise
from tests.support.tables import make_customer, make_payment, read_rows, make_touch

ROLLUP_KEY = ("all_channels", "all_months", "channel", "acquisition_month")


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def assert_rollup_is_close(rollup_df, input_dir):
    expected = run_reference_sql("exact_cac_rollup", input_dir)
    rows = collect_by_key(rollup_df, *ROLLUP_KEY)
    assert len(rows) == len(expected)
    for *key, spend, customer_count in expected.fetchall():
        row = rows[tuple(key)]
        assert row.total_spend == spend and is_close_count(
            row.approx_customers, customer_count
        )
        assert row.approx_cac == (
            None
            if spend is None
            else pytest.approx(float(spend) / row.approx_customers)
        )


def test_cac_rollup_approximates_distinct_customer_counts(spark, data_dir):
    assert_rollup_is_close(economics.approx_cac_rollup(spark, data_dir), data_dir)


def test_rollup_merges_stored_sketches_from_multiple_runs(spark, sample, output_dir):
    crm = Crm(spark, sample)
    warehouse = Warehouse(spark, output_dir)
    for period_filter in ("recorded_at < '2023-10-01'", "recorded_at >= '2023-10-01'"):
        warehouse.append(
            "summaries",
            build_acquisition_sketches(
                crm.touches.filter(period_filter), crm.customers
            ),
        )
    assert_rollup_is_close(rollup_sketches(warehouse.read("summaries")), sample)


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    customer_ltv = run_reference_sql("customer_ltv", data_dir).filter(
        "total_revenue IS NOT NULL"
    )
    revenue_by_tier = dict(
        customer_ltv.aggregate("plan_tier, list(total_revenue::DOUBLE)").fetchall()
    )
    rows = collect_by_key(
        economics.approx_ltv_quantiles(spark, data_dir), "plan_tier", "percentile"
    )
    assert set(rows) == {
        (tier, percentile)
        for tier in revenue_by_tier
        for percentile in (10, 25, 50, 75, 90, 99)
    }
    for (tier, percentile), row in rows.items():
        revenue = np.array(revenue_by_tier[tier])
        assert row.customer_count == len(revenue)
        assert (revenue < row.approx_ltv).sum() <= (percentile / 100 + 0.001) * len(
            revenue
        ) + 1
        assert (revenue <= row.approx_ltv).sum() >= (percentile / 100 - 0.001) * len(
            revenue
        ) - 1


def test_rolling_revenue_is_exact_and_payer_count_is_within_tolerance(spark, data_dir):
    expected = run_reference_sql("exact_rolling_payers", data_dir)
    rows = collect_by_key(billing.approx_rolling_payers(spark, data_dir), "report_date")
    assert len(rows) == 547
    for day, revenue, payer_count in expected.fetchall():
        assert rows[day].revenue == revenue and is_close_count(
            rows[day].approx_payers, payer_count
        )


def test_ratio_intervals_match_customer_level_bootstrap(spark, data_dir):
    channel_groups = (
        run_reference_sql("paying_channel_members", data_dir).df().groupby("channel")
    )
    rows = collect_by_key(economics.ltv_cac_ratio_intervals(spark, data_dir), "channel")
    rng = np.random.default_rng(0)
    assert len(rows) == len(channel_groups)
    for channel, customers in channel_groups:
        size, row = len(customers), rows[channel]
        weights = np.vstack(
            [np.ones(size), rng.multinomial(size, np.full(size, 1 / size), 5_000)]
        )
        spend, touches, touch_value = (
            weights @ customers[["spend", "touches", "touch_value"]].to_numpy(float)
        ).T
        observed, *resampled = np.divide(
            touch_value / touches * size,
            spend,
            out=np.zeros(len(weights)),
            where=spend > 0,
        )
        assert (row.customer_count, row.ltv_cac_ratio) == (
            size,
            pytest.approx(observed),
        )
        if size < 30:
            assert row.ratio_low is None and row.ratio_high is None
        else:
            assert (
                np.percentile(resampled, 1)
                <= row.ratio_low
                <= np.percentile(resampled, 10)
            )
            assert (
                np.percentile(resampled, 90)
                <= row.ratio_high
                <= np.percentile(resampled, 99)
            )


def test_identical_customers_produce_zero_width_interval(spark, export):
    input_dir = export(
        customers=[make_customer(i) for i in range(30)],
        marketing_touchpoints=[
            make_touch(i, i, "Search", "2024-01-01", 25) for i in range(30)
        ],
        revenue_events=[make_payment(i, i, "2024-02-01", 100) for i in range(30)],
    )
    assert economics.ltv_cac_ratio_intervals(spark, input_dir).collect() == [
        ("Search", 30, 4.0, 4.0, 4.0)
    ]


def test_first_year_prediction_matches_closed_form_ridge_regression(spark, data_dir):
    expected = (
        run_reference_sql("early_revenue", data_dir)
        .df()
        .set_index("customer_id")
        .sort_index()
    )
    x = expected[["early_revenue", "early_count"]].to_numpy(float)
    train_mask = expected.year_revenue.notna()
    scaled = standardise(x, x[train_mask])
    target = expected.year_revenue[train_mask]
    weights = np.linalg.solve(
        scaled[train_mask].T @ scaled[train_mask] + np.eye(2),
        scaled[train_mask].T @ target,
    )

    result = index_by_customer(economics.ltv_prediction(spark, data_dir))
    assert result.index.equals(expected.index)
    assert_allclose(
        result.astype(float),
        expected.assign(predicted=target.mean() + scaled @ weights),
        atol=1e-6,
    )


def test_prediction_is_null_when_no_customer_has_a_full_year_of_history(spark, export):
    input_dir = export(
        customers=[make_customer(1, "2024-01-15")],
        revenue_events=[make_payment(1, 1, "2024-01-15", 49)],
    )
    assert economics.ltv_prediction(spark, input_dir).collect() == [
        (1, 49, 1, None, None)
    ]


def month_end_states(rows: list[dict]) -> list[str]:
    """Return a customer's subscription state at each month end, from their first event through June 2024."""
    rows = sorted(rows, key=lambda row: (row["event_date"], row["subscription_id"]))
    days = [
        rows[0]["event_date"] + timedelta(offset)
        for offset in range((date(2024, 7, 1) - rows[0]["event_date"]).days)
    ]
    latest_rows = [
        [row for row in rows if row["event_date"] <= day][-1]
        for day in days
        if (day + timedelta(1)).day == 1
    ]
    tiers = [
        (
            row["plan_tier"]
            if row["plan_tier"] in ("Starter", "Growth", "Enterprise")
            else "Other"
        )
        for row in latest_rows
    ]
    return [
        "Cancelled" if row["event_type"] == "cancellation" else tier
        for row, tier in zip(latest_rows, tiers)
    ]


def test_forecast_applies_observed_transition_probabilities(spark, data_dir):
    events_by_customer = defaultdict(list)
    for row in read_rows(data_dir, SUBSCRIPTIONS):
        if row["customer_id"] is not None and row["event_date"] is not None:
            events_by_customer[row["customer_id"]].append(row)
    histories = [
        history
        for history in map(month_end_states, events_by_customer.values())
        if history
    ]
    transition_counts = Counter(
        transition for history in histories for transition in pairwise(history)
    )
    states = ("Starter", "Growth", "Enterprise", "Other", "Cancelled")

    def transition_probability(source, target):
        outgoing_count = sum(transition_counts[source, other] for other in states)
        return (
            transition_counts[source, target] / outgoing_count
            if outgoing_count
            else float(source == target)
        )

    mix, expected = Counter(history[-1] for history in histories), []
    for months_ahead in range(13):
        expected += [(months_ahead, state, float(mix[state])) for state in states]
        mix = {
            target: sum(
                mix[source] * transition_probability(source, target)
                for source in states
            )
            for target in states
        }
    assert_same_rows(billing.plan_mix_forecast(spark, data_dir).collect(), expected)
