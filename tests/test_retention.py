"""Tests for retention jobs on small, hand-checkable datasets."""

from datetime import date

import pytest

from subtide.plans.retention import jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import make_customer, make_subscription


def test_tenure_counts_month_boundaries_rather_than_elapsed_months(spark, export):
    one_day_customer = make_customer(1, "2024-05-31", churn="2024-06-01")
    thirty_day_customer = make_customer(2, "2024-05-01", churn="2024-05-31")
    heatmap = jobs.cohort_retention_heatmap(
        spark, export(customers=[one_day_customer, thirty_day_customer])
    ).first()
    assert (heatmap.cohort_month, heatmap.m0, heatmap.m1, heatmap.m2) == (
        date(2024, 5, 1),
        100,
        50,
        0,
    )


@pytest.mark.parametrize(
    ("as_of", "reached"), [(date(2024, 6, 30), 2), (date(2025, 1, 1), 4)]
)
def test_only_milestones_reached_by_as_of_date_are_counted(
    spark, export, as_of, reached
):
    cohort = jobs.cohort_retention_milestones(
        spark, export(customers=[make_customer(1, "2024-01-15")]), as_of
    ).first()
    assert list(cohort[3:]) == [100] * reached + [0] * (4 - reached)


def test_acceleration_skips_months_without_churn(spark, export):
    churn_dates = ["2024-02-01", "2024-05-01", "2024-05-31"]
    input_dir = export(
        customers=[make_customer(i, churn=day) for i, day in enumerate(churn_dates)]
    )
    expected = [
        (date(2024, 2, 1), "Growth", 1, None, None),
        (date(2024, 5, 1), "Growth", 2, 1, 1),
    ]
    assert_same_rows(jobs.churn_acceleration(spark, input_dir).collect(), expected)


def test_survival_curve_does_not_count_censored_customers_as_churned(spark, export):
    customers = [
        make_customer(1, "2024-01-01", churn="2024-01-11"),
        make_customer(2, "2024-06-10"),
        make_customer(3, "2024-01-01", churn="2024-01-31"),
        make_customer(4, "2024-01-01"),
    ]
    curve_df = jobs.retention_survival_curve(spark, export(customers=customers))
    assert_same_rows(
        curve_df.collect(), [("Growth", 10, 4, 1, 0.75), ("Growth", 30, 2, 1, 0.375)]
    )


def test_cancellation_counts_for_every_plan_change_in_preceding_90_days(spark, export):
    change_dates = ["2023-12-31", "2024-01-01", "2024-03-31"]
    downgrades = [
        make_subscription(i, 1, day, 49, "downgrade")
        for i, day in enumerate(change_dates)
    ]
    input_dir = export(
        subscriptions=[
            *downgrades,
            make_subscription(9, 1, "2024-03-31", 0, "cancellation"),
        ]
    )
    assert jobs.churn_after_plan_change(spark, input_dir).collect() == [
        ("downgrade", "Growth", 3, 2, 200 / 3, 45)
    ]
