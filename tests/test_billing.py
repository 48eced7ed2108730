"""Tests for recurring revenue and billing against hand-calculated results for individual customers."""

from datetime import date

from subtide.plans.billing import jobs
from tests.support.compare import collect_by_key
from tests.support.tables import make_customer, make_payment, make_subscription


def test_mrr_waterfall_classifies_every_movement_type(spark, export):
    mrr_by_date = {
        "2024-01-10": 100,
        "2024-02-10": 150,
        "2024-03-10": 120,
        "2024-04-10": 0,
        "2024-06-10": 80,
    }
    export_dir = export(
        subscriptions=[
            make_subscription(i, 1, *change)
            for i, change in enumerate(mrr_by_date.items())
        ]
    )
    assert [
        row[1:] for row in sorted(jobs.mrr_waterfall(spark, export_dir).collect())
    ] == [
        (0, 100, 0, 0, 0, 0, 100),
        (100, 0, 0, 50, 0, 0, 150),
        (150, 0, 0, 0, -30, 0, 120),
        (120, 0, 0, 0, 0, -120, 0),
        (0, 0, 0, 0, 0, 0, 0),
        (0, 0, 80, 0, 0, 0, 80),
    ]


def test_gross_retention_ignores_expansion(spark, export):
    subscriptions = [
        make_subscription(1, 1, "2024-05-10", 100),
        make_subscription(2, 1, "2024-06-10", 150, "upgrade"),
    ]
    retention_df = jobs.net_revenue_retention(
        spark,
        export(customers=[make_customer(1, "2024-05-10")], subscriptions=subscriptions),
    )
    assert collect_by_key(retention_df, "months_since_signup")[1][-2:] == (150, 100)


def test_no_bill_is_due_on_service_end_date(spark, export):
    export_dir = export(
        customers=[
            make_customer(1, "2024-01-01", churn="2024-01-31"),
            make_customer(2, "2024-06-30"),
        ]
    )
    assert jobs.billing_schedule(spark, export_dir).collect() == [
        (1, 1, date(2024, 1, 1))
    ]


def test_reconciliation_detects_unpaid_periods_double_charges_and_unmatched_payments(
    spark, export
):
    payment_dates = ["2024-01-01", "2024-01-30", "2024-04-15", "2023-12-31", None]
    payments = [
        make_payment(event_id, 1, payment_date)
        for event_id, payment_date in enumerate(payment_dates)
    ]
    export_dir = export(
        customers=[make_customer(1, "2024-01-01")],
        revenue_events=[*payments, payments[2]],
    )
    assert jobs.billing_reconciliation(spark, export_dir).first().asDict() == {
        "customer_id": 1,
        "periods_due": 7,
        "periods_unpaid": 5,
        "periods_paid_twice": 1,
        "longest_unpaid_run": 3,
        "first_unpaid_date": date(2024, 1, 31),
        "stray_payments": 2,
    }


def test_payment_variance_uses_latest_same_day_mrr_change(spark, export):
    export_dir = export(
        subscriptions=[
            make_subscription(1, 1, "2024-01-10", 49),
            make_subscription(2, 1, "2024-01-10", 100),
        ],
        revenue_events=[
            make_payment(1, 1, "2024-01-09", 100),
            make_payment(2, 1, "2024-01-10", 100),
        ],
    )
    assert set(
        collect_by_key(jobs.payment_mrr_variance(spark, export_dir), "outcome")
    ) == {"no_subscription", "exact"}
