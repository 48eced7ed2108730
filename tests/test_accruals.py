"""Tests for receivables aging and deferred revenue against hand-calculated results."""

from datetime import date

from subtide.plans.billing import jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import make_customer, make_payment, make_subscription


def test_payments_are_applied_to_oldest_bills_first(spark, export):
    # Bills are due 120, 90, 60 and 30 days before the end of June; the second due date has two MRR changes.
    export_dir = export(
        customers=[
            make_customer(customer_id, "2024-03-02") for customer_id in (1, 2, 3)
        ],
        subscriptions=[
            *[
                make_subscription(customer_id, customer_id, "2024-03-02", 100)
                for customer_id in (1, 2, 3)
            ],
            make_subscription(5, 1, "2024-04-01", 200),
            make_subscription(4, 1, "2024-04-01", 999),
            make_subscription(6, 1, "2024-05-01", None),
            make_subscription(7, 2, "2024-05-01", -5),
        ],
        revenue_events=[
            *[make_payment(1, 1, "2024-06-30", 150)] * 2,
            make_payment(2, 1, "2024-07-01"),
            make_payment(3, 1, None),
            make_payment(4, 2, "2024-03-02", 250),
            make_payment(5, 3, "2024-03-02", -40, "refund"),
        ],
    )
    expected = [
        (1, 700, 150, 200, 200, 150, 0, date(2024, 4, 1), 0),
        (2, 200, 250, 0, 0, 0, 0, None, 50),
        (3, 400, -40, 100, 100, 100, 100, date(2024, 3, 2), 0),
    ]
    assert_same_rows(jobs.receivables_aging(spark, export_dir).collect(), expected)


def test_bill_due_on_as_of_date_counts_only_if_service_is_known_to_continue(
    spark, export
):
    export_dir = export(
        customers=[
            make_customer(1, "2024-06-30", churn="2024-12-01"),
            make_customer(2, "2024-06-30"),
        ],
        subscriptions=[
            make_subscription(customer_id, customer_id, "2024-06-30", 10)
            for customer_id in (1, 2)
        ],
    )
    assert jobs.receivables_aging(spark, export_dir).collect() == [
        (1, 10, 0, 10, 0, 0, 0, date(2024, 6, 30), 0)
    ]


def test_recognises_payment_across_three_months_and_refund_immediately(spark, export):
    export_dir = export(
        customers=[make_customer(1)],
        revenue_events=[
            *[make_payment(1, 1, "2023-01-31", 300)] * 2,
            make_payment(2, 1, "2023-05-10", -50, "refund"),
            make_payment(3, 9, "2023-05-01", 90),
            make_payment(4, 1, "2023-05-11"),
        ],
    )
    expected = [
        (date(2023, 1, 1), "Growth", 300, 10.0, 290.0),
        (date(2023, 2, 1), "Growth", 0, 280.0, 10.0),
        (date(2023, 3, 1), "Growth", 0, 10.0, 0.0),
        (date(2023, 4, 1), "Growth", 0, 0.0, 0.0),
        (date(2023, 5, 1), "Growth", -50, -50.0, 0.0),
        (date(2023, 5, 1), None, 90, 30.0, 60.0),
    ]
    assert_same_rows(
        jobs.revenue_recognition(spark, export_dir, date(2023, 5, 10)).collect(),
        expected,
    )


def test_service_days_is_configurable(spark, export):
    export_dir = export(revenue_events=[make_payment(1, 1, "2024-06-21", 365)])
    result_df = jobs.revenue_recognition(spark, export_dir, service_days=365)
    assert result_df.collect() == [(date(2024, 6, 1), None, 365, 10.0, 355.0)]
