"""Tests for erasing deleted accounts and for the key constraints between risk scores and customers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from subtide.plans.churn import jobs as churn
from subtide.plans.loading import jobs
from subtide.storage.keys import KeyViolation
from subtide.storage.manifests import ManifestSeries
from subtide.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.stops import stop_at
from tests.support.tables import (
    make_customer,
    make_payment,
    make_subscription,
    make_touch,
    update,
)

ERASED_CUSTOMER_IDS = {1, 9}
EXPECTED_ERASURE_REPORT = [
    ("customers", 3, 2, 1, None),
    ("churn_risk_scores", 3, 2, 1, None),
    ("subscriptions", 1, 0, 1, None),
    ("marketing_touchpoints", 2, 2, 0, 20),
    ("revenue_events", 5, 2, 2, 200),
]


@pytest.fixture
def accounts(export):
    """Account 1 is deleted, 2 is deleted and reinserted, 3 is only updated, and 9 is deleted but has no customer row."""
    return export(
        customers=[
            make_customer(1),
            make_customer(2, churn="2024-03-01"),
            make_customer(3),
        ],
        subscriptions=[make_subscription(1, 1, "2024-01-15", 50)],
        marketing_touchpoints=[
            make_touch(1, None, "Fair", None),
            make_touch(2, 2, "Fair", None),
        ],
        revenue_events=[
            make_payment(event_id, customer_id, None)
            for event_id, customer_id in [(1, 1), (1, 1), (2, 2), (3, 9), (4, None)]
        ],
        customer_updates=[
            update(1, 1, "2024-07-05", "delete"),
            update(2, 1, "2024-07-01"),
            update(3, 2, "2024-07-01", "delete"),
            update(4, 2, "2024-07-01", "insert"),
            update(5, 3, "2024-07-01", tier="Starter"),
            update(6, 9, "2024-07-01", "delete"),
        ],
    )


def find_folders_with_erased_rows(root: str) -> set[str]:
    files = [
        file
        for file in Path(root).rglob("*.parquet")
        if "customer_id" in pq.read_schema(file).names
    ]
    return {
        f"file:{file.parent}"
        for file in files
        if ERASED_CUSTOMER_IDS & set(pq.read_table(file)["customer_id"].to_pylist())
    }


def test_erasure_purges_rows_from_all_files_and_is_idempotent(
    spark, accounts, output_dir
):
    assert_same_rows(
        jobs.customer_erasure(spark, accounts, output_dir).collect(),
        EXPECTED_ERASURE_REPORT,
    )
    assert find_folders_with_erased_rows(output_dir) == set()
    first_snapshot = Warehouse(spark, output_dir)
    assert {row.plan_tier for row in first_snapshot.read("customers").collect()} == {
        "Growth"
    }

    rerun_df = jobs.customer_erasure(spark, accounts, output_dir)
    assert_same_rows(
        rerun_df.collect(),
        [
            (name, rows_after, rows_after, 0, amount)
            for name, _, rows_after, _, amount in EXPECTED_ERASURE_REPORT
        ],
    )
    second_snapshot = Warehouse(spark, output_dir)
    assert all(
        second_snapshot.folders(name) == first_snapshot.folders(name)
        for name in second_snapshot.table_names()
    )


@pytest.mark.parametrize("is_committed", [False, True])
def test_interrupted_erasure_is_atomic(spark, accounts, output_dir, is_committed):
    with stop_at(ManifestSeries, "create", after=is_committed):
        jobs.customer_erasure(spark, accounts, output_dir)
    assert bool(Warehouse(spark, output_dir).table_names()) == is_committed
    assert find_folders_with_erased_rows(output_dir) == set()
    report_df = jobs.customer_erasure(spark, accounts, output_dir).select(
        "table_name", "rows_after", "money_after"
    )
    assert_same_rows(
        report_df.collect(),
        [
            (name, rows_after, amount)
            for name, _, rows_after, _, amount in EXPECTED_ERASURE_REPORT
        ],
    )


def test_commit_enforces_risk_score_key_constraints(
    spark, accounts, export, output_dir
):
    jobs.customer_erasure(spark, accounts, output_dir)
    with pytest.raises(KeyViolation, match="customer_id 1 breaks the foreign key"):
        churn.write_risk_scores(spark, accounts, output_dir)
    with pytest.raises(KeyViolation, match="customer_id 3 breaks the foreign key"):
        jobs.crm_load(spark, export(customers=[make_customer(2)]), output_dir)
    warehouse = Warehouse(spark, output_dir)
    scores_df = warehouse.read("churn_risk_scores")
    with pytest.raises(KeyViolation, match="primary key"):
        warehouse.publish("churn_risk_scores", scores_df.union(scores_df))
    assert Warehouse(spark, output_dir).version == 1
