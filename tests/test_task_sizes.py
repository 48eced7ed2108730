"""Task count scales with input size while rows per task stay bounded. All accounts and payments are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from subtide.operators import skew
from subtide.plans.billing import accruals, bills

ROWS_PER_TASK = 1_000
NUM_ACCOUNTS = 10_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that uses shuffle joins to simulate large tables but still coalesces small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def customers(large):
    return large.range(NUM_ACCOUNTS).selectExpr(
        "id AS customer_id",
        "DATE '2024-05-01' AS signup_date",
        "date(NULL) AS churn_date",
        "'Growth' AS plan_tier",
    )


@pytest.fixture
def revenue(large):
    """Return two payments per account, both on its signup date."""
    return large.range(2 * NUM_ACCOUNTS).selectExpr(
        "id AS event_id",
        "id div 2 AS customer_id",
        "DATE '2024-05-01' AS event_date",
        "cast(30 AS decimal(10,2)) AS amount",
        "'payment' AS event_type",
    )


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_reconciliation_bounds_payments_per_task(customers, revenue):
    reconciled_df = bills.reconcile_payments(customers, revenue)
    assert (
        2 * get_max_partition_size(reconciled_df.filter("periods_paid_twice = 1"))
        < 1.25 * ROWS_PER_TASK
    )
    assert sorted(reconciled_df.collect()) == [
        (i, 2, 1, 1, 1, date(2024, 5, 31), 0) for i in range(NUM_ACCOUNTS)
    ]


def test_detects_more_hot_keys_with_more_shuffle_partitions(spark):
    df = spark.range(150_000).selectExpr("id % 100 AS key")
    assert skew.find_hot_keys(df, ["key"]).count() == 64
    assert skew.find_hot_keys(df, ["key"], min_partitions=20).count() == 100


def test_revenue_recognition_task_count_scales_with_payments(spark, customers, revenue):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "recognition")
    try:
        monthly_rows = sorted(
            accruals.compute_revenue_recognition(customers, revenue).collect()
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup("recognition")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    max_stage_tasks = max(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    assert max_stage_tasks >= 2 * NUM_ACCOUNTS / ROWS_PER_TASK
    assert monthly_rows == [
        (date(2024, 5, 1), "Growth", 600_000, 600_000, 0),
        (date(2024, 6, 1), "Growth", 0, 0, 0),
    ]
