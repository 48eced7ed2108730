"""Streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import monotonic, sleep

import pytest

from subtide.catalog import discover_jobs as all_jobs
from subtide.sources.schemas import (
    CUSTOMER_UPDATES,
    LOGS,
    REVENUE,
    SUBSCRIPTIONS,
    TOUCHES,
)
from subtide.storage.warehouse import Warehouse
from subtide.streaming import jobs, marketing, payments
from tests.support.compare import assert_matches_reference_sql, collect_by_key
from tests.support.stops import stop_at
from tests.support.tables import (
    add_file,
    make_customer,
    make_messy_tables,
    make_payment,
    make_subscription,
    make_touch,
    update,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if job.__module__ == jobs.__name__
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_reference_after_out_of_order_batches_and_restarts(
    spark, messy, export, output_dir, name
):
    tables = make_messy_tables()
    streamed_tables = (*LOGS, CUSTOMER_UPDATES)
    input_dir = export(
        **tables | {table.name: tables[table.name][::3] for table in streamed_tables}
    )
    for table in streamed_tables:
        add_file(input_dir, table, tables[table.name][1::3])
        add_file(input_dir, table, tables[table.name][2::3])

    # Fail after a commit (tables ahead of Spark's checkpoint), then before one (batch written but uncommitted).
    for after_commit in (True, False):
        with stop_at(
            Warehouse,
            "commit",
            after=after_commit,
            only_if=lambda warehouse: warehouse.notes.get("stream_batches"),
        ):
            STREAMING_JOBS[name](spark, input_dir, output_dir, max_files=1)
    assert_matches_reference_sql(
        STREAMING_JOBS[name](spark, input_dir, output_dir, max_files=1), name, messy
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_date_partitioned_logs_match_unpartitioned_results(spark, partitioned, name):
    partitioned_dir, unpartitioned_dir = partitioned
    assert_matches_reference_sql(
        STREAMING_JOBS[name](spark, partitioned_dir), name, unpartitioned_dir
    )


def test_deduplicates_events_across_runs(spark, export, output_dir):
    events = [make_payment(1, 1, "2024-01-10", 49), make_payment(2, None, "2024-01-10")]
    input_dir = export(customers=[make_customer(1)], revenue_events=events)
    jobs.stream_revenue_ingest(spark, input_dir, output_dir)
    add_file(input_dir, REVENUE, events)
    assert jobs.stream_revenue_ingest(spark, input_dir, output_dir).collect() == [
        (date(2024, 1, 10), "Growth", 1, 49)
    ]
    assert [
        row.event_id
        for row in Warehouse(spark, output_dir)
        .read(payments.QUARANTINE_TABLE)
        .collect()
    ] == [2]


def test_late_arriving_payment_retracts_gap_alert(spark, export, output_dir):
    input_dir = export(
        revenue_events=[
            make_payment(1, 1, "2024-04-01"),
            make_payment(2, 1, "2024-06-01"),
        ]
    )
    alert = (1, date(2024, 4, 1), date(2024, 6, 1), 61)
    assert jobs.stream_payment_gaps(spark, input_dir, output_dir).collect() == [alert]
    add_file(input_dir, REVENUE, [make_payment(3, 1, "2024-05-01")])
    assert jobs.stream_payment_gaps(spark, input_dir, output_dir).collect() == []


def test_late_arriving_touches_are_attributed_to_signup(spark, export, output_dir):
    input_dir = export(subscriptions=[make_subscription(1, 1, "2024-04-01", 49)])
    assert jobs.stream_touch_to_signup(spark, input_dir, output_dir).first()[3:] == (
        0,
        0,
        None,
    )
    days = ["2024-01-02", "2024-01-03", "2024-03-31", "2024-04-01"]
    add_file(
        input_dir,
        TOUCHES,
        [make_touch(i, 1, "Search", day) for i, day in enumerate(days)],
    )
    assert jobs.stream_touch_to_signup(spark, input_dir, output_dir).first()[3:] == (
        2,
        20,
        date(2024, 3, 31),
    )


def test_late_single_day_batch_reads_only_nearby_month_partitions(
    spark, export, output_dir, monkeypatch
):
    days = [date(year, month, 15) for year in (2022, 2023) for month in range(1, 13)]
    input_dir = export(
        subscriptions=[make_subscription(i, 1, day, 49) for i, day in enumerate(days)],
        marketing_touchpoints=[
            make_touch(i, 1, "Search", day) for i, day in enumerate(days)
        ],
    )
    jobs.stream_touch_to_signup(spark, input_dir, output_dir)

    scanned_months = set()
    original_read = Warehouse.read

    def spy_read(warehouse, name, **options):
        df = original_read(warehouse, name, **options)
        if name == marketing.SIGNUP_TIMELINE:
            scanned_months.update(
                divmod(int(file.split("month=")[1].split("/")[0]), 12)
                for file in df.inputFiles()
            )
        return df

    monkeypatch.setattr(Warehouse, "read", spy_read)
    add_file(
        input_dir,
        TOUCHES,
        [make_touch(99, 1, "Fair", "2022-06-10", 500, recorded="2024-06-01")],
    )
    costs_df = jobs.stream_touch_to_signup(spark, input_dir, output_dir)
    assert scanned_months == {(2022, month - 1) for month in range(3, 10)}
    assert collect_by_key(costs_df, "event_date")[date(2022, 6, 15)].touch_cost == 520
    assert_matches_reference_sql(costs_df, "stream_touch_to_signup", input_dir)


def test_drops_cohort_with_no_remaining_customers(spark, export, output_dir):
    tier_update = update(1, 1, "2024-07-02", tier="Enterprise")
    input_dir = export(
        customers=[make_customer(1, tier="Starter")], customer_updates=[tier_update]
    )
    retention_df = jobs.stream_cohort_retention(spark, input_dir, output_dir)
    assert {row.plan_tier for row in retention_df.collect()} == {"Enterprise"}


def test_recent_payment_clears_churn_risk(spark, export, output_dir):
    input_dir = export(
        customers=[make_customer(1)], revenue_events=[make_payment(1, 1, "2024-01-15")]
    )
    assert (
        jobs.stream_churn_risk(spark, input_dir, output_dir).first().risk_band == "High"
    )
    add_file(input_dir, REVENUE, [make_payment(2, 1, "2024-06-29")])
    assert jobs.stream_churn_risk(spark, input_dir, output_dir).collect() == []


def test_missing_table_raises_but_empty_directory_is_allowed(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="subscriptions.parquet"):
        jobs.stream_current_mrr(spark, str(tmp_path))
    (tmp_path / "subscriptions.parquet").mkdir()
    assert jobs.stream_current_mrr(spark, str(tmp_path)).collect() == []


def test_resume_with_different_parameters_raises(spark, empty, output_dir):
    jobs.stream_payment_gaps(spark, empty, output_dir)
    with pytest.raises(ValueError, match="use a new output folder"):
        jobs.stream_payment_gaps(spark, empty, output_dir, max_gap_days=10)


def test_resume_without_checkpoint_raises(spark, export, output_dir):
    input_dir = export(subscriptions=[make_subscription(1, 1, "2024-04-01", 49)])
    jobs.stream_current_mrr(spark, input_dir, output_dir)
    restored_dir = shutil.copytree(
        output_dir,
        f"{output_dir}-restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(Exception, match="checkpoint of current_mrr"):
        jobs.stream_current_mrr(spark, input_dir, restored_dir)


def test_interval_trigger_keeps_ingesting_new_files(spark, export, output_dir):
    input_dir = export(subscriptions=[make_subscription(1, 1, "2024-04-01", 49)])

    def wait_for_mrr(version):
        deadline = monotonic() + 120
        while Warehouse(spark, output_dir).version < version and monotonic() < deadline:
            sleep(0.1)
        return Warehouse(spark, output_dir).read("current_mrr").first().mrr_amount

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            jobs.stream_current_mrr,
            spark,
            input_dir,
            output_dir,
            interval="100 milliseconds",
        )
        try:
            assert wait_for_mrr(1) == 49
            add_file(
                input_dir,
                SUBSCRIPTIONS,
                [make_subscription(2, 1, "2024-05-01", 149, "upgrade")],
            )
            assert wait_for_mrr(2) == 149
        finally:
            for query in spark.streams.active:
                query.stop()
