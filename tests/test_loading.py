"""Tests that loads are atomic, idempotent and resumable."""

import os
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subtide.plans.loading import books, increments, jobs
from subtide.plans.retention.jobs import churn_by_plan_industry
from subtide.plans.totals import compute_revenue_totals
from subtide.sources.crm import Crm
from subtide.sources.schemas import CRM_TABLES, LOGS, REVENUE, SchemaError
from subtide.storage.scratch import materialize
from subtide.storage.warehouse import Warehouse
from tests.support.compare import assert_matches_reference_sql, assert_same_rows
from tests.support.stops import stop_at
from tests.support.tables import (
    add_file,
    make_customer,
    make_messy_tables,
    make_payment,
    read_rows,
    to_arrow,
    update,
)


def count_source_rows(input_dir, table) -> Counter:
    return Counter(tuple(row.values()) for row in read_rows(input_dir, table))


def stored_rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_load_is_atomic_and_idempotent(spark, messy, output_dir):
    with stop_at(Warehouse, "replace", call=4):
        jobs.crm_load(spark, messy, output_dir)
    assert Warehouse(spark, output_dir).table_names() == []

    for _ in range(2):
        jobs.crm_load(spark, messy, output_dir)
    for table in CRM_TABLES:
        stored_df = Warehouse(spark, output_dir).read(table.name)
        assert dict(stored_df.dtypes) == table.columns and stored_rows(
            stored_df
        ) == count_source_rows(messy, table)


def test_downstream_jobs_can_read_loaded_warehouse(spark, messy, output_dir):
    jobs.crm_load(spark, messy, output_dir)
    assert_matches_reference_sql(
        churn_by_plan_industry(spark, output_dir), "churn_by_plan_industry", messy
    )
    assert_matches_reference_sql(
        jobs.customer_ltv_incremental(spark, output_dir),
        "customer_ltv_incremental",
        messy,
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda arrow_table: arrow_table.drop_columns("amount"), "amount is missing"),
        (
            lambda arrow_table: arrow_table.set_column(3, "amount", pa.array([1.5])),
            "amount is double",
        ),
    ],
)
def test_load_rejects_source_with_schema_mismatch(
    spark, export, output_dir, damage, message
):
    input_dir = export()
    invalid_table = damage(to_arrow(REVENUE, [make_payment(1, 1, "2024-01-01")]))
    pq.write_table(invalid_table, f"{input_dir}/revenue_events.parquet/part-0.parquet")
    with pytest.raises(SchemaError, match=message):
        jobs.crm_load(spark, input_dir, output_dir)
    assert Warehouse(spark, output_dir).table_names() == []


@pytest.mark.parametrize("column", REVENUE.columns)
def test_load_fails_when_one_file_is_missing_a_column(
    spark, export, output_dir, column
):
    input_dir = export(revenue_events=[make_payment(1, 1, "2024-01-01")])
    invalid_table = to_arrow(REVENUE, [make_payment(2, 1, "2024-01-02")]).drop_columns(
        column
    )
    pq.write_table(invalid_table, f"{input_dir}/revenue_events.parquet/part-1.parquet")
    add_file(input_dir, REVENUE, [make_payment(3, 1, "2024-01-03")])
    with pytest.raises(SchemaError, match=f"part-1.parquet: {column} is missing"):
        jobs.crm_load(spark, input_dir, output_dir)
    assert Warehouse(spark, output_dir).table_names() == []


def test_load_fails_when_one_file_has_a_type_mismatch(spark, export, output_dir):
    input_dir = export(revenue_events=[make_payment(1, 1, "2024-01-01")])
    invalid_table = to_arrow(REVENUE, [make_payment(2, 1, "2024-01-02")]).set_column(
        3, "amount", pa.array([1.5])
    )
    pq.write_table(invalid_table, f"{input_dir}/revenue_events.parquet/part-1.parquet")
    with pytest.raises(Exception, match="CANNOT_MERGE"):
        jobs.crm_load(spark, input_dir, output_dir)
    assert Warehouse(spark, output_dir).table_names() == []


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(spark, export):
    input_dir = export(revenue_events=[make_payment(1, None, None, None, None)])
    add_file(
        input_dir, REVENUE, [make_payment(1 - 2**63, 1, "9999-12-30", "-99999999.98")]
    )
    assert_matches_reference_sql(jobs.crm_load(spark, input_dir), "crm_load", input_dir)


@pytest.mark.parametrize(
    "job", [jobs.crm_load, jobs.customer_ltv_incremental, jobs.revenue_restatement]
)
def test_date_partitioned_and_unpartitioned_logs_give_same_results(
    spark, partitioned, job
):
    partitioned_dir, unpartitioned_dir = partitioned
    assert_matches_reference_sql(
        job(spark, partitioned_dir), job.__name__, unpartitioned_dir
    )


def test_every_row_is_loaded_or_quarantined_unchanged(spark, messy, output_dir):
    with stop_at(Warehouse, "commit"):
        jobs.crm_load_validated(spark, messy, output_dir)
    assert Warehouse(spark, output_dir).table_names() == []

    jobs.crm_load_validated(spark, messy, output_dir)
    warehouse = Warehouse(spark, output_dir)
    valid_rows = {
        table.name: stored_rows(warehouse.read(table.name)) for table in CRM_TABLES
    }
    for table in CRM_TABLES:
        rejected_rows = stored_rows(
            warehouse.read(jobs.get_quarantine_table_name(table)).drop("outcome")
        )
        assert valid_rows[table.name] + rejected_rows == count_source_rows(messy, table)
        assert set(valid_rows[table.name].values()) == {1}
    assert {row[1] for table in LOGS for row in valid_rows[table.name]} <= {
        row[0] for row in valid_rows["customers"]
    }


def test_upsert_handles_out_of_order_and_replayed_changes(
    spark, messy, export, output_dir
):
    tables = make_messy_tables()
    updates = random.Random(1).sample(
        tables["customer_updates"], len(tables["customer_updates"])
    )
    for batch in (updates[:300], updates[300:], updates[100:500]):
        result_df = jobs.customer_upsert(
            spark,
            export(customers=tables["customers"], customer_updates=batch),
            output_dir,
        )
    assert_matches_reference_sql(result_df, "customer_upsert", messy)


def test_stale_changes_do_not_override_newer_updates_or_deletes(
    spark, export, output_dir
):
    newer_updates = [
        update(1, 1, "2024-07-09", tier="Enterprise"),
        update(2, 2, "2024-07-09", "delete"),
    ]
    stale_updates = [
        update(3, 1, "2024-07-01", tier="Starter"),
        update(4, 2, "2024-07-01", "insert"),
    ]
    for batch in (newer_updates, stale_updates):
        input_dir = export(
            customers=[make_customer(1), make_customer(2)], customer_updates=batch
        )
        result_df = jobs.customer_upsert(spark, input_dir, output_dir)
    assert result_df.select("customer_id", "plan_tier").collect() == [(1, "Enterprise")]


def test_interrupted_upsert_leaves_customers_unchanged(spark, export, output_dir):
    input_dir = export(
        customers=[make_customer(1)],
        customer_updates=[update(1, 1, "2024-07-09", "delete")],
    )
    with stop_at(Warehouse, "upsert", after=True):
        jobs.customer_upsert(spark, input_dir, output_dir)
    assert Crm(spark, output_dir).customers.count() == 1
    assert jobs.customer_upsert(spark, input_dir, output_dir).count() == 0


def test_warehouse_reports_reflect_upserted_customers(spark, export, output_dir):
    updates = [
        update(1, 1, "2024-07-09", "delete"),
        update(2, 3, "2024-07-09", "insert", tier="Starter"),
    ]
    input_dir = export(
        customers=[make_customer(1), make_customer(2)], customer_updates=updates
    )
    expected_dir = export(
        customers=[make_customer(2), make_customer(3, tier="Starter")]
    )
    for _ in range(2):
        jobs.crm_load(spark, input_dir, output_dir)
        jobs.customer_upsert(spark, input_dir, output_dir)
        assert_matches_reference_sql(
            churn_by_plan_industry(spark, output_dir),
            "churn_by_plan_industry",
            expected_dir,
        )
    assert_matches_reference_sql(
        jobs.crm_load(spark, output_dir), "crm_load", expected_dir
    )


def test_incremental_totals_resume_after_failure_and_skip_processed_batches(
    spark, messy, export, output_dir
):
    with stop_at(Warehouse, "upsert", call=2, after=True):
        jobs.customer_ltv_incremental(spark, messy, output_dir)
    assert_matches_reference_sql(
        jobs.customer_ltv_incremental(spark, messy, output_dir),
        "customer_ltv_incremental",
        messy,
    )
    original_folders = Warehouse(spark, output_dir).folders(increments.TOTALS_TABLE)
    for input_dir in (messy, export(**make_messy_tables())):
        jobs.customer_ltv_incremental(spark, input_dir, output_dir)
        warehouse = Warehouse(spark, output_dir)
        assert (
            warehouse.folders(increments.TOTALS_TABLE) == original_folders
            and len(increments.get_processed_batches(warehouse)) == 3
        )


def test_incremental_totals_include_rows_recorded_since_last_run(
    spark, export, output_dir
):
    input_dir = export(
        revenue_events=[
            make_payment(i, i, "2024-06-01", recorded="2024-06-01") for i in (1, 2)
        ]
    )
    jobs.customer_ltv_incremental(spark, input_dir, output_dir)
    add_file(
        input_dir,
        REVENUE,
        [make_payment(3, 1, "2024-02-01", 5, recorded="2024-06-01 00:00:00.000001")],
    )
    assert_same_rows(
        jobs.customer_ltv_incremental(spark, input_dir, output_dir).collect(),
        [
            (1, 105, 2, date(2024, 2, 1), date(2024, 6, 1)),
            (2, 100, 1, date(2024, 6, 1), date(2024, 6, 1)),
        ],
    )


def test_incremental_totals_include_late_rows_for_processed_batches(
    spark, export, output_dir
):
    events = make_messy_tables()["revenue_events"]
    input_dir = export(revenue_events=events[::3])
    with stop_at(Warehouse, "upsert", call=2):
        jobs.customer_ltv_incremental(spark, input_dir, output_dir)
    for rows in (events[1::3], events[2::3]):
        add_file(input_dir, REVENUE, rows)
        totals_df = jobs.customer_ltv_incremental(spark, input_dir, output_dir)
        assert_matches_reference_sql(totals_df, "customer_ltv_incremental", input_dir)


def test_incremental_totals_match_full_recompute_after_source_file_changes(
    spark, export, output_dir
):
    earliest, middle, latest = (
        make_payment(i, i, day, 10**i, recorded=day)
        for i, day in enumerate(["2023-05-01", "2024-02-01", "2024-06-10"])
    )
    input_dir = export(revenue_events=[earliest, latest])
    first_file, second_file = (
        Path(input_dir, "revenue_events.parquet", f"part-{i}.parquet") for i in range(2)
    )

    def run_and_verify():
        totals_df = jobs.customer_ltv_incremental(spark, input_dir, output_dir)
        assert_matches_reference_sql(totals_df, "customer_ltv_incremental", input_dir)
        return Warehouse(spark, output_dir).folders(increments.TOTALS_TABLE)

    def overwrite_first_file(*rows):
        pq.write_table(to_arrow(REVENUE, list(rows)), first_file)

    run_and_verify()
    overwrite_first_file(earliest, earliest, middle, latest)
    run_and_verify()

    os.utime(first_file, (0, 1_000_000))
    late_arrival = make_payment(7, 0, "2023-04-01", 50, recorded="2023-04-02")
    add_file(input_dir, REVENUE, [late_arrival])
    folders_before_compaction = run_and_verify()

    second_file.unlink()
    overwrite_first_file(latest, late_arrival, earliest, middle, earliest)
    assert run_and_verify() == folders_before_compaction

    overwrite_first_file(earliest | {"amount": 3}, latest)
    run_and_verify()


def test_merging_small_batch_does_not_shuffle_unaffected_totals(spark, sample, capsys):
    totals_df = materialize(compute_revenue_totals(Crm(spark, sample).revenue))
    increments.merge_totals(totals_df, materialize(totals_df.limit(3))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi, BuildRight")


def test_only_new_and_rewritten_files_are_detected_as_changed(spark, export):
    input_dir = export(revenue_events=[make_payment(1, 1, None)])
    add_file(input_dir, REVENUE, [make_payment(2, 1, None)])
    known_files_df = Crm(spark, input_dir).files(REVENUE)
    add_file(input_dir, REVENUE, [make_payment(3, 1, None)])
    rewritten_table = to_arrow(
        REVENUE, [make_payment(1, 1, None), make_payment(4, 1, None)]
    )
    pq.write_table(
        rewritten_table, f"{input_dir}/revenue_events.parquet/part-0.parquet"
    )
    crm = Crm(spark, input_dir)
    changed_df = crm.read_files(REVENUE, crm.files(REVENUE).subtract(known_files_df))
    assert {row.event_id for row in changed_df.collect()} == {1, 3, 4}


def test_restatement_rewrites_only_months_with_late_rows_and_is_idempotent(
    spark, export, output_dir
):
    late_arrival = make_payment(3, 1, "2024-02-10", 7, recorded="2024-07-01")
    input_dir = export(
        revenue_events=[
            make_payment(1, 1, "2024-01-10"),
            make_payment(2, 1, "2024-02-10"),
            late_arrival,
            late_arrival,
        ]
    )
    with stop_at(Warehouse, "commit", call=2):
        jobs.revenue_restatement(spark, input_dir, output_dir)
    january_folder, february_folder = Warehouse(spark, output_dir).folders(
        books.MONTHLY_REVENUE_TABLE
    )

    expected = [
        (date(2024, 1, 1), 100, 0, 100, False),
        (date(2024, 2, 1), 100, 1, 107, True),
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.revenue_restatement(spark, input_dir, output_dir).collect(), expected
        )
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.version == 2
    assert january_folder in warehouse.folders(
        books.MONTHLY_REVENUE_TABLE
    ) and warehouse.superseded_folders() == [february_folder]


def test_later_period_close_preserves_prior_results_and_partitions(
    spark, export, output_dir
):
    late_arrival = make_payment(3, 1, "2024-02-10", 7, recorded="2024-07-01")
    input_dir = export(
        revenue_events=[
            make_payment(1, 1, "2024-01-10"),
            make_payment(2, 1, "2024-02-10"),
            late_arrival,
        ]
    )
    first_report = jobs.revenue_restatement(spark, input_dir, output_dir).collect()
    first_folders = Warehouse(spark, output_dir).folders(books.MONTHLY_REVENUE_TABLE)

    recorded_times = ["2024-07-31 23:59:59", "2024-08-01"]
    add_file(
        input_dir,
        REVENUE,
        [
            make_payment(4 + i, 1, "2024-07-05", 20, recorded=ts)
            for i, ts in enumerate(recorded_times)
        ],
    )
    report_df = jobs.revenue_restatement(
        spark, input_dir, output_dir, as_of=date(2024, 7, 31)
    )
    assert_same_rows(
        report_df.collect(), [*first_report, (date(2024, 7, 1), 20, 1, 40, True)]
    )
    assert set(first_folders) < set(
        Warehouse(spark, output_dir).folders(books.MONTHLY_REVENUE_TABLE)
    )
    assert_same_rows(
        jobs.revenue_restatement(spark, input_dir, output_dir).collect(), first_report
    )
