"""Loading and data quality jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from subtide.operators.frames import aggregate, run_in_parallel, union_all
from subtide.plans.loading import books, changes, erasure, increments, quality
from subtide.plans.loading.quality import ACCEPTED
from subtide.settings import AS_OF
from subtide.sources.crm import Crm
from subtide.sources.schemas import (
    CRM_TABLES,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    REVENUE,
    Table,
)
from subtide.storage.warehouse import Warehouse

# Boundaries on `recorded_at` that split a backlog of revenue rows into batches.
BATCH_STARTS = (date(2024, 1, 1), date(2024, 6, 1))


def get_quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds the rejected rows of `table`."""
    return f"{table.name}_quarantine"


def count_rows(crm: Crm) -> DataFrame:
    """Return a single row with the row counts of the four CRM tables."""
    return quality.row_counts(
        {
            "customer_count": crm.customers,
            "subscription_count": crm.subscriptions,
            "touchpoint_count": crm.touches,
            "revenue_count": crm.revenue,
        }
    )


def load_raw_tables(warehouse: Warehouse, crm: Crm) -> None:
    """Overwrite the four CRM tables in one commit and reset change feed version tracking."""
    warehouse.replace_all({table.name: crm.read(table) for table in CRM_TABLES})
    warehouse.drop(changes.VERSIONS_TABLE)
    warehouse.commit()


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four CRM tables to verify a load."""
    return count_rows(Crm(spark, data_dir))


def dq_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the primary-key, foreign-key, not-null and allowed-value constraints."""
    crm = Crm(spark, data_dir)
    return quality.violations(
        [(table, crm.read(table)) for table in CRM_TABLES], crm.customers
    )


def crm_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically load the four CRM tables unchanged and return control totals for the stored data."""
    crm = Crm(spark, data_dir).check_schemas(*CRM_TABLES)
    warehouse = Warehouse(spark, output_dir)
    load_raw_tables(warehouse, crm)
    return quality.table_profiles(
        [(table, warehouse.read(table.name)) for table in CRM_TABLES]
    )


def crm_load_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CRM rows into clean tables, quarantine invalid rows with a reason, and count both."""
    crm = Crm(spark, data_dir).check_schemas(*CRM_TABLES)
    warehouse = Warehouse(spark, output_dir)
    customers = crm.customers

    def validate_and_load(table: Table) -> DataFrame:
        validated = quality.judge_rows(table, crm.read(table), customers)
        target = when(col("outcome") == ACCEPTED, table.name).otherwise(
            get_quarantine_table_name(table)
        )
        output_columns = {
            table.name: list(table.columns),
            get_quarantine_table_name(table): validated.columns,
        }
        warehouse.split(
            validated.withColumn("target", target), "target", output_columns
        )
        table_name_expr = f"'{table.name}' AS table_name"
        accepted = warehouse.read(table.name).selectExpr(
            table_name_expr, f"'{ACCEPTED}' AS outcome"
        )
        return accepted.union(
            warehouse.read(get_quarantine_table_name(table)).selectExpr(
                table_name_expr, "outcome"
            )
        )

    outcomes = run_in_parallel(
        spark, [partial(validate_and_load, table) for table in CRM_TABLES]
    )
    warehouse.drop(changes.VERSIONS_TABLE)
    warehouse.commit()
    return aggregate(
        union_all(outcomes), ["table_name", "outcome"], row_count="count(*)"
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored customer table, which the first run creates from the export.

    Any job that uses the warehouse as its `data_dir` then reads the merged customers.
    """
    crm = Crm(spark, data_dir).check_schemas(CUSTOMERS, CUSTOMER_UPDATES)
    warehouse = Warehouse(spark, output_dir)
    if CUSTOMERS.name not in warehouse:
        warehouse.drop(changes.VERSIONS_TABLE)
        warehouse.publish(CUSTOMERS.name, crm.customers)
    changes.merge_changes(warehouse, crm.customer_updates)
    return warehouse.read(CUSTOMERS.name)


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Atomically erase accounts deleted in the change feed from the stored CRM and score tables.

    Missing tables are first loaded from the export and scored for `as_of`; these pre-erasure copies are removed
    when the job ends. Files from earlier runs can no longer be read as versions, but remain in storage until you
    delete the folders listed in `folders_to_purge`. A foreign key prevents later commits from orphaning scores.
    """
    crm = Crm(spark, data_dir).check_schemas(CUSTOMER_UPDATES)
    warehouse = Warehouse(spark, output_dir)
    try:
        erasure.write_missing_tables(warehouse, crm, as_of)
        stats_by_table = erasure.erase(
            warehouse, erasure.get_deleted_ids(crm.customer_updates)
        )
    finally:
        warehouse.discard_unpublished()
    return erasure.build_erasure_report(warehouse, stats_by_table)


def customer_plan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each customer's plan tier for point-in-time reporting."""
    crm = Crm(spark, data_dir).check_schemas(CUSTOMERS, CUSTOMER_UPDATES)
    history = changes.build_plan_history(crm.customers, crm.customer_updates)
    return Warehouse(spark, output_dir).publish("customer_plan_history", history)


def customer_ltv_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: tuple[date, ...] = BATCH_STARTS,
) -> DataFrame:
    """Incrementally update the stored revenue totals per customer with rows recorded since the last run.

    The backlog is processed in batches, with a new batch starting on each date in `batch_starts`.
    Files ingested by a completed run are reread only if one of their batches has deleted or modified rows.
    """
    warehouse = Warehouse(spark, output_dir)
    increments.update_totals(
        warehouse, Crm(spark, data_dir).check_schemas(REVENUE), batch_starts
    )
    return warehouse.read(increments.TOTALS_TABLE)


def revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Restate the monthly revenue table for rows recorded after period close, and report what changed.

    A run with a later `as_of` closes only the days since the last close; earlier closed figures are unchanged.
    """
    revenue = Crm(spark, data_dir).check_schemas(REVENUE).revenue
    warehouse = Warehouse(spark, output_dir)
    books.close(warehouse, revenue, as_of)
    books.restate(warehouse, revenue)
    return books.build_restatement_report(
        warehouse.read(books.MONTHLY_REVENUE_TABLE), as_of
    )
