"""Erase deleted accounts from a warehouse.

The accounts' rows are deleted from all tables with a `customer_id` column in one commit, and earlier versions
become unreadable. Obsolete files written by the current run are removed. Files from earlier runs are not owned
by this run, so they are listed in `PURGE_QUEUE_TABLE` for the storage administrator to delete.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from subtide.functions.numbers import money, sum_money
from subtide.operators.frames import (
    aggregate,
    run_in_parallel,
    create_local_df,
    union_all,
)
from subtide.plans.churn import features, release, scoring
from subtide.plans.loading.changes import VERSIONS_TABLE, get_latest_changes
from subtide.plans.totals import compute_revenue_totals
from subtide.plans.views import VISUALS
from subtide.reporting import log
from subtide.sources.crm import Crm
from subtide.sources.schemas import (
    CRM_TABLES,
    CUSTOMERS,
    REVENUE,
    RISK_SCORES,
    SUBSCRIPTIONS,
)
from subtide.storage.scratch import staged
from subtide.storage.warehouse import Warehouse

PURGE_QUEUE_TABLE = "folders_to_purge"
REPORTED_TABLES = (*CRM_TABLES, RISK_SCORES)


class ErasureStats(NamedTuple):
    """Per-table counts of `rows` before erasure and distinct `customers` erased."""

    rows: int
    customers: int


def get_deleted_ids(updates: DataFrame) -> DataFrame:
    """Return the customer IDs whose latest change is a delete."""
    return get_latest_changes(updates).filter("NOT is_present").select("customer_id")


def write_missing_tables(warehouse: Warehouse, crm: Crm, as_of: date) -> None:
    """Write any missing CRM and score tables, and declare a foreign key from scores to customers."""
    missing_tables = [table for table in CRM_TABLES if table.name not in warehouse]
    crm.check_schemas(*missing_tables)
    warehouse.replace_all({table.name: crm.read(table) for table in missing_tables})
    if release.SCORES not in warehouse:
        customers, subscriptions, revenue = (
            warehouse.read(table.name) for table in (CUSTOMERS, SUBSCRIPTIONS, REVENUE)
        )
        with staged(
            crm.spark,
            features.build_profiles(
                customers, subscriptions, compute_revenue_totals(revenue), as_of
            ),
        ) as profiles:
            release.write_trained(warehouse, profiles, customers, as_of)
    warehouse.declare_key(
        release.SCORES, RISK_SCORES.id_column, references=CUSTOMERS.name
    )


def erase(warehouse: Warehouse, customer_ids: DataFrame) -> dict[str, ErasureStats]:
    """Delete all rows for the distinct `customer_ids` and commit. Unaffected tables are not rewritten.

    `VERSIONS_TABLE` retains the IDs as tombstones, so a late-arriving older change can't reinsert an account.
    """
    target_tables = [
        name
        for name in warehouse.table_names()
        if "customer_id" in warehouse.read(name).columns
    ]
    target_tables = [name for name in target_tables if name != VERSIONS_TABLE]
    # Staging lets Spark broadcast a small ID set; otherwise adaptive query execution splits any skewed partition.
    with staged(warehouse.spark, customer_ids) as erased:
        results = run_in_parallel(
            warehouse.spark,
            [
                partial(_erase_from_table, warehouse, name, erased)
                for name in target_tables
            ],
        )
    stats_by_table = dict(zip(target_tables, results))
    if stats_by_table[release.SCORES].customers:
        warehouse.replace(
            release.BAND_COUNTS, scoring.count_by_band(warehouse.read(release.SCORES))
        )
    if any(stats.customers for stats in results):
        warehouse.close_history()
    release.commit(warehouse)
    _queue_folders_for_purge(warehouse, [*target_tables, VISUALS])
    return stats_by_table


def _erase_from_table(
    warehouse: Warehouse, name: str, erased: DataFrame
) -> ErasureStats:
    df = warehouse.read(name)
    customer_count = (
        df.join(erased, "customer_id", "left_semi")
        .select("customer_id")
        .distinct()
        .count()
    )
    if customer_count:
        warehouse.rewrite(name, df.join(erased, "customer_id", "left_anti"))
    return ErasureStats(df.count(), customer_count)


def _queue_folders_for_purge(warehouse: Warehouse, table_names: list[str]) -> None:
    warehouse.discard_unpublished()
    unused_folders = [
        (name, folder)
        for name in table_names
        for folder in warehouse.unused_folders(name)
    ]
    if unused_folders:
        log.warning(
            "%d folders of earlier runs may still hold erased rows; see %s",
            len(unused_folders),
            PURGE_QUEUE_TABLE,
        )
    if unused_folders or PURGE_QUEUE_TABLE in warehouse:
        warehouse.publish(
            PURGE_QUEUE_TABLE,
            create_local_df(
                warehouse.spark, unused_folders, "table_name string, folder string"
            ),
        )


def build_erasure_report(
    warehouse: Warehouse, stats_by_table: dict[str, ErasureStats]
) -> DataFrame:
    """Report erasure stats with the remaining row counts and monetary totals for the CRM and score tables."""
    return union_all(
        aggregate(
            warehouse.read(table.name),
            [],
            table_name=lit(table.name),
            rows_before=lit(stats_by_table[table.name].rows).cast("bigint"),
            rows_after="count(*)",
            erased_customers=lit(stats_by_table[table.name].customers).cast("bigint"),
            money_after=(
                sum_money(table.money_column)
                if table.money_column
                else money(lit(None))
            ),
        )
        for table in REPORTED_TABLES
    )
