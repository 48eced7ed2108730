"""Warehouse rollover between observation dates, recording the control totals visible to readers at each.

Every step commits once, together with a progress checkpoint, so an interrupted run can resume from it.
"""

from datetime import date
from functools import partial

from pyspark.sql.functions import lit

from subtide.plans.delivery import dashboard
from subtide.plans.loading.changes import merge_changes
from subtide.plans.loading.jobs import load_raw_tables
from subtide.plans.views import VIEWS, register_views
from subtide.sources.crm import Crm
from subtide.sources.schemas import CRM_TABLES, CUSTOMER_UPDATES
from subtide.storage.warehouse import Warehouse

CONTROL_TOTALS_TABLE = "dashboard_readings"


def roll_forward(
    warehouse: Warehouse, export: Crm, database: str, as_of: date, next_as_of: date
) -> None:
    """Load `export` and refresh, then merge its change feed and refresh again. Restart if the input or dates change."""
    steps = [
        partial(_start, warehouse, export),
        partial(_refresh, warehouse, as_of),
        partial(_record_control_totals, warehouse, database, as_of),
        partial(merge_changes, warehouse, export.customer_updates),
        partial(_refresh, warehouse, next_as_of),
        partial(_record_control_totals, warehouse, database, next_as_of),
    ]
    run_id = f"{as_of}-{next_as_of}-{export.fingerprint(*CRM_TABLES, CUSTOMER_UPDATES)}"
    completed_steps = warehouse.notes.get("steps_rolled", {}).get(run_id, 0)
    # This also repairs stale views if a run was interrupted between a commit and the view update.
    register_views(warehouse, database)
    for step_number, step in enumerate(
        steps[completed_steps:], start=completed_steps + 1
    ):
        warehouse.notes["steps_rolled"] = {run_id: step_number}
        step()


def _start(warehouse: Warehouse, export: Crm) -> None:
    warehouse.drop(CONTROL_TOTALS_TABLE)
    load_raw_tables(warehouse, export)


def _refresh(warehouse: Warehouse, day: date) -> None:
    dashboard.refresh(warehouse, Crm(warehouse.spark, warehouse.root), day)


def _record_control_totals(warehouse: Warehouse, database: str, day: date) -> None:
    """Record control totals by querying the views by name from a new session, as a downstream reader would."""
    reader_session = warehouse.spark.newSession()
    control_totals = dashboard.compute_control_totals(
        lambda name: reader_session.table(f"{database}.{VIEWS[name]}"), day
    )
    warehouse.append(
        CONTROL_TOTALS_TABLE,
        control_totals.select(lit(day).alias("observation_date"), "*"),
    )
    warehouse.commit()
