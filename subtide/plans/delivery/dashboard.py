"""Atomic refresh of all dashboard datasets.

Each analysis is committed to its own draft, invisible to readers, and a final commit publishes them
all. Drafts are keyed by the input fingerprint and the observation date, so an interrupted run can resume
from its completed drafts without ever reusing one built from different input.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from subtide.functions.numbers import sum_money
from subtide.operators.frames import aggregate, run_in_parallel, union_all
from subtide.plans.attribution import jobs as attribution
from subtide.plans.attribution.shares import aggregate_journey_days
from subtide.plans.churn import jobs as churn
from subtide.plans.churn import release
from subtide.plans.churn.scoring import risk_band
from subtide.plans.economics import jobs as economics
from subtide.plans.economics.scorecard import rollup_daily_contacts
from subtide.plans.loading.jobs import count_rows
from subtide.plans.retention import jobs as retention
from subtide.plans.retention.cohorts import build_heatmap_by_plan
from subtide.plans.totals import compute_revenue_totals
from subtide.plans.views import COMPARISON, CURVE, HEATMAP, SCORECARD, SCORES_BY_PLAN
from subtide.reporting import log, log_table
from subtide.sources.crm import Crm
from subtide.sources.schemas import CRM_TABLES
from subtide.storage.scratch import cached
from subtide.storage.warehouse import Warehouse

REVENUE_BY_CUSTOMER = "revenue_by_customer"


def _ensure_draft_written(
    draft: Warehouse, write: Callable[..., None], *inputs: object
) -> Warehouse:
    """Populate the draft with `write` and commit it, unless an interrupted run already committed it."""
    if draft.version:
        log.info("taken over from a stopped run: %s", ", ".join(draft.table_names()))
    else:
        write(draft, *inputs)
        draft.commit()
    return draft


def refresh(warehouse: Warehouse, crm: Crm, as_of: date) -> None:
    """Run the analyses in parallel, sharing one scan of each event log, and publish their tables atomically."""
    warehouse.replace("row_count_summary", count_rows(crm))
    log_table("row_count_summary", warehouse.read("row_count_summary"))
    run_id = f"{warehouse.version + 1:08d}-{as_of}-{crm.fingerprint(*CRM_TABLES)}"

    def open_draft(step_name: str) -> Warehouse:
        return Warehouse(crm.spark, warehouse.root, draft=f"{run_id}/{step_name}")

    revenue_draft = _ensure_draft_written(
        open_draft("revenue"),
        Warehouse.replace,
        REVENUE_BY_CUSTOMER,
        compute_revenue_totals(crm.revenue),
    )
    totals = revenue_draft.read(REVENUE_BY_CUSTOMER)
    # The cached aggregate stays partitioned by customer, so attribution and economics avoid another shuffle.
    with cached(
        aggregate_journey_days(crm.touches, "channel", spend=sum_money("cost"))
    ) as daily_touches:
        contacts = rollup_daily_contacts(daily_touches)
        steps = [
            partial(
                _ensure_draft_written,
                open_draft("churn"),
                churn.train_and_score,
                crm,
                totals,
                as_of,
            ),
            partial(
                _ensure_draft_written,
                open_draft("attribution"),
                attribution.write_reports,
                crm,
                daily_touches,
                totals,
            ),
            partial(
                _ensure_draft_written,
                open_draft("economics"),
                economics.write_reports,
                crm,
                contacts,
                totals,
                as_of,
            ),
            partial(
                _ensure_draft_written,
                open_draft("retention"),
                retention.write_reports,
                crm,
                as_of,
            ),
            partial(
                _ensure_draft_written,
                open_draft("heatmap"),
                Warehouse.replace,
                HEATMAP,
                build_heatmap_by_plan(crm.customers, as_of),
            ),
        ]
        completed_drafts = run_in_parallel(crm.spark, steps)
    release.note_new_model(warehouse, as_of)
    for draft in (revenue_draft, *completed_drafts):
        warehouse.adopt(draft, *draft.table_names())
    release.commit(warehouse)


def compute_control_totals(
    read_table: Callable[[str], DataFrame], as_of: date
) -> DataFrame:
    """Compute row counts and control totals per dataset and tier. The score total counts valid scores for `as_of`."""
    score = col("churn_risk_score")
    is_valid = (
        score.between(0, 100)
        & (col("risk_band") == risk_band(score))
        & (col("scored_date") == as_of)
    )
    control_specs = [
        (CURVE, CURVE, col("retained_count")),
        (SCORECARD, SCORECARD, col("total_spend")),
        (COMPARISON, COMPARISON, col("attributed_revenue")),
        (release.SCORES, SCORES_BY_PLAN, when(is_valid, 1)),
    ]
    control_values = union_all(
        read_table(table).select(
            lit(dataset).alias("dataset"),
            "plan_tier",
            measure.cast("double").alias("control"),
        )
        for dataset, table, measure in control_specs
    )
    return aggregate(
        control_values,
        ["dataset", "plan_tier"],
        row_count="count(*)",
        control_total="sum(control)",
    )
