"""Streaming queries that track each account's plan, cohort retention and churn risk."""

from datetime import date

from pyspark.sql import DataFrame

from subtide.functions.events import is_mrr_change
from subtide.learning.logistic import LogisticModel
from subtide.operators.frames import (
    aggregate,
    run_in_parallel,
    create_local_df,
    union_all,
)
from subtide.plans.churn import features, scoring
from subtide.plans.loading.changes import get_latest_changes, get_current_customers
from subtide.plans.retention.cohorts import (
    CURVE_KEY,
    compute_retention_counts,
    with_retention_pct,
)
from subtide.settings import RISK_BANDS
from subtide.sources.schemas import CUSTOMER_UPDATES, REVENUE, SUBSCRIPTIONS
from subtide.storage.scratch import staged
from subtide.streaming.feed import Feed

LIVE_CURVE = "live_retention_curve"
APPLIED_CHANGES = "live_retention_changes"
WATCH_LIST = "churn_watch_list"


def get_current_plans(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's peak MRR and latest MRR change, ordered by event date and then subscription ID."""
    accounts = aggregate(
        subscriptions.filter(is_mrr_change()),
        ["customer_id"],
        latest="max(struct(event_date, subscription_id, event_type, plan_tier, mrr_amount))",
        peak_mrr="max(mrr_amount)",
    )
    latest_fields = (
        "subscription_id",
        "event_type",
        "event_date",
        "plan_tier",
        "mrr_amount",
    )
    return accounts.select(
        "customer_id", *[f"latest.{name}" for name in latest_fields], "peak_mrr"
    )


def _apply_curve_delta(
    curve: DataFrame, removed_df: DataFrame, added_df: DataFrame, as_of: date
) -> DataFrame:
    """Subtract the customers in `removed_df` from the curve, add those in `added_df`, and drop empty cohorts."""
    retractions = compute_retention_counts(removed_df, as_of).selectExpr(
        *CURVE_KEY, "-cohort_size AS cohort_size", "-retained_count AS retained_count"
    )
    counts = aggregate(
        union_all([curve, retractions, compute_retention_counts(added_df, as_of)]),
        CURVE_KEY,
        cohort_size="sum(cohort_size)",
        retained_count="sum(retained_count)",
    )
    return with_retention_pct(counts.filter("cohort_size > 0"))


def maintain_retention_curve(feed: Feed, as_of: date) -> DataFrame:
    """Incrementally update the retention curve from the change feed and return it.

    For each changed customer, the previously counted record is retracted and the new one is added.
    The customer export is the initial snapshot and must not change between runs.
    """
    warehouse = feed.warehouse
    snapshot = feed.crm.customers
    changes = get_latest_changes(feed.stream(CUSTOMER_UPDATES))
    feed.pin(LIVE_CURVE, as_of=str(as_of))
    if LIVE_CURVE not in warehouse:
        warehouse.declare(APPLIED_CHANGES, changes)
        warehouse.publish(
            LIVE_CURVE, with_retention_pct(compute_retention_counts(snapshot, as_of))
        )

    def write_batch(batch_df: DataFrame) -> None:
        with staged(feed.spark, batch_df) as updates:
            applied = warehouse.read(APPLIED_CHANGES).join(
                updates, "customer_id", "left_semi"
            )
            snapshot_only = snapshot.join(updates, "customer_id", "left_semi").join(
                applied, "customer_id", "left_anti"
            )
            previous = union_all([get_current_customers(applied), snapshot_only])
            curve = _apply_curve_delta(
                warehouse.read(LIVE_CURVE),
                previous,
                get_current_customers(updates),
                as_of,
            )
            writes = [
                lambda: warehouse.replace(LIVE_CURVE, curve),
                lambda: warehouse.upsert(APPLIED_CHANGES, updates, ["customer_id"]),
            ]
            run_in_parallel(feed.spark, writes)

    feed.run(LIVE_CURVE, changes, "update", write_batch)
    return warehouse.read(LIVE_CURVE)


def maintain_churn_watch_list(
    feed: Feed, model: LogisticModel, as_of: date
) -> DataFrame:
    """Maintain and return the watch list of active customers above the lowest risk band.

    The list is initialized by scoring customers with no activity. Each batch rescores only its own customers.
    """
    warehouse = feed.warehouse
    active_df = feed.crm.customers.filter("NOT is_churned <=> 1")
    activity = features.aggregate_activity(
        feed.stream(SUBSCRIPTIONS), feed.stream(REVENUE)
    )

    def upsert_scores(totals: DataFrame, how: str = "inner") -> None:
        scored = scoring.score(
            features.describe(active_df.join(totals, "customer_id", how), as_of),
            model,
            as_of,
        )
        entries = scored.select("customer_id", "churn_risk_score", "risk_band")
        warehouse.upsert(
            WATCH_LIST, entries, ["customer_id"], keep=f"risk_band != '{RISK_BANDS[0]}'"
        )

    def write_batch(batch_df: DataFrame) -> None:
        with staged(feed.spark, batch_df) as totals:
            upsert_scores(totals)

    feed.pin(WATCH_LIST, as_of=str(as_of), weights=[model.intercept, *model.weights])
    if WATCH_LIST not in warehouse:
        upsert_scores(create_local_df(feed.spark, [], activity.schema), "left")
        warehouse.commit()
    feed.run(WATCH_LIST, activity, "update", write_batch)
    return warehouse.read(WATCH_LIST)
