"""Streaming jobs. Each resumes from its `output_dir`; see `Feed` for `max_files` and `interval`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.plans.churn.scoring import DEFAULT_WEIGHTS, build_fixed_model
from subtide.settings import AS_OF
from subtide.sources.schemas import REVENUE, SUBSCRIPTIONS, TOUCHES
from subtide.streaming import accounts, marketing, payments
from subtide.streaming.feed import FILES_PER_BATCH, Feed

# The change feed covers the month after the customer export.
FEED_AS_OF = date(2024, 7, 31)


def stream_revenue_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest revenue events into a clean table exactly once, and report daily revenue per plan tier."""
    return payments.aggregate_daily_revenue(
        payments.ingest(Feed(spark, data_dir, output_dir, max_files, interval))
    )


def stream_payment_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
    as_of: date = AS_OF,
    max_gap_days: int = payments.MAX_GAP_DAYS,
) -> DataFrame:
    """Maintain alerts for payment gaps over `max_gap_days` (default 45), closing them when payments resume."""
    feed = Feed(spark, data_dir, output_dir, max_files, interval)
    feed.pin("payment_gaps", as_of=str(as_of), max_gap_days=max_gap_days)
    gaps = payments.find_payment_gaps(feed.stream(REVENUE), as_of, max_gap_days)
    return feed.maintain(
        "payment_gaps", gaps, ["customer_id"], keep="gap_days IS NOT NULL"
    )


def stream_channel_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain marketing spend totals per channel over sliding four-week windows."""
    feed = Feed(spark, data_dir, output_dir, max_files, interval)
    totals = marketing.aggregate_period_spend(feed.stream(TOUCHES))
    return feed.maintain("channel_period_spend", totals, ["period_start", "channel"])


def stream_first_last_touch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the first-touch channel, last-touch channel and cumulative cost for each lead and customer."""
    feed = Feed(spark, data_dir, output_dir, max_files, interval)
    return feed.maintain(
        "journey_ends",
        marketing.get_first_last_touches(feed.stream(TOUCHES)),
        ["customer_id"],
    )


def stream_touch_to_signup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Match new subscriptions to touches in the preceding 89 days, regardless of arrival order."""
    return marketing.match_signups(
        Feed(spark, data_dir, output_dir, max_files, interval)
    )


def stream_current_mrr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each customer's current MRR and plan tier."""
    feed = Feed(spark, data_dir, output_dir, max_files, interval)
    return feed.maintain(
        "current_mrr",
        accounts.get_current_plans(feed.stream(SUBSCRIPTIONS)),
        ["customer_id"],
    )


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Maintain the retention curve from customer inserts, churn, cohort changes and deletes in the change feed."""
    return accounts.maintain_retention_curve(
        Feed(spark, data_dir, output_dir, max_files, interval), as_of
    )


def stream_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = FILES_PER_BATCH,
    interval: str | None = None,
    as_of: date = AS_OF,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Maintain a watch list of active customers at medium or high churn risk as payments and plan changes arrive."""
    feed = Feed(spark, data_dir, output_dir, max_files, interval)
    return accounts.maintain_churn_watch_list(feed, build_fixed_model(weights), as_of)
