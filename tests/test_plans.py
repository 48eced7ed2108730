"""Tests for physical plans, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from subtide.catalog import discover_jobs, load_reference_queries
from subtide.operators.skew import combine_by_key, find_hot_keys, salted_join
from subtide.plans.attribution import shares
from tests.support.compare import assert_matches_reference_sql

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.maxMetadataStringLength": "1000",
}
REPORT_JOB_NAMES = [
    name
    for name in load_reference_queries()
    if "output_dir" not in discover_jobs()[name].__annotations__
]


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def plan_of(large, messy, capsys):
    def explain(job_name):
        discover_jobs()[job_name](large, messy).explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", REPORT_JOB_NAMES)
def test_reports_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "in_scan"),
    [
        ("row_count_summary", "ReadSchema: struct<>"),
        ("ltv_by_plan", "ReadSchema: struct<customer_id:bigint,amount:decimal(10,2)>"),
        ("linear_attribution", "ReadSchema: struct<customer_id:bigint,channel:string>"),
        ("churn_acceleration", "EqualTo(is_churned,1)"),
        ("plan_tier_slice", "EqualTo(plan_tier,Enterprise)"),
        ("payment_mrr_variance", "EqualTo(event_type,payment)"),
        ("mrr_waterfall", "LessThanOrEqual(event_date,2024-06-30)"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(plan_of, name, in_scan):
    assert in_scan in plan_of(name)


@pytest.mark.parametrize(
    "name", ["attribution_comparison", "unit_economics_by_channel", "churn_features"]
)
def test_each_source_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 3


@pytest.mark.parametrize(
    "name",
    [
        "billing_reconciliation",
        "channel_funnel_roles",
        "conversion_flag",
        "touch_credits",
    ],
)
def test_results_match_reference_when_hot_keys_are_shuffled_separately(
    large, sample, messy, name
):
    for input_dir in (sample, messy):
        assert_matches_reference_sql(
            discover_jobs()[name](large, input_dir), name, input_dir
        )


def test_hot_key_rows_are_deduplicated_before_partitioning_by_key(large, capsys):
    skewed_df = (
        large.range(150_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS id")
        .selectExpr("id", "id % 1000 AS key")
    )
    distinct_df = combine_by_key(skewed_df, "key", lambda df: df.distinct())
    assert (
        distinct_df.count() == 100_001 and get_max_partition_share(distinct_df) < 2 / 16
    )
    distinct_df.groupBy("key").count().explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Union")[0]


def test_salting_distributes_hot_key_across_partitions(large):
    facts_df = large.range(150_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = large.range(1_000).selectExpr("id AS key")
    assert get_max_partition_share(facts_df.join(lookup_df, "key")) > 1 / 3
    assert (
        get_max_partition_share(
            salted_join(
                facts_df, lookup_df, find_hot_keys(facts_df, ["key"]), ["key"], "id"
            )
        )
        < 2 / 16
    )


@pytest.mark.parametrize("per_touch", [shares.touch_shares, shares.converting_touches])
def test_long_customer_journey_is_distributed_across_partitions(large, per_touch):
    touches_df = large.range(150_000).selectExpr(
        "id AS touchpoint_id",
        "if(id % 3 = 0, 0, id % 1000) AS customer_id",
        "'Search' AS channel",
        "DATE '2024-01-01' AS touchpoint_date",
    )
    customers_df = large.range(1_000).selectExpr(
        "id AS customer_id", "DATE '2024-02-01' AS signup_date", "'Growth' AS plan_tier"
    )
    assert get_max_partition_share(per_touch(customers_df, touches_df)) < 2 / 16
