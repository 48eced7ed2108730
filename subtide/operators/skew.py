"""Row-level joins that handle skewed keys by salting.

Most analyses avoid skew by aggregating before they join. When a row-level join is required, hot keys
are split into salt buckets and their lookup rows are replicated to each bucket. Adaptive query
execution (AQE) is not enough: it does not split a skewed join whose other side is an aggregate
already partitioned by the join key, which is the usual case here.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, count, desc, expr, last, lit

# Target rows per salt bucket, and the cap on a key's salt buckets per shuffle partition.
ROWS_PER_SALT_BUCKET = 1_000
SALT_BUCKETS_PER_PARTITION = 8

# Aggregations, joins and windows on the same key share a task and each buffers its rows: up to 1 KB per row in total.
ROWS_PER_TASK = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *measures: Column, min_partitions: int = 1
) -> DataFrame:
    """Return the most frequent keys, including null, with any `measures` and their salt bucket count (`slices`).

    The result is capped at eight keys per shuffle partition, so it is safe to broadcast, and any omitted
    key holds at most an eighth of an average partition or a single salt bucket's worth of rows.
    Set `min_partitions` to preserve this bound for a shuffle with more partitions than the session default.
    """
    limit = SALT_BUCKETS_PER_PARTITION * max(
        get_shuffle_partitions(df.sparkSession), min_partitions
    )
    key_counts = df.groupBy(*keys).agg(count("*").alias("size"), *measures)
    hot_keys = (
        key_counts.filter(f"size > {ROWS_PER_SALT_BUCKET}")
        .orderBy(desc("size"), *keys)
        .limit(limit)
    )
    num_buckets = expr(f"int(least(ceil(size / {ROWS_PER_SALT_BUCKET}), {limit}))")
    return hot_keys.withColumn("slices", num_buckets).drop("size")


def mark_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `hot_keys` to `df`; the added columns are null for keys that are not hot."""
    renamed = hot_keys.withColumnsRenamed({key: f"hot_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"{key} <=> hot_{key}" for key in keys))
    return df.join(broadcast(renamed), join_condition, "left").drop(
        *[f"hot_{key}" for key in keys]
    )


def combine_by_key(
    df: DataFrame, key: str, combine_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `combine_fn(df)` partitioned by `key`. `combine_fn` must only combine rows with the same key.

    Aggregating before repartitioning is safe for hot keys, but it shuffles all other rows once per step
    while barely reducing them. Those rows are therefore repartitioned first and aggregated locally.

    The input is counted eagerly to cap each task at roughly `ROWS_PER_TASK` rows. AQE sizes partitions
    by compressed bytes, which puts millions of narrow rows into one task, so it only chooses the partition
    count when all rows fit in a single task. Tables joined to the result inherit its partitioning, so
    the requested partition count is never below the session default.
    """
    num_tasks = ceil(df.count() / ROWS_PER_TASK)
    num_partitions = max(num_tasks, get_shuffle_partitions(df.sparkSession))

    def repartition_by_key(subset: DataFrame) -> DataFrame:
        return (
            subset.repartition(num_partitions, key)
            if num_tasks > 1
            else subset.repartition(key)
        )

    marked = mark_hot_keys(
        df, find_hot_keys(df, [key], min_partitions=num_tasks), [key]
    )
    non_skewed = combine_fn(
        repartition_by_key(marked.filter("slices IS NULL").select(*df.columns))
    )
    return non_skewed.union(
        repartition_by_key(
            combine_fn(marked.filter("slices IS NOT NULL").select(*df.columns))
        )
    )


def add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `slice` to both sides: hash each fact to one bucket and replicate lookup rows to all."""
    fact_salt = expr(f"coalesce(pmod(hash({spread_by}), slices), 0)")
    lookup_salts = expr("explode(sequence(0, coalesce(slices, 1) - 1))")
    return (
        mark_hot_keys(facts, hot_keys, keys)
        .withColumn("slice", fact_salt)
        .drop("slices"),
        mark_hot_keys(lookup, hot_keys, keys)
        .withColumn("slice", lookup_salts)
        .drop("slices"),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Compute `facts.join(lookup, keys, how)` with `hot_keys` salted. Supports inner and left joins.

    `spread_by` names a column of `facts` that varies within a key. The salt is derived from its hash
    rather than a random number, so a retried task sends every row to the same partition.
    """
    facts, lookup = add_salt(facts, lookup, hot_keys, keys, spread_by)
    return facts.join(lookup, [*keys, "slice"], how).drop("slice")


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    hot_keys: DataFrame,
    key: str,
    when: str,
    value: str,
    spread_by: str,
) -> DataFrame:
    """Join each fact to the `value` of its key's latest change on or before `when`, or null if there is none.

    `changes` must have one non-null value per key and `when`. Both sides are unioned and sorted, and
    the value is forward-filled, so the work is linear regardless of how many changes a key has.
    """
    facts, changes = add_salt(
        facts, changes.select(key, when, value), hot_keys, [key], spread_by
    )
    timeline = facts.withColumn("is_fact", lit(True)).unionByName(
        changes.withColumn("is_fact", lit(False)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(key, "slice")
        .orderBy(when, "is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        value, last(value, ignorenulls=True).over(running_window)
    )
    return forward_filled.filter("is_fact").drop("is_fact", "slice")
