"""Count state transitions in ordered sequences, including sequences too long for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    width_bucket,
)

from subtide.operators.frames import aggregate
from subtide.operators.skew import find_hot_keys, mark_hot_keys

MAX_BUCKETS_PER_DAY = 1_024


def _bucket_events(
    events: DataFrame, key_col: str, day_col: str, event_id_col: str
) -> DataFrame:
    """Deduplicate events and add the bucket column `piece`: (day, id range) for hot keys, null otherwise."""
    hot_keys = find_hot_keys(
        events,
        [key_col],
        F.min(event_id_col).alias("lowest_id"),
        F.max(event_id_col).alias("highest_id"),
    )
    id_range = width_bucket(
        event_id_col,
        "lowest_id",
        "highest_id",
        least("slices", lit(MAX_BUCKETS_PER_DAY)),
    )
    bucket = when(
        col("slices").isNotNull(), struct(day_col, id_range.alias("id_range"))
    )
    return mark_hot_keys(events.distinct(), hot_keys, [key_col]).select(
        *events.columns, bucket.alias("piece")
    )


def count_transitions(
    events: DataFrame, key_col: str, day_col: str, event_id_col: str, state_col: str
) -> DataFrame:
    """Count the transitions (`steps`) from each `previous` state to each state, across all keys.

    A key's events are ordered by `day_col` (nulls first), then `event_id_col`; `previous` is null for the
    first event. `key_col` and `state_col` must not contain nulls. Duplicate rows are counted once.

    Hot keys are bucketed by day and id range so that their events can be sorted in parallel. Only the
    first and last event of each bucket are then linked in a single task. Other keys use one bucket each.
    """
    bucket_window = Window.partitionBy(key_col, "piece").orderBy(day_col, event_id_col)
    with_neighbors = _bucket_events(
        events.select(key_col, day_col, event_id_col, state_col),
        key_col,
        day_col,
        event_id_col,
    ).withColumns(
        {
            "previous": lag(state_col).over(bucket_window),
            "following": lead(state_col).over(bucket_window),
        }
    )

    # Keep bucket boundary events as individual rows with their sort position; pre-aggregate all other transitions.
    is_boundary = col("piece").isNotNull() & (
        col("previous").isNull() | col("following").isNull()
    )
    position = when(is_boundary, struct(key_col, day_col, event_id_col)).alias("place")
    partial_counts = aggregate(
        with_neighbors, [position, "previous", state_col], steps="count(*)"
    )

    # Link each bucket's first event to the previous bucket's last. Pre-aggregated rows each get their own window.
    transition_key = when(col("place").isNull(), struct("previous", state_col))
    previous_boundary = lag(state_col).over(
        Window.partitionBy(f"place.{key_col}", transition_key).orderBy("place")
    )
    previous_state = coalesce(
        "previous", when(col("place").isNotNull(), previous_boundary)
    )
    return aggregate(
        partial_counts.withColumn("previous", previous_state),
        ["previous", state_col],
        steps="sum(steps)",
    )
