"""Key and join helpers for corpora with null or duplicate ids and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from subtide.operators.skew import find_hot_keys, add_salt
from subtide.storage.scratch import materialize


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def document_key() -> Column:
    """Build a non-null key that distinguishes texts sharing a `doc_id` and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", xxhash64("text").alias("content")
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join `df`, which may be skewed, to `lookup_df`, which must have one row per `join_key`.

    Hot keys are salted by source partition id, which distributes even identical rows. The salted lookup
    is materialized first so that Spark knows its size and broadcasts it only if it is small.
    """
    hot_keys = materialize(find_hot_keys(df, [join_key]))
    salted_df, salted_lookup_df = add_salt(
        df, lookup_df, hot_keys, [join_key], "spark_partition_id()"
    )
    return salted_df.join(
        materialize(salted_lookup_df), [join_key, "slice"], "left"
    ).drop("slice")
