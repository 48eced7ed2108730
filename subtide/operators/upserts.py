"""Upsert numbered batches of changed rows into a table, since plain Parquet does not support MERGE.

A batch replaces all existing rows for the keys it contains. Keys may be composite, and matching is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# Metadata columns that a batch adds to the target table's schema.
BATCH_COLUMNS = {"is_kept": "boolean", "batch_no": "int"}


def as_batch(df: DataFrame, batch_no: int, keep_condition: str) -> DataFrame:
    """Add batch metadata to `df`. Rows failing the SQL `keep_condition` become tombstones that only clear their key."""
    return df.withColumns({"is_kept": expr(keep_condition), "batch_no": lit(batch_no)})


def get_latest_records(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact several batches into one, numbered 0, keeping the rows from each key's latest batch."""
    latest_batch_no = F.max("batch_no").over(Window.partitionBy(*keys))
    latest_records = (
        batches.withColumn("last_batch", latest_batch_no)
        .filter("batch_no = last_batch")
        .drop("last_batch")
    )
    return latest_records.withColumn("batch_no", lit(0))


def merge(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with one batch of upserts and deletes applied."""
    changed_keys = batch.select(*[col(name).alias(f"changed_{name}") for name in keys])
    unchanged = target.join(
        changed_keys,
        [col(name).eqNullSafe(col(f"changed_{name}")) for name in keys],
        "left_anti",
    )
    return unchanged.unionByName(batch.filter("is_kept").select(*target.columns))
