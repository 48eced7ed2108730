"""Validation of a warehouse's primary and foreign key constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame


class KeyViolation(ValueError):
    """Raised when a commit would violate a primary or foreign key constraint."""


def validate_key(
    table_name: str, df: DataFrame, column: str, parent_name: str, parent_df: DataFrame
) -> None:
    """Raise `KeyViolation` unless every value of `column` in `df` is unique, non-null and present in `parent_df`."""
    parent_keys_df = parent_df.selectExpr(column, "true AS is_known").distinct()
    key_counts_df = df.groupBy(column).count().join(parent_keys_df, column, "left")
    if violation := key_counts_df.filter("count > 1 OR is_known IS NULL").first():
        constraint = (
            "primary key"
            if violation.is_known or violation[column] is None
            else f"foreign key to {parent_name}"
        )
        raise KeyViolation(
            f"{table_name}: {column} {violation[column]} breaks the {constraint}"
        )
