"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from subtide.session import get_scratch_root
from subtide.storage.files import ManagedFolder


def create_session_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when Spark stops."""
    folder = ManagedFolder(spark, get_scratch_root(spark), "subtide")
    folder.remove_when_spark_stops()
    return folder.path


def _write(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage. Files are kept until Spark stops, so lazy results can depend on them."""
    return _write(
        rows.sparkSession, rows, f"{create_session_folder(rows.sparkSession)}/rows"
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly write `rows` to shared storage, yield them as a DataFrame in `spark`, and delete the files on exit."""
    folder = ManagedFolder(spark, get_scratch_root(spark), "subtide")
    try:
        yield _write(spark, rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Partitioning is preserved, and lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
