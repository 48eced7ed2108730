"""DataFrame helpers for named aggregations, moving small datasets to and from the driver, and concurrent jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow transfers them to the JVM without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising if it exceeds `limit` rows rather than truncating or exhausting memory."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def aggregate(
    input_df: DataFrame, by: Sequence[Column | str], **measures: Column | str
) -> DataFrame:
    """Run `groupBy(by).agg(...)`, aliasing each measure to its keyword. Strings are parsed as SQL expressions."""
    aggs = [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in measures.items()
    ]
    return input_df.groupBy(*by).agg(*aggs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent actions concurrently in the caller's job group and return their results."""
    # Each thread needs its own copy of the caller's local properties, since a running query stores its settings there.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
