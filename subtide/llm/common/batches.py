"""Helpers for running NumPy over a DataFrame's Arrow batches to add columns or aggregate a matrix."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Iterable[tuple]],
    *input_cols: Column,
) -> DataFrame:
    """Add the columns defined by `schema`, replacing existing columns with the same names.

    `compute` receives one Arrow array per input column for each batch and yields one tuple per row. The
    other columns stay in the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(compute(*columns)), arrow_type)

    # Expand the struct with a generator expression so a downstream filter does not evaluate the UDF again.
    result = inline(array(arrow_udf(compute_batch, struct_type)(*input_cols)))
    return df.select(
        *[quoted_col(name) for name in df.drop(*struct_type.names).columns], result
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def aggregate_matrix(
    df: DataFrame,
    shape: tuple[int, int],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    dtype=np.int64,
) -> np.ndarray:
    """Accumulate every batch of `df` into a zero-initialised matrix using `add_batch(matrix, batch)`.

    Each task builds a partial matrix, and Spark sums the non-zero rows. Only the total is collected
    to the driver, so the result size depends only on `shape`.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(matrix, batch)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        for row_indices in np.array_split(nonzero_rows, len(nonzero_rows) // 8192 + 1):
            yield pa.record_batch(
                {"line": row_indices, "cells": to_list_array(matrix[row_indices])}
            )

    element_type = "long" if np.issubdtype(dtype, np.integer) else "double"
    partial_df = df.mapInArrow(
        aggregate_partition, f"line long, cells array<{element_type}>"
    )
    sum_exprs = ", ".join(f"sum(cells[{column}])" for column in range(shape[1]))
    summed_rows = (
        partial_df.groupBy("line").agg(expr(f"array({sum_exprs}) AS cells")).toArrow()
    )
    total = np.zeros(shape, dtype)
    total[summed_rows["line"].to_numpy()] = to_matrix(summed_rows["cells"], shape[1])
    return total


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of numeric lists, each of length `width`, to a matrix."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), width)
