"""Compute expected visit counts in an absorbing Markov chain by repeated squaring.

Expected visits are the sum of all powers of the transition matrix. Each iteration doubles the number of
terms summed, until the unabsorbed probability mass falls below `TOLERANCE`. Journeys of a billion steps
therefore need about 35 iterations, and typical ones 8.

The matrix is stored as a table with one record per row of each block. Every iteration is one distributed
block matrix multiplication, materialized to shared storage. Its cost depends only on the number of states,
and is cubic in that number.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, expr, row_number

from subtide.operators.frames import aggregate, union_all
from subtide.storage.scratch import materialize

TOLERANCE = 1e-12
MAX_DOUBLINGS = 64
STATES_PER_BLOCK = 1_500
MATRIX_ROW_SCHEMA = (
    "row_block int, column_block int, line int, power binary, total binary, mass double"
)


def expected_visits(
    transitions: DataFrame,
    start: str,
    end: str,
    states_per_block: int = STATES_PER_BLOCK,
) -> DataFrame:
    """Return expected visit counts for each `state` in `transitions` (source, target, chance).

    `from_start` counts visits to the state by a walk from `start`, `from_itself` counts visits to the state
    by a walk from that state, and `to_end` counts visits to `end` by a walk from that state. A walk's
    initial state counts as a visit.
    """
    states, num_blocks, block_size = _assign_state_blocks(transitions, states_per_block)
    matrix_rows = _build_transition_matrix(transitions, states, block_size)
    for _ in range(MAX_DOUBLINGS):
        matrix_rows = materialize(
            _double_power_series(matrix_rows, num_blocks, block_size)
        )
        if (matrix_rows.agg(F.sum("mass")).first()[0] or 0) <= TOLERANCE:
            break
    else:
        raise ArithmeticError("some walks of the chain never end")

    def locate_state(state: str) -> tuple[int, int]:
        return states.filter(col("state") == state).select(
            "block", "place"
        ).first() or (-1, 0)

    (start_block, start_offset), (end_block, end_offset) = locate_state(
        start
    ), locate_state(end)
    matrix_rows = matrix_rows.withColumn("total", _numbers("total"))
    start_rows = matrix_rows.filter(
        f"row_block = {start_block} AND line = {start_offset}"
    )
    entries = [
        states,
        start_rows.selectExpr(
            "column_block AS block", "posexplode(total) AS (place, from_start)"
        ),
        matrix_rows.selectExpr(
            "row_block AS block",
            "line AS place",
            "if(column_block = row_block, total[line], 0) AS returns",
            f"if(column_block = {end_block}, total[{end_offset}], 0) AS to_end",
        ),
    ]
    return aggregate(
        union_all(entries).fillna(0.0),
        ["block", "place"],
        state="max(state)",
        from_start=F.sum("from_start") + count_if(col("state") == start),
        from_itself="sum(returns) + 1",
        to_end=F.sum("to_end") + count_if(col("state") == end),
    ).filter("state IS NOT NULL")


def _assign_state_blocks(
    transitions: DataFrame, states_per_block: int
) -> tuple[DataFrame, int, int]:
    """Return each state's hash-assigned `block` and offset (`place`), the block count, and the largest block size."""
    states = transitions.selectExpr(
        "explode(array(source, target)) AS state"
    ).distinct()
    num_blocks = max(ceil(states.count() / states_per_block), 1)
    offset = row_number().over(Window.partitionBy("block").orderBy("state")) - 1
    indexed = materialize(
        states.selectExpr(
            "state", f"pmod(hash(state), {num_blocks}) AS block"
        ).withColumn("place", offset)
    )
    return (
        indexed,
        num_blocks,
        indexed.selectExpr("coalesce(max(place) + 1, 0)").first()[0],
    )


def _build_transition_matrix(
    transitions: DataFrame, states: DataFrame, block_size: int
) -> DataFrame:
    entries = transitions.join(states.toDF("source", "row_block", "line"), "source")
    entries = entries.join(states.toDF("target", "column_block", "place"), "target")
    row_keys = ["row_block", "column_block", "line"]
    sparse = aggregate(
        entries,
        row_keys,
        chances="map_from_entries(collect_list(struct(place, chance)))",
    )
    dense = expr(
        f"transform(sequence(0, {block_size - 1}), place -> coalesce(chances[place], 0))"
    )
    return sparse.select(*row_keys, _pack_doubles(dense).alias("power")).withColumn(
        "total", col("power")
    )


def _pack_doubles(values: Column) -> Column:
    """Serialize an array of doubles to bytes, so Spark can store it and pass it to Python without per-element work."""

    @arrow_udf("binary")
    def pack(rows: pa.Array) -> pa.Array:
        return pa.array([row.values.to_numpy().tobytes() for row in rows], pa.binary())

    return pack(values)


def _numbers(packed_col: str) -> Column:
    @arrow_udf("array<double>")
    def unpack(rows: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(row.as_py()) for row in rows], pa.list_(pa.float64())
        )

    return unpack(packed_col)


def _double_power_series(
    matrix_rows: DataFrame, num_blocks: int, block_size: int
) -> DataFrame:
    """Given the n-th matrix `power` and the sum of the first n powers (`total`), compute both for 2n."""
    block_indices = f"explode(sequence(0, {num_blocks - 1}))"
    left = matrix_rows.selectExpr(
        "row_block AS i", f"{block_indices} AS j", "column_block AS k", "line", "power"
    )
    right = matrix_rows.selectExpr(
        f"{block_indices} AS i",
        "column_block AS j",
        "row_block AS k",
        "line",
        "power",
        "total",
    )
    operands = union_all([left, right]).repartitionById(
        num_blocks**2, col("i") * num_blocks + col("j")
    )

    def unpack_row(packed: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(packed.as_buffer())

    def compute_output_block(
        i: int, rows: Iterable[pa.StructScalar]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute one block of `power` and `total`, loading only one pair of input blocks at a time."""
        power, total = np.zeros((2, block_size, block_size))
        for k, pair_rows in groupby(rows, key=lambda row: row["k"].as_py()):
            left_power, right_power, right_total = np.zeros((3, block_size, block_size))
            for row in pair_rows:
                row_index = row["line"].as_py()
                if row["total"].is_valid:
                    right_power[row_index], right_total[row_index] = unpack_row(
                        row["power"]
                    ), unpack_row(row["total"])
                else:
                    left_power[row_index] = unpack_row(row["power"])
            power += left_power @ right_power
            total += left_power @ right_total + (k == i) * right_total
        return power, total

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (i, j), block_rows in groupby(
            rows, key=lambda row: (row["i"].as_py(), row["j"].as_py())
        ):
            power, total = compute_output_block(i, block_rows)
            row_block, column_block, row_index = np.array(
                [[i] * block_size, [j] * block_size, range(block_size)], np.int32
            )
            position = {
                "row_block": row_block,
                "column_block": column_block,
                "line": row_index,
            }
            packed = {
                "power": list(map(bytes, power)),
                "total": list(map(bytes, total)),
            }
            yield pa.record_batch({**position, **packed, "mass": power.sum(axis=1)})

    return operands.sortWithinPartitions("i", "j", "k").mapInArrow(
        multiply_blocks, MATRIX_ROW_SCHEMA
    )
