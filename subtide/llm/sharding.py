"""Deterministically shuffle rows into evenly sized shards, using only native Spark expressions.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers. The shard and slot are the
remainder and quotient of the permuted number divided by the shard count. Given the seed and the row count, the
mapping between rows and slots can be computed in either direction without a lookup table.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil, isqrt, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from subtide.llm.common.batches import quoted_col
from subtide.llm.common.rows import unique_column_name
from subtide.operators.frames import create_local_df
from subtide.storage.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
PLACE_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers 0 to `size` - 1.

    The network's domain size is the smallest perfect square >= `size`, with each value split into two digits.
    Out-of-range results are fed back through the network until they fall in range (cycle walking).
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, index: Column) -> Column:
        return self._walk(index, backward=False)

    def backward(self, position: Column) -> Column:
        """Return the index that `forward` maps to `position`."""
        return self._walk(position, backward=True)

    @property
    def _side(self) -> int:
        return isqrt(max(self.size, 1) - 1) + 1

    @property
    def _longest_walk(self) -> int:
        """Cycle-walking step limit. Out-of-range values never repeat, and any longer walk has probability < 2^-64."""
        domain_size = self._side**2
        num_out_of_range = domain_size - max(self.size, 1)
        return 1 + (
            num_out_of_range
            and min(
                num_out_of_range,
                ceil((64 + log2(domain_size)) / log2(domain_size / num_out_of_range)),
            )
        )

    def _walk(self, start: Column, backward: bool) -> Column:
        def step(value: Column, step_index: Column) -> Column:
            return when((step_index > 0) & (value < self.size), value).otherwise(
                self._network(value, backward)
            )

        def check_in_range(value: Column) -> Column:
            return when(value < self.size, value).otherwise(
                raise_error("a cycle walk is too long for this seed")
            )

        return aggregate(
            sequence(lit(0), lit(self._longest_walk - 1)),
            start.cast("long"),
            step,
            check_in_range,
        )

    def _network(self, value: Column, backward: bool) -> Column:
        radix = lit(self._side).cast("long")

        def apply_round(state: Column, round_number: Column) -> Column:
            def hash_digit(digit: Column) -> Column:
                return pmod(
                    xxhash64(lit(self.seed).cast("long"), round_number, digit), radix
                )

            high = call_function("div", state, radix)
            low = state % radix
            if backward:
                return pmod(low - hash_digit(high), radix) * radix + high
            return low * radix + pmod(high + hash_digit(low), radix)

        round_numbers = sequence(lit(1).cast("long"), lit(self.rounds))
        return aggregate(
            reverse(round_numbers) if backward else round_numbers, value, apply_round
        )


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Add or replace the `row_number`, `shard` and `slot` columns of `docs`.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on the rows
    and the seed, not on the input partitioning. Null ids sort first, ties are broken by a hash of the whole
    row, and each duplicate row gets its own slot. Null, empty and long texts get no special handling, and
    empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, num_rows = _add_row_numbers(
        docs.drop("row_number", "shard", "slot"), order_by
    )
    permuted_df = numbered_df.withColumn(
        "shard", FeistelPermutation(num_rows, seed).forward(col("row_number"))
    )
    return permuted_df.withColumns(
        {
            "shard": expr(f"int(shard % {num_shards})"),
            "slot": expr(f"shard div {num_shards}"),
        }
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the `row_number` that `assign_shards` maps to `shard` and `slot`, given the total row count."""
    return FeistelPermutation(num_rows, seed).backward(slot * num_shards + shard)


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Files hold sorted slot ranges, so a shard can span tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _add_row_numbers(df: DataFrame, order_by: str) -> tuple[DataFrame, int]:
    """Return `df` with a contiguous `row_number` column, and the total row count.

    Rows are range-partitioned, sorted in parallel and materialized, which fixes each row's position within
    its partition. Only one count per partition is collected, and one offset per partition is broadcast.
    """
    hash_col, salt_col, id_col, partition_col, offset_col = (
        unique_column_name(df, name)
        for name in ("content", "origin", "place", "part", "shift")
    )
    row_hash = xxhash64(*[quoted_col(name).cast("string") for name in df.columns])
    # Salt the range key with the source partition id, so that large groups of duplicate rows don't cause skew.
    keyed_df = df.withColumns({hash_col: row_hash, salt_col: spark_partition_id()})
    sorted_df = keyed_df.repartitionByRange(
        order_by, hash_col, salt_col
    ).sortWithinPartitions(order_by, hash_col)
    indexed_df = materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id()).drop(
            hash_col, salt_col
        )
    )
    indexed_df = indexed_df.withColumn(partition_col, shiftright(id_col, PLACE_BITS))

    partition_sizes = sorted(indexed_df.groupBy(partition_col).count().collect())
    cumulative_sizes = [0, *accumulate(size for _, size in partition_sizes)]
    offsets = [
        (partition_id, start - (partition_id << PLACE_BITS))
        for (partition_id, _), start in zip(partition_sizes, cumulative_sizes)
    ]
    joined_df = indexed_df.join(
        broadcast(
            create_local_df(
                df.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
            )
        ),
        partition_col,
    )
    return (
        joined_df.withColumn("row_number", col(id_col) + col(offset_col)).drop(
            id_col, partition_col, offset_col
        ),
        cumulative_sizes[-1],
    )
