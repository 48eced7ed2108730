"""Parallel prefix scan over chunk state maps, with each level implemented as a Spark aggregation.

The up-sweep composes each block of adjacent maps into a single map at the next level. The down-sweep gives each
block its entry state and token count, then propagates them through the block's maps. No task needs more than
one block of a text, and a text with n chunks takes log(n) levels.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from subtide.llm.common.batches import with_computed_columns
from subtide.llm.tokens.transducer import StateMap, Transducer
from subtide.operators.frames import aggregate

STATE_MAP_TYPE = "struct<head: string, tokens: long, exit: string>"


def prefix_scan(
    maps: DataFrame, max_length: int, block_size: int, transducer: Transducer
) -> DataFrame:
    """Compute the inclusive `prefix` map within its text for each distinct row of `maps` (key, length, number, map).

    Each text has `length` maps, numbered from 0. `length` must not exceed `max_length`.
    """

    def reduce_blocks(blocks: pa.Array) -> Iterator[tuple]:
        for block in blocks:
            yield (reduce(transducer.compose, _decode_state_maps(block)),)

    def scan_blocks(blocks: pa.Array, entry_maps: pa.Array) -> Iterator[tuple]:
        start_map = transducer.opening()
        for block, entry_map in zip(blocks, entry_maps.to_pylist()):
            initial_map = StateMap(**entry_map) if entry_map else start_map
            yield (
                list(
                    accumulate(
                        _decode_state_maps(block),
                        transducer.compose,
                        initial=initial_map,
                    )
                )[1:],
            )

    blocks = _group_into_blocks(maps, block_size)
    if max_length > block_size:
        # Only non-final blocks are passed to the next level, which excludes most texts entirely.
        non_final = maps.withColumn("length", expr(f"(length - 1) div {block_size}"))
        non_final = _group_into_blocks(
            non_final.filter(f"number div {block_size} < length"), block_size
        )
        parent_maps = with_computed_columns(
            non_final, f"map {STATE_MAP_TYPE}", reduce_blocks, col("maps")
        ).withColumnRenamed("block", "number")
        entry_maps = prefix_scan(
            parent_maps, (max_length - 1) // block_size, block_size, transducer
        )
        entry_maps = entry_maps.selectExpr(
            "key", "number + 1 AS block", "prefix AS entry"
        )
        seeded = blocks.join(entry_maps, ["key", "block"], "left")
    else:
        seeded = blocks.withColumn("entry", lit(None).cast(STATE_MAP_TYPE))
    scanned = with_computed_columns(
        seeded,
        f"prefixes array<{STATE_MAP_TYPE}>",
        scan_blocks,
        col("maps"),
        col("entry"),
    )
    exploded = scanned.select(
        "key", "block", posexplode("prefixes").alias("place", "prefix")
    )
    return exploded.selectExpr(
        "key", f"block * {block_size} + place AS number", "prefix"
    )


def _group_into_blocks(maps: DataFrame, block_size: int) -> DataFrame:
    """Collect the ordered `maps` for each `block` of a text, deduplicating the identical maps of duplicate rows."""
    return aggregate(
        maps,
        ["key", expr(f"number div {block_size} AS block")],
        length="max(length)",
        maps="sort_array(collect_set(struct(number, map))).map",
    )


def _decode_state_maps(block: pa.ListScalar) -> list[StateMap]:
    return [StateMap(**fields) for fields in block.as_py()]
