"""Near-duplicate document detection with SimHash and an exact, tiled Hamming distance search.

If two fingerprints differ in r bits, their popcounts differ by at most r. The same bound holds for the
L1 distance between their per-segment popcounts. Distinct fingerprints are therefore grouped into tiles
with equal popcounts, and only tiles whose popcounts are within the radius are compared, using XOR and
popcount. This pruning has no false negatives. Larger corpora use more segments, which keeps the number
of comparisons per fingerprint nearly constant.
"""

from collections.abc import Iterator
from itertools import islice, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    expr,
    lower,
    lpad,
    pmod,
    xxhash64,
    zip_with,
)

from subtide.llm.common.batches import with_computed_columns
from subtide.llm.common.components import find_local_components, assign_components
from subtide.llm.common.rows import (
    document_key,
    lookup_join,
    unique_column_name,
    utf8_bytes,
)
from subtide.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
# Shuffling a fingerprint to one additional tile costs roughly this many comparisons.
COMPARISONS_PER_TRANSFER = 1024


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text shorter than a shingle forms one shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id for each row of `docs` (doc_id, text).

    Fingerprints within Hamming distance `radius` are connected, and component_id is the smallest doc_id
    in the connected component. Null and blank texts have fingerprint zero and are matched like any other.
    Texts are never truncated. Rows with duplicate IDs are treated as separate documents. component_id is
    null only if every doc_id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _group_fingerprints(fingerprints, radius, tile_rows).select(
        "node", "leader"
    )
    return lookup_join(fingerprints, components, "node").select(
        "key.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, preserving all columns.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by a hash of the
    text. Among rows with the same ID and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    components = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), radius, tile_rows
    )
    representatives = materialize(
        components.filter("leader = first").select(col("leader").alias(key_col))
    )
    # Cast the key to its exact stored type so the join reuses the deduplication partitioning without a second shuffle.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(representatives.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> Iterator[tuple]:
        return ((fingerprint(text.as_py(), shingle_words),) for text in texts)

    keyed_docs = docs.select(document_key().alias("key"), "text")
    return materialize(
        with_computed_columns(
            keyed_docs, "node long", fingerprint_batch, utf8_bytes("text")
        ).drop("text")
    )


def _group_fingerprints(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Assign a component to each distinct fingerprint, deduplicating first to avoid redundant work."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    return assign_components(nodes, find_hamming_edges(nodes, radius, tile_rows))


def find_hamming_edges(
    nodes: DataFrame, radius: int, tile_rows: int, segments: int | None = None
) -> DataFrame:
    """Return edges (left, right) that directly or transitively connect distinct `node` values within `radius` bits."""
    segments = segments or choose_segment_count(nodes.count(), radius)
    masks = [
        np.uint64(sum(1 << bit for bit in bits)).astype(np.int64).item()
        for bits in _segment_bits(segments)
    ]
    popcounts = array(*[bit_count(col("node").bitwiseAND(mask)) for mask in masks])
    node_popcounts = nodes.select("node", popcounts.alias("counts"))

    # Hash-partition fingerprints with equal popcounts into as many tiles as needed.
    tile_counts = materialize(
        node_popcounts.groupBy("counts").agg(
            ceil(F.count("*") / tile_rows).alias("tiles")
        )
    )
    tiled = lookup_join(node_popcounts, tile_counts, "counts").withColumn(
        "tile", pmod(xxhash64("node"), "tiles")
    )
    tiles = materialize(
        tiled.groupBy("counts", "tile").agg(collect_list("node").alias("members"))
    )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["members"], batch["other_members"])
            edges = [
                _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in pairs
            ]
            yield pa.record_batch(
                [np.concatenate(endpoints) for endpoints in zip(*edges)],
                names=["left", "right"],
            )

    return _candidate_tile_pairs(tiles, tile_counts, segments, radius).mapInArrow(
        compare_pairs, "left long, right long"
    )


def _candidate_tile_pairs(
    tiles: DataFrame, tile_counts: DataFrame, segments: int, radius: int
) -> DataFrame:
    """Return the members of each unordered tile pair whose popcounts are within L1 distance `radius`.

    Candidates come from an equi-join on popcounts, so pruned pairs are never generated. Both joins that
    carry fingerprints include the tile in the join key, which spreads skewed popcounts across tasks.
    """

    def prefix_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*[f"other_{name}" for name in df.columns])

    forward_deltas = [
        delta
        for delta in _segment_count_deltas(segments, radius)
        if delta >= (0,) * segments
    ]
    deltas_sql = ", ".join(
        f"array({', '.join(map(str, delta))})" for delta in forward_deltas
    )
    return (
        tile_counts.withColumn("step", expr(f"explode(array({deltas_sql}))"))
        .withColumn(
            "other_counts",
            zip_with("counts", "step", lambda count, delta: count + delta),
        )
        .join(prefix_columns(tile_counts), "other_counts")
        .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
        .join(tiles, ["counts", "tile"])
        .withColumn(
            "other_tile",
            expr(
                "explode(sequence(if(counts = other_counts, tile, 0), other_tiles - 1))"
            ),
        )
        .join(prefix_columns(tiles), ["other_counts", "other_tile"])
        .select("members", "other_members")
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs within Hamming distance `radius` across two tiles, reduced to one edge per fingerprint."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_idx, right_idx = np.divmod(np.flatnonzero(distances <= radius), len(right))
    is_distinct = left[left_idx] != right[right_idx]
    return find_local_components(
        left[left_idx[is_distinct]], right[right_idx[is_distinct]]
    )


def _segment_bits(segments: int) -> list[range]:
    return [range(segment, FINGERPRINT_BITS, segments) for segment in range(segments)]


def _segment_count_deltas(segments: int, radius: int) -> list[tuple[int, ...]]:
    """Enumerate the per-segment popcount deltas that can result from flipping at most `radius` bits."""
    if not segments:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _segment_count_deltas(segments - 1, radius - abs(delta))
    ]


def choose_segment_count(num_fingerprints: int, radius: int) -> int:
    """Return the segment count with the lowest expected cost. The choice does not affect which matches are found."""

    def estimate_cost(segments: int) -> float:
        num_neighbours = sum(
            2**k * comb(segments, k) * comb(radius, k) for k in range(radius + 1)
        )
        collision_prob = prod(
            comb(2 * len(bits), len(bits)) / 4 ** len(bits)
            for bits in _segment_bits(segments)
        )
        return num_neighbours * (
            num_fingerprints * collision_prob + COMPARISONS_PER_TRANSFER
        )

    return min(range(1, FINGERPRINT_BITS + 1), key=estimate_cost)
