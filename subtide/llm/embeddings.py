"""Near-duplicate embedding detection by collision counting over sorted one-dimensional projections.

Unit vectors at distance d lie about d apart on a Gaussian projection. Each projection is sorted, and every
vector collides with those inside a window centred on itself. Pairs that collide in enough projections are
verified by exact cosine similarity. The minimum count is derived from the binomial distribution and target recall.

A window wide enough for near-duplicates also contains a fixed fraction of all unrelated vectors, so searching the
whole table at once would take quadratic time. Random-hyperplane LSH therefore partitions it into buckets (`cell`)
that one task can sort, using as many hash tables (`cut`) as the recall requires. A pair is counted only in the
first bucket it shares. Only the projections, quantised to one byte each, are shuffled for every hash table; full
vectors are shuffled only to the buckets where they have a candidate pair to verify.
"""

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from subtide.llm.common.batches import to_matrix, with_computed_columns
from subtide.llm.common.components import find_local_components, assign_components
from subtide.llm.common.rows import lookup_join
from subtide.llm.common.words import normalise_rows
from subtide.storage.scratch import materialize

# Window half-width, in standard deviations of the projected difference of two vectors at the similarity threshold.
WINDOW_DEVIATIONS = 1.6
# Quantisation scale for projections. Window widths are rounded up so that no collision is lost.
STEPS_PER_UNIT = 25


class SearchPlan(NamedTuple):
    """Parameters for finding pairs with a cosine similarity of at least `threshold`; see `calibrate_search`."""

    threshold: float
    projections: int
    half_window: int
    min_collisions: int
    hyperplanes: int
    cuts: int
    seed: int


def calibrate_search(
    num_vectors: int,
    threshold: float,
    recall: float,
    projections: int,
    tile_rows: int,
    seed: int,
) -> SearchPlan:
    """Build a plan that finds a pair exactly at `threshold` with probability `recall`, higher for closer pairs.

    The false-negative budget is split evenly between pairs with too few collisions and pairs that share no bucket.
    """
    if not (
        0 < threshold < 1
        and 0 < recall < 1
        and 0 < projections < 256
        and 0 < tile_rows <= 16384
    ):
        raise ValueError(
            "need threshold and recall between 0 and 1, up to 255 projections and up to 16384 tile rows"
        )
    miss_budget = (1 - recall) / 2
    hit_prob = erf(WINDOW_DEVIATIONS / sqrt(2))
    pmf = [
        comb(projections, k) * hit_prob**k * (1 - hit_prob) ** (projections - k)
        for k in range(projections)
    ]
    min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_budget, side="right"))

    hyperplanes = ceil(log2(max(num_vectors / tile_rows, 1)))
    separation_prob = 1 - (1 - acos(threshold) / pi) ** hyperplanes
    num_hash_tables = (
        ceil(log(miss_budget) / log(separation_prob)) if separation_prob else 1
    )
    half_window = ceil(STEPS_PER_UNIT * WINDOW_DEVIATIONS * sqrt(2 - 2 * threshold))
    return SearchPlan(
        threshold,
        projections,
        half_window,
        min_collisions,
        hyperplanes,
        num_hash_tables,
        seed,
    )


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    projections: int = 32,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of `vectors` (vec_id, embedding).

    Pairs found with a double-precision cosine similarity of at least `threshold` are linked. component_id
    is the smallest vec_id in the connected component, and the rows with that id are kept. Links are counted
    and merged within each task, so a large near-duplicate cluster is never materialised as a full edge list.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked; nor are
    vectors of different dimensions. Identical vectors, including duplicate rows, are always linked. A null id is
    never used as a component's id and is not kept. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    )
    digest = struct(
        xxhash64("embedding").alias("one"), xxhash64(lit(1), "embedding").alias("other")
    )
    hashed = vectors.select(
        "vec_id", "embedding", when(is_valid, digest).alias("digest")
    )
    distinct = (
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    plan = calibrate_search(
        nodes.count(), threshold, recall, projections, tile_rows, seed
    )
    matches = materialize(
        _find_similar_nodes(
            nodes.select("node", "copies", "embedding"), plan, tile_rows
        )
    )
    components = (
        assign_components(
            nodes.drop("embedding"),
            matches.selectExpr("node AS left", "root AS right").distinct(),
        )
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr("digest", "coalesce(links, 0) + copies - 1 AS n_links", "leader")
    )
    return lookup_join(hashed.drop("embedding"), components, "digest").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(leader, vec_id), false) AS kept",
    )


def _find_similar_nodes(
    nodes: DataFrame, plan: SearchPlan, tile_rows: int
) -> DataFrame:
    """Return the linked nodes of each tile pair, with their local `links` count and local component `root`."""

    def select_candidates(table: pa.Table) -> pa.Table:
        queries, points, _ = _find_candidates(table, plan)
        return table.select(["node", "cell"]).take(np.union1d(queries, points))

    def verify(table: pa.Table) -> pa.Table:
        return _verify_candidates(table, plan)

    sketches = materialize(_project_embeddings(nodes, plan))
    exploded = sketches.select(
        "node", "projected", "length", posexplode("cells").alias("cut", "sides")
    )
    bucketed = exploded.select(
        "node", "projected", struct("cut", "length", "sides").alias("cell")
    )
    candidates = _group_by_tile_pair(bucketed, tile_rows).applyInArrow(
        select_candidates, bucketed.select("node", "cell").schema
    )

    candidate_buckets = candidates.groupBy("node").agg(
        collect_set("cell").alias("wanted_in")
    )
    candidate_vectors = materialize(
        materialize(candidate_buckets).join(sketches, "node").join(nodes, "node")
    )
    bucketed_vectors = candidate_vectors.withColumn("cell", explode("wanted_in")).drop(
        "wanted_in", "length"
    )
    # Most buckets have few vectors left, so merge buckets by hash into groups of about one tile.
    merged_bucket_id = pmod(
        xxhash64("cell.sides"), lit(candidate_vectors.count() // tile_rows + 1)
    )
    rebucketed = bucketed_vectors.withColumn(
        "cell", col("cell").withField("sides", merged_bucket_id)
    )
    return _group_by_tile_pair(rebucketed, tile_rows).applyInArrow(
        verify, "node long, links long, root long"
    )


def _group_by_tile_pair(bucketed: DataFrame, tile_rows: int) -> GroupedData:
    """Group rows by `cell`. To limit skew, split oversized buckets into tiles by hash, with one group per tile pair."""
    oversized = (
        bucketed.groupBy("cell")
        .agg(F.ceil(count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    return (
        lookup_join(bucketed, oversized, "cell")
        .withColumn("tile", expr("pmod(xxhash64(node), coalesce(tiles, 1))"))
        .withColumn("partner", expr("explode(sequence(0, coalesce(tiles, 1) - 1))"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("tiles", "partner")
        .groupBy("cell", "low", "high")
    )


def _project_embeddings(nodes: DataFrame, plan: SearchPlan) -> DataFrame:
    """Compute each node's dimension (`length`), quantised `projected` values and bucket per hash table (`cells`)."""

    def compute_sketches(embeddings: pa.Array) -> Iterator[tuple]:
        dims = embeddings.value_lengths().to_numpy()
        projected = np.zeros((len(embeddings), plan.projections), np.int8)
        buckets = np.zeros((len(embeddings), plan.cuts), np.int64)
        for dim in np.unique(dims):
            dim_mask = dims == dim
            rng = np.random.default_rng(plan.seed)
            vectors = normalise_rows(
                _rescale_embeddings(embeddings.filter(dim_mask), dim)
            )
            values = vectors @ rng.standard_normal((dim, plan.projections))
            projected[dim_mask] = np.floor(values * STEPS_PER_UNIT).clip(-128, 127)
            for table_index in range(plan.cuts):
                sign_bits = vectors @ rng.standard_normal((dim, plan.hyperplanes)) > 0
                buckets[dim_mask, table_index] = sign_bits @ (
                    1 << np.arange(plan.hyperplanes)
                )
        return zip(dims.tolist(), map(bytes, projected), buckets.tolist())

    sketches = with_computed_columns(
        nodes,
        "length int, projected binary, cells array<long>",
        compute_sketches,
        col("embedding"),
    )
    return sketches.select("node", "length", "projected", "cells")


def _rescale_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to double precision and scale each by a power of two so that squaring cannot overflow."""
    vectors = to_matrix(embeddings, dim).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def collision_counts(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count, for each query and point, the projections (columns) in which the point lies in the query's window."""
    counts = np.zeros((len(queries), len(points)), np.uint8)
    ranks = np.empty(len(points), np.uint16)
    for centres, values in zip(queries.T, points.T):
        order = np.argsort(values)
        ranks[order] = np.arange(len(points))
        start = np.searchsorted(
            values[order], centres - half_window, side="left"
        ).astype(np.uint16)
        stop = np.searchsorted(
            values[order], centres + half_window, side="right"
        ).astype(np.uint16)
        # Unsigned subtraction wraps ranks before the window to large values, so one comparison checks both bounds.
        counts += (ranks - start[:, None] < (stop - start)[:, None]).view(np.uint8)
    return counts


def _find_candidates(
    table: pa.Table, plan: SearchPlan
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each tile's candidate row indices and a boolean matrix of the pairs that reach `min_collisions`."""
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()
    tiles = table["tile"].to_numpy()
    queries = np.flatnonzero(tiles == low)
    points = np.flatnonzero(tiles == high)
    projected = (
        np.frombuffer(b"".join(table["projected"].to_pylist()), np.int8)
        .reshape(len(table), -1)
        .astype(int)
    )
    is_candidate = (
        collision_counts(projected[queries], projected[points], plan.half_window)
        >= plan.min_collisions
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    query_mask = is_candidate.any(axis=1)
    point_mask = is_candidate.any(axis=0)
    return (
        queries[query_mask],
        points[point_mask],
        is_candidate[query_mask][:, point_mask],
    )


def _verify_candidates(table: pa.Table, plan: SearchPlan) -> pa.Table:
    bucket = table["cell"][0].as_py()
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    queries, points, is_candidate = _find_candidates(table, plan)
    *earlier_hashes, current_hashes = to_matrix(table["cells"], plan.cuts).T[
        : bucket["cut"] + 1
    ]
    is_candidate &= current_hashes[queries, None] == current_hashes[points]
    for hashes in earlier_hashes:
        is_candidate &= hashes[queries, None] != hashes[points]

    vectors = _rescale_embeddings(table["embedding"], bucket["length"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[queries] @ vectors[points].T / np.outer(norms[queries], norms[points])
    )
    rows, columns = np.nonzero(is_candidate & (cosines >= plan.threshold))
    left, right = queries[rows], points[columns]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    members, roots = find_local_components(left, right)
    return pa.table(
        {"node": nodes[members], "links": link_counts[members], "root": nodes[roots]}
    )
