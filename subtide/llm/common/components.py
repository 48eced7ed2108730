"""Connected components by repeated edge contraction: tasks find local components, and Spark merges them."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from subtide.llm.common.rows import lookup_join
from subtide.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def assign_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `leader` column to `nodes` (node, first, ...) with the minimum `first` in each connected component.

    Node ids are unique 64-bit integers, connected by `edges` (left, right). Each task holds at most roughly
    `edges_per_task` edges at a time, regardless of component size. Every round is materialized to shared storage.
    """
    # Hashing a long is collision-free. It randomises node order, so a chain shrinks by a fraction each round.
    hashed_edges = edges.select(
        xxhash64("left").alias("left"), xxhash64("right").alias("right")
    )
    roots = _find_component_roots(hashed_edges, edges_per_task)
    connected_nodes = materialize(
        nodes.join(roots, xxhash64("node") == col("member")).select(
            "node", "first", "root"
        )
    )
    leaders = connected_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    node_leaders = lookup_join(connected_nodes, leaders, "root").select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _find_component_roots(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Map each edge endpoint (`member`) to the `root` of its component, ignoring self-loops."""
    edges = materialize(edges.filter("left != right"))
    edge_count = edges.count()
    if not edge_count:
        return edges.toDF("member", "root")

    # A member has at most one row per edge batch, so window partitions stay small even for high-degree nodes.
    local_roots = _contract_edges(
        edges.coalesce(ceil(edge_count / edges_per_task)), edges_per_task
    )
    local_roots = materialize(
        local_roots.withColumn(
            "root", F.min("local_root").over(Window.partitionBy("member"))
        )
    )
    roots = local_roots.filter("local_root = root").select("member", "root").distinct()
    root_edges = local_roots.filter("local_root != root").selectExpr(
        "local_root AS left", "root AS right"
    )
    if root_edges.isEmpty():
        return roots

    parent_roots = _find_component_roots(
        root_edges.distinct(), edges_per_task
    ).selectExpr("member AS root", "root AS higher")
    return lookup_join(materialize(roots), parent_roots, "root").selectExpr(
        "member", "coalesce(higher, root) AS root"
    )


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        members, roots = find_local_components(
            table["left"].to_numpy(), table["right"].to_numpy()
        )
        return pa.record_batch({"member": members, "local_root": roots})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_task):
                buffer.append(batch.slice(start, edges_per_task))
                edge_count += len(buffer[-1])
                if edge_count >= edges_per_task:
                    yield contract_batches(buffer)
                    buffer, edge_count = [], 0
        if buffer:
            yield contract_batches(buffer)

    return edges.mapInArrow(contract_partition, "member long, local_root long")
