"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from subtide.llm import jobs
from subtide.llm.embeddings import (
    calibrate_search,
    collision_counts,
    group_similar_embeddings,
)
from subtide.operators.frames import create_local_df
from tests.llm.support import (
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, group_id, group_id == vec_id)
        for vec_id, group_id in groups.items()
    ]


def test_collision_counts_use_query_centered_windows():
    queries, points = np.random.default_rng(0).integers(-8, 8, (2, 50, 12)) / 4
    expected = (np.abs(queries[:, None] - points) <= 0.5).sum(axis=2)
    assert (collision_counts(queries, points, 0.5) == expected).all()


def test_higher_recall_requires_fewer_collisions_and_more_cuts():
    low_recall, high_recall = (
        calibrate_search(10**9, 0.95, recall, 32, 1024, 0) for recall in (0.9, 0.9999)
    )
    assert (
        high_recall.min_collisions < low_recall.min_collisions
        and low_recall.cuts < high_recall.cuts < 100
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        calibrate_search(10, 0.95, 1.0, 32, 1024, 0)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_recall_at_threshold_without_false_positives(spark, recall):
    rng = np.random.default_rng(0)
    above, below = l2_normalize(rng.standard_normal((2, 1_000, 64)))
    vectors = np.vstack(
        [
            above,
            make_vectors_at_cosine(above, 0.950001, rng),
            below,
            make_vectors_at_cosine(below, 0.949999, rng),
        ]
    )
    groups = group_similar_embeddings(
        create_local_df(spark, enumerate(vectors), VECTOR_SCHEMA),
        recall=recall,
        tile_rows=256,
    )
    link_counts = groups.toPandas().sort_values("vec_id").n_links.to_numpy()
    assert link_counts[:2_000].mean() >= recall - 3 * np.sqrt(
        recall * (1 - recall) / 1_000
    )
    assert link_counts.max() == 1 and not link_counts[2_000:].any()


def test_dense_cluster_duplicates_and_chain_match_brute_force(at_scale):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((400, 64)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.972, rng))
    cluster = make_vectors_at_cosine(base_vectors[[1] * 300], 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *chain, cluster, cluster[[0] * 50], 7 * base_vectors[2:9]]
        )
    )
    groups = group_similar_embeddings(
        create_local_df(at_scale, enumerate(vectors), VECTOR_SCHEMA), tile_rows=64
    )
    assert_same_rows(groups.collect(), reference_groups(vectors))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, [5.0]),
        (None, None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 22, 23)] + [
        (None, 0, None, False)
    ] * 2
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        group_similar_embeddings(
            with_conflicting_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
        ).collect(),
        expected,
    )


def test_empty_input_has_no_groups(spark):
    assert (
        group_similar_embeddings(create_local_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )


def test_job_matches_brute_force(spark, sample):
    rows = sorted(read_table_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected = reference_groups(np.array([row["embedding"] for row in rows]))
    assert_same_rows(jobs.embedding_duplicates(spark, sample).collect(), expected)
