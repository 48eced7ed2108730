"""Tests for the quality classifier: random indexing against a naive loop, gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from subtide.llm import jobs
from subtide.llm.quality import network, vectors
from subtide.llm.quality.classifier import fit_quality, score_quality
from subtide.operators.frames import create_local_df
from tests.llm.support import (
    TextGenerator,
    make_documents,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_by_key

LABEL_SCHEMA = "doc_id long, quality int"


def split_lines(text: str, num_embeddings: int) -> np.ndarray:
    return next(
        vectors.WordIndexer(num_embeddings).split(pa.array([text.encode()]))
    ).values


def test_context_vectors_sum_neighbour_index_vectors_across_documents(spark):
    texts = [TextGenerator(seed=seed).text(40).title() + "!" for seed in range(20)] + [
        "alone",
        "",
    ]
    num_embeddings = vectors.NUM_WORD_SHAPES + 100
    nonzero_indices = vectors.index_vectors(num_embeddings, 16, seed=0)
    expected = np.zeros((num_embeddings, 16), int)
    for sequence in (
        sequence for text in texts for sequence in split_lines(text, num_embeddings).T
    ):
        for centre, neighbour in [
            *zip(sequence, sequence[1:]),
            *zip(sequence[1:], sequence),
        ]:
            np.add.at(expected[centre], nonzero_indices[:, neighbour], [1, -1, 1, -1])
    assert (
        vectors.context_vectors(make_documents(spark, texts), 100, 16, seed=0)
        == expected
    ).all()


def test_pooling_covers_every_word_of_a_long_text():
    text = TextGenerator().text(3_000)
    embedding_table = (
        np.random.default_rng(0).standard_normal((900, 8)).astype(np.float32)
    )
    embeddings = embedding_table[split_lines(text, len(embedding_table))].astype(float)
    expected = [
        *embeddings.mean(axis=0).ravel(),
        *(embeddings[1:] * embeddings[:-1]).sum(axis=2).mean(axis=0),
        np.log(3_001),
    ]
    assert next(
        vectors.pooled_features(pa.array([text.encode()]), embedding_table)
    ) == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((30, 3))
    labels = rng.integers(0, 2, 30)
    layers = [rng.standard_normal(shape) for shape in ((3, 4), 4, 4, 1)]

    def compute_loss():
        logits = network.Network(np.zeros(3), np.ones(3), layers).logits(inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer, gradients in zip(
        layers, network.compute_gradients(layers, inputs, labels)
    ):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    points = rng.choice([-1, 1], (8_000, 2)) + rng.normal(0, 0.2, (8_000, 2))
    same_sign = points.prod(axis=1) > 0
    labels = (same_sign ^ (rng.random(8_000) < 0.2)).astype(float)
    probabilities = network.fit_network(
        points[:6_000], labels[:6_000], 16, seed=0
    ).probabilities(points[6_000:])
    assert np.abs(probabilities - np.where(same_sign[6_000:], 0.8, 0.2)).mean() < 0.04


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_detects_corrupted_text_regardless_of_partitioning(spark):
    # These corruptions are synthetic.
    corruptions = [
        str,
        str,
        str,
        str.upper,
        "{} |".format,
        "{}###".format,
        lambda word: f"{word} " * 9,
    ]
    generator = TextGenerator()
    texts = [
        " ".join(map(corruptions[i % 7], generator.words(generator.randint(30, 200))))
        for i in range(700)
    ]
    docs_df = make_documents(spark, texts)
    labels_df = create_local_df(
        spark, [(i, int(i % 7 < 3)) for i in range(500)], LABEL_SCHEMA
    )
    scores, repartitioned_scores = (
        collect_by_key(
            score_quality(df, fit_quality(df, labels_df, max_examples=400)), "doc_id"
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        np.mean([(scores[i].score > 0.5) == (i % 7 < 3) for i in range(500, 700)])
        >= 0.99
    )
    assert scores == repartitioned_scores


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels = [
        (None, 1),
        (0, 0),
        (1, 0),
        (1, None),
        (3, 1),
        (5, 1),
        (5, 1),
        (4, 0),
        (4, 1),
        (77, 1),
    ]
    docs_df = make_edge_case_documents(spark)
    model = fit_quality(
        docs_df, with_conflicting_columns(create_local_df(spark, labels, LABEL_SCHEMA))
    )
    scores = score_quality(docs_df, model).select("text", "score").collect()
    assert len(scores) == docs_df.count() and all(0 < row.score < 1 for row in scores)
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents(spark, ["kata", None])
    model = fit_quality(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 2)


def test_empty_input_yields_no_scores(spark):
    docs_df = make_documents(spark, [])
    assert (
        score_quality(
            docs_df,
            fit_quality(docs_df, create_local_df(spark, [(0, 1)], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_job_has_high_recall_for_both_classes_on_held_out_documents(spark, sample):
    predictions = collect_by_key(jobs.document_quality(spark, sample), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    held_out = [
        row
        for row in read_table_rows(sample, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )
