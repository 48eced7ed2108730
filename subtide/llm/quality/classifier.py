"""Train the quality classifier on labelled documents and score a corpus with it."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, lit, min_by, xxhash64

from subtide.llm.common.batches import to_matrix, with_computed_columns
from subtide.llm.common.rows import deterministic_uniform, utf8_bytes
from subtide.llm.quality.network import Network, fit_network
from subtide.llm.quality.vectors import feature_count, fit_word_vectors, pooled_features


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all of `docs` (doc_id, text) and train the network on `labels` (doc_id, quality 0 or 1).

    The network uses at most `max_examples` labelled documents, sampled by a hash of their ids; only their
    pooled features are collected to the driver. Null ids, null labels and unmatched labels are ignored.
    For duplicate ids, labels are averaged and one text is chosen by hash. Unless both classes are present,
    every text gets the same score: the smoothed fraction of positive labels.
    """
    vectors = fit_word_vectors(docs, seed=seed)

    def extract_features(texts: pa.Array) -> Iterator[tuple]:
        return zip(pooled_features(texts, vectors))

    mean_labels_df = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    candidates_df = mean_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", deterministic_uniform(lit(seed), "doc_id"))
    sampled_df = docs.select("doc_id", "text").join(
        broadcast(candidates_df.orderBy("draw").limit(max_examples)), "doc_id"
    )
    examples = (
        with_computed_columns(
            sampled_df, "features array<double>", extract_features, utf8_bytes("text")
        )
        .groupBy("draw", "label")
        .agg(min_by("features", xxhash64("text")).alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = to_matrix(examples["features"], feature_count(vectors))
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), hidden_units, seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column of `docs` (text, ...), the calibrated probability of label 1.

    Scores depend only on the full text, so identical texts get identical scores. A null text is scored as an
    empty one, which has no words to pool. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> Iterator[tuple]:
        return (
            (model.network.probabilities(features).item(),)
            for features in pooled_features(texts, model.vectors)
        )

    return with_computed_columns(docs, "score double", predict, utf8_bytes("text"))
