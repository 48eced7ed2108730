"""Assign coarse topics to an unlabelled corpus using spherical k-means over hashed term-frequency profiles.

Profiles are mean-centred per language first. Otherwise the clusters would just reproduce the languages, and
topic shares could not be set independently of language shares.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from subtide.llm.common.batches import (
    aggregate_matrix,
    to_matrix,
    with_computed_columns,
)
from subtide.llm.common.rows import utf8_bytes
from subtide.llm.common.words import WordHasher, normalise_rows

DIMENSIONS = 64
LANGUAGE_BUCKETS = 4096
# Fixed-point scale for frequencies and unit vectors. Integer sums don't depend on aggregation order.
PROFILE_SCALE = 10_000


class TopicModel(NamedTuple):
    language_means: np.ndarray
    centres: np.ndarray

    def deviations(self, profiles: np.ndarray, languages: pa.Array) -> np.ndarray:
        """Return each profile's unit-length residual from its language mean, with noise equalised across buckets."""
        expected = self.language_means[languages.to_numpy()]
        return normalise_rows((profiles - expected) / np.sqrt(expected + 1))

    def nearest(self, deviations: np.ndarray) -> np.ndarray:
        return np.argmax(deviations @ self.centres.T, axis=1)


def with_profiles(docs: DataFrame) -> DataFrame:
    """Add `n_words` and `profile`, the relative word frequency per hash bucket, computed over the full text."""

    def profile_batch(texts: pa.Array) -> Iterator[tuple]:
        word_counts, profiles = _compute_profiles(texts)
        return zip(word_counts.tolist(), profiles)

    return with_computed_columns(
        docs, "n_words long, profile array<smallint>", profile_batch, utf8_bytes("text")
    )


def fit_topics(
    profiles_df: DataFrame, topics: int = 8, num_iterations: int = 4, seed: int = 0
) -> TopicModel:
    """Run `num_iterations` of k-means on all rows of `profiles_df` (lang, profile), starting from random centres."""
    features_df = profiles_df.select("profile", _language_bucket().alias("language"))

    def accumulate_profiles(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        profiles_with_count = np.column_stack(
            [to_matrix(batch["profile"], DIMENSIONS), np.ones(len(batch), np.int64)]
        )
        _scatter_add(sums, batch["language"].to_numpy(), profiles_with_count)

    sums = aggregate_matrix(
        features_df, (LANGUAGE_BUCKETS, DIMENSIONS + 1), accumulate_profiles
    )
    centres = np.random.default_rng(seed).standard_normal((topics, DIMENSIONS))
    model = TopicModel(
        sums[:, :-1] / np.maximum(sums[:, -1:], 1), normalise_rows(centres)
    )
    for _ in range(num_iterations):
        model = _update_centres(model, features_df)
    return model


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """Add the nearest `topic`, using the `text` column if present, else `profile`. Texts without words also get one."""
    has_text = "text" in docs.columns

    def predict(values: pa.Array, languages: pa.Array) -> Iterator[tuple]:
        profiles = (
            _compute_profiles(values)[1] if has_text else to_matrix(values, DIMENSIONS)
        )
        return zip(model.nearest(model.deviations(profiles, languages)).tolist())

    input_col = utf8_bytes("text") if has_text else col("profile")
    return with_computed_columns(
        docs, "topic int", predict, input_col, _language_bucket()
    )


def _compute_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch_counts = [np.zeros((0, DIMENSIONS), np.int64)]
    for words in WordHasher().split(texts):
        flat_indices = words.owners() * DIMENSIONS + (words.values % DIMENSIONS).view(
            np.int64
        )
        batch_counts.append(
            np.bincount(
                flat_indices, minlength=(len(words.offsets) - 1) * DIMENSIONS
            ).reshape(-1, DIMENSIONS)
        )
    bucket_counts = np.concatenate(batch_counts)
    word_counts = bucket_counts.sum(axis=1)
    return word_counts, np.rint(
        PROFILE_SCALE * bucket_counts / np.maximum(word_counts, 1)[:, None]
    ).astype(np.int16)


def _update_centres(model: TopicModel, features_df: DataFrame) -> TopicModel:
    def accumulate_deviations(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        deviations = model.deviations(
            to_matrix(batch["profile"], DIMENSIONS), batch["language"]
        )
        _scatter_add(
            sums,
            model.nearest(deviations),
            np.rint(PROFILE_SCALE * deviations).astype(np.int64),
        )

    sums = aggregate_matrix(features_df, model.centres.shape, accumulate_deviations)
    return model._replace(
        centres=normalise_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, model.centres)
        )
    )


def _scatter_add(sums: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    for index in np.unique(indices):
        sums[index] += values[indices == index].sum(axis=0)


def _language_bucket() -> Column:
    return pmod(xxhash64("lang"), lit(LANGUAGE_BUCKETS))
