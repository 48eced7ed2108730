"""Latent semantic embeddings of TF-IDF passages, fitted by randomised SVD with matrix products aggregated in Spark.

Input texts are arrays of term ids, where 0 marks an out-of-vocabulary word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subtide.llm.common.batches import aggregate_matrix
from subtide.llm.common.words import WordBatch, positions_within_groups, normalise_rows

PASSAGE_WORDS = 32
# Passages overlap by half, so any span of STRIDE words is fully contained in some passage.
STRIDE = PASSAGE_WORDS // 2
PASSAGE_BATCH_SIZE = 8192
ENTRY_BATCH_SIZE = 1024
OVERSAMPLING = 16


class PassageBatch(NamedTuple):
    """Sliding-window passages: text indices (`owners`), word offsets, distinct term counts and flattened term ids."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the passage index of each entry in `terms`."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def to_word_batch(terms: pa.ListArray) -> WordBatch:
    offsets = terms.offsets.to_numpy()
    return WordBatch(terms.flatten().to_numpy(), offsets - offsets[0])


def iter_passage_batches(texts: WordBatch) -> Iterator[PassageBatch]:
    """Yield bounded batches of passages covering every word. Each text's last passage is aligned to its end."""
    lengths = np.diff(texts.offsets)
    passage_counts = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE) - 1, 1), 0)
    all_text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    passage_indices = positions_within_groups(passage_counts)
    positions = np.arange(PASSAGE_WORDS)
    for offset in range(0, len(passage_indices), PASSAGE_BATCH_SIZE):
        text_indices = all_text_indices[offset : offset + PASSAGE_BATCH_SIZE]
        last_starts = np.maximum(lengths[text_indices] - PASSAGE_WORDS, 0)
        starts = np.minimum(
            passage_indices[offset : offset + PASSAGE_BATCH_SIZE] * STRIDE, last_starts
        )
        # Pad short texts by repeating the last word, which adds no distinct term.
        word_indices = np.minimum(
            (texts.offsets[text_indices] + starts)[:, None] + positions,
            texts.offsets[text_indices + 1, None] - 1,
        )
        terms = np.sort(texts.values.take(word_indices), axis=1)
        is_new = np.diff(terms, axis=1, prepend=terms.dtype.type(0)) != 0
        yield PassageBatch(
            text_indices, starts, is_new.sum(axis=1), terms.take(np.flatnonzero(is_new))
        )


def sum_selected_rows(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows selected by each group of `row_indices`, equivalent to a sparse binary matrix times `matrix`."""
    sums = np.zeros((len(group_sizes), matrix.shape[1]), matrix.dtype)
    offsets = np.cumsum(group_sizes) - group_sizes
    for size in np.unique(group_sizes[group_sizes > 0]).tolist():
        groups = np.flatnonzero(group_sizes == size)
        ones = np.ones(size, matrix.dtype)
        step = ENTRY_BATCH_SIZE // size + 1
        selected_indices = row_indices.take(offsets[groups, None] + np.arange(size))
        for start in range(0, len(groups), step):
            sums[groups[start : start + step]] = ones @ matrix.take(
                selected_indices[start : start + step], axis=0
            )
    return sums


def embed_passages(passages: PassageBatch, term_vectors: np.ndarray) -> np.ndarray:
    """Embed passages as unit vectors in the latent space."""
    return normalise_rows(
        sum_selected_rows(term_vectors, passages.terms, passages.sizes)
    )


def fit_term_vectors(
    corpus: DataFrame,
    items: DataFrame,
    num_terms: int,
    rank: int,
    seed: int,
    power_iterations: int = 0,
) -> np.ndarray:
    """Fit IDF-weighted term vectors from the leading right singular vectors of the passage-term matrix.

    The matrix A has one unit-norm row per passage of `corpus` and `items`, which both need a `terms`
    column. The two inputs get equal total weight so that the corpus does not dominate the benchmark items.
    One pass counts passage frequencies, and another computes A'A times a random matrix. The Nystroem
    method recovers the singular vectors from this sketch, which has one row per term. Each of the
    `power_iterations` adds a pass that uses the previous sketch in place of the random matrix.
    """
    corpus_counts, item_counts = (
        _passage_frequencies(df, num_terms) for df in (corpus, items)
    )
    counts = corpus_counts + item_counts
    idf = np.log1p(counts[0] / counts).astype(np.float32)

    sketch_width = min(rank + OVERSAMPLING, num_terms)
    sketch = np.random.default_rng(seed).standard_normal((num_terms, sketch_width))
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(sketch)[0]
        sketch = (
            _compute_sketch(corpus, idf, basis) / max(corpus_counts[0], 1)
            + _compute_sketch(items, idf, basis) / item_counts[0]
        )
    return np.ascontiguousarray(
        idf[:, None] * singular_vectors(sketch, basis)[:, :rank], np.float32
    )


def singular_vectors(sketch: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Estimate the right singular vectors of A from `sketch` = A'A `basis`, ordered by descending singular value."""
    core = basis.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    above_noise = eigenvalues > 1e-6 * eigenvalues[-1]
    return np.linalg.svd(
        sketch @ eigenvectors[:, above_noise] / np.sqrt(eigenvalues[above_noise]),
        full_matrices=False,
    )[0]


def _passage_frequencies(df: DataFrame, num_terms: int) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total passage count."""

    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in iter_passage_batches(to_word_batch(batch["terms"])):
            counts[:, 0] += np.bincount(passages.terms, minlength=num_terms)
            counts[0, 0] += len(passages.sizes)

    return aggregate_matrix(df.select("terms"), (num_terms, 1), add_batch)[:, 0]


def _compute_sketch(df: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute A'A `basis` over the passages of `df`. Term frequency is binary, so repetition adds no weight."""
    weighted_basis = (idf[:, None] * basis).astype(np.float32)

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in iter_passage_batches(to_word_batch(batch["terms"])):
            rows = passages.rows()
            squared_norms = np.bincount(
                rows, np.square(idf).take(passages.terms), len(passages.sizes)
            )
            projected = sum_selected_rows(
                weighted_basis, passages.terms, passages.sizes
            )
            projected /= np.where(squared_norms > 0, squared_norms, 1).astype(
                np.float32
            )[:, None]
            rows_by_term = (
                np.sort(passages.terms.astype(np.int64) << 32 | rows) & 0xFFFFFFFF
            )
            sums += sum_selected_rows(
                projected, rows_by_term, np.bincount(passages.terms, minlength=len(idf))
            )

    return idf[:, None] * aggregate_matrix(
        df.select("terms"), basis.shape, add_batch, np.float64
    )
