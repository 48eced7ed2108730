"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed character n-grams. Texts are split into short spans, each assumed
to be monolingual. Expectation-maximisation (EM) estimates the mixture weights from the span likelihoods, and
a language is selected for a document only if it improves the log-likelihood by more than a penalty.
A uniform background component absorbs unknown scripts and noise.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from subtide.llm.common.batches import aggregate_matrix, with_computed_columns
from subtide.llm.common.rows import utf8_bytes
from subtide.llm.common.words import (
    HASH_MULTIPLIER,
    TextChunk,
    fold_letter,
    positions_within_groups,
    iter_chunks,
    iter_text_batches,
    map_code_points,
)
from subtide.operators.frames import collect_bounded

UNDETERMINED = "und"
LONGEST_NGRAM = 4
SPAN_CHARS = 24
SMOOTHING = 0.05
MAX_LANGUAGES = 512
# EM has converged for a text when no weight changes by more than this; the iteration cap only stops very slow cases.
EM_TOLERANCE = 1e-4
MAX_EM_ITERATIONS = 500
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Per-language log-probability ratios of each n-gram bucket, relative to the uniform background."""

    languages: list[str]
    log_ratios: np.ndarray


class Spans(NamedTuple):
    """Spans of a batch of texts: `likelihoods` per component, `sizes` in characters, and span `counts` per text."""

    likelihoods: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "Spans":
        span_mask = np.repeat(text_mask, self.counts)
        return Spans(
            self.likelihoods[:, span_mask],
            self.sizes[span_mask],
            self.counts[text_mask],
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts, axis=-1)

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        return self.sum_per_text(np.log(self._joint(weights).sum(axis=0)))

    def reestimate(self, weights: np.ndarray) -> np.ndarray:
        """Run one EM step: soft-assign spans to components and return each component's character share per text."""
        joint = self._joint(weights)
        char_counts = self.sum_per_text(joint * (self.sizes / joint.sum(axis=0)))
        return char_counts / char_counts.sum(axis=0)

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, self.counts, axis=1)


def fit_language_model(
    labelled_docs: DataFrame, bucket_bits: int = 17
) -> LanguageModel:
    """Fit an n-gram model on the full texts of `labelled_docs` (text, lang), ignoring rows where either is null.

    The model has 2^`bucket_bits` parameters per language, regardless of corpus size. More than
    `MAX_LANGUAGES` distinct labels raise an error, since that suggests the wrong column was passed.
    """
    training_df = labelled_docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), utf8_bytes("text").alias("text")
    )
    languages = sorted(
        row.lang
        for row in collect_bounded(
            training_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    num_buckets = 1 << bucket_bits
    if not languages:
        return LanguageModel([], np.zeros((0, num_buckets), np.float32))

    def accumulate_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = batch["lang"].dictionary_encode()
        for code, language in enumerate(labels.dictionary.to_pylist()):
            bucket_counts = np.zeros(num_buckets, np.int64)
            for text_batch in iter_text_batches(
                batch["text"].filter(labels.indices.to_numpy() == code)
            ):
                for chunk in iter_chunks(text_batch):
                    for ngrams in _iter_ngram_buckets(
                        _normalise_letters(chunk).points, bucket_bits
                    ):
                        np.add.at(bucket_counts, ngrams, 1)
            counts[:, languages.index(language)] += bucket_counts

    smoothed_counts = (
        aggregate_matrix(training_df, (num_buckets, len(languages)), accumulate_batch).T
        + SMOOTHING
    )
    log_ratios = np.log(smoothed_counts / smoothed_counts.mean(axis=1, keepdims=True))
    return LanguageModel(languages, np.ascontiguousarray(log_ratios, np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 5.0
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `languages` columns of `docs` (text, ...).

    `languages` lists the selected languages with their character shares, in descending order.
    `lang_pred` is the dominant language, with ties broken alphabetically, and `score` is its expected share
    of the text. The score is low for mixed-language texts, short ambiguous texts and unknown scripts.
    Each additional language must improve the log-likelihood by `penalty` * ln(characters).

    Predictions depend only on the full text, so duplicate rows get identical results. Null texts and texts
    without letters get `und` with score 0, as do all texts if the model has no languages. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> Iterator[tuple]:
        for text_batch in iter_text_batches(texts):
            valid_mask = [
                bool(model.languages) and any(map(str.isalpha, text))
                for text in text_batch
            ]
            predictions = _identify_batch(
                [text for text, is_valid in zip(text_batch, valid_mask) if is_valid],
                model,
                penalty,
            )
            yield from (
                next(predictions) if is_valid else (UNDETERMINED, 0.0, [])
                for is_valid in valid_mask
            )

    return with_computed_columns(docs, PREDICTION_SCHEMA, predict, utf8_bytes("text"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return rows with an identified language scoring at least `min_score`, with `lang` set to that language."""
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    accepted_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return accepted_df.select(
        col("row").withField("lang", col("lang_pred")).alias("row")
    ).select("row.*")


def _normalise_letters(chunk: TextChunk) -> TextChunk:
    """Lowercase the chunk and drop non-letters, leaving a single 0 separator after each word."""
    symbols = map_code_points(chunk.points, fold_letter)
    is_letter = symbols != 0
    keep_indices = np.flatnonzero(is_letter[1:] | is_letter[:-1]) + 1
    return TextChunk(
        symbols[keep_indices], np.searchsorted(keep_indices, chunk.ends, side="right")
    )


def _iter_ngram_buckets(symbols: np.ndarray, bucket_bits: int) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the n-gram ending at each symbol. N-grams never span multiple words."""
    in_word = np.minimum(symbols[:-1], 1)
    prefix_hashes = np.zeros_like(symbols)
    for length in range(1, LONGEST_NGRAM + 1):
        hashes = (prefix_hashes + symbols + (length << 21)) * HASH_MULTIPLIER
        yield (hashes >> 64 - bucket_bits).view(np.int64)
        np.multiply(hashes[:-1], in_word, out=prefix_hashes[1:])


def _score_spans(texts: list[str], model: LanguageModel) -> Spans:
    """Compute the likelihood of each span under every language, with the background component in the last row."""
    bucket_bits = model.log_ratios.shape[1].bit_length() - 1
    log_scores = []
    sizes = []
    counts = np.zeros(len(texts), np.int64)
    for chunk in iter_chunks(texts):
        symbols, ends = _normalise_letters(chunk)
        lengths = np.diff(ends, prepend=0)
        spans_per_text = -(-lengths // SPAN_CHARS)
        starts = np.repeat(
            ends - lengths, spans_per_text
        ) + SPAN_CHARS * positions_within_groups(spans_per_text)
        ngrams = list(_iter_ngram_buckets(symbols, bucket_bits))
        span_scores = [
            np.add.reduceat(sum(map(ratios.take, ngrams)), starts)
            for ratios in model.log_ratios
        ]
        log_scores.append(np.vstack([*span_scores, np.zeros(len(starts))]))
        sizes.append(np.diff(starts, append=len(symbols)))
        counts += spans_per_text
    # Every character ends one n-gram of each length, so scale the sum down to avoid overcounting its evidence.
    scaled_scores = np.hstack(log_scores) / LONGEST_NGRAM
    return Spans(
        np.exp(np.maximum(scaled_scores - scaled_scores.max(axis=0), -200)),
        np.concatenate(sizes),
        counts,
    )


def _fit_mixture_weights(spans: Spans, component_mask: np.ndarray) -> np.ndarray:
    """Run EM over the components in `component_mask`. Each text converges independently of the rest of its batch."""
    weights = component_mask / component_mask.sum(axis=0)
    active_indices = np.arange(len(spans.counts))
    for _ in range(MAX_EM_ITERATIONS):
        new_weights = spans.reestimate(weights[:, active_indices])
        unconverged = (
            np.abs(new_weights - weights[:, active_indices]).max(axis=0) > EM_TOLERANCE
        )
        weights[:, active_indices] = new_weights
        if not unconverged.any():
            break
        if not unconverged.all():
            active_indices = active_indices[unconverged]
            spans = spans.of_texts(unconverged)
    return weights


def select_mixture(spans: Spans, penalty: float) -> np.ndarray:
    """Return each text's mixture weights after greedy forward selection, with 0 for unselected components.

    Components are added by descending weight in the full mixture, until the gain no longer exceeds the penalty.
    """
    all_components = np.ones((len(spans.likelihoods), len(spans.counts)))
    ranks = np.argsort(
        np.argsort(-_fit_mixture_weights(spans, all_components), axis=0, kind="stable"),
        axis=0,
    )
    min_gain = penalty * np.log(spans.sum_per_text(spans.sizes))
    best_weights = (ranks == 0).astype(float)
    active_indices = np.arange(len(spans.counts))
    best_loglik = spans.log_likelihood(best_weights)
    for num_components in range(2, len(all_components) + 1):
        weights = _fit_mixture_weights(spans, ranks[:, active_indices] < num_components)
        loglik = spans.log_likelihood(weights)
        improved = loglik - min_gain[active_indices] > best_loglik
        if not improved.any():
            break
        active_indices = active_indices[improved]
        best_loglik = loglik[improved]
        spans = spans.of_texts(improved)
        best_weights[:, active_indices] = weights[:, improved]
    return best_weights


def _identify_batch(
    texts: list[str], model: LanguageModel, penalty: float
) -> Iterator[tuple]:
    spans = _score_spans(texts, model)
    weights = select_mixture(spans, penalty)
    # Spread a pseudocount of one span over all components to avoid overconfidence on short, ambiguous texts.
    expected_shares = spans.reestimate(weights * spans.counts + 1 / len(weights))
    for text_weights, scores in zip(
        weights[:-1].T.tolist(), expected_shares[:-1].T.tolist()
    ):
        order = sorted(
            range(len(text_weights)), key=lambda i: (-text_weights[i], -scores[i])
        )
        mixture = [
            (model.languages[i], text_weights[i]) for i in order if text_weights[i]
        ]
        yield model.languages[order[0]], scores[order[0]], mixture
