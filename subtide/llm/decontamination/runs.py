"""Hashed word n-grams for finding verbatim matches regardless of the surrounding text."""

from collections.abc import Iterator

import numpy as np

from subtide.llm.common.words import HASH_MULTIPLIER, WordBatch

NGRAM_BATCH_SIZE = 1 << 15
# The hash prefilter has at least 2^SPARE_BITS slots per n-gram to keep its false positive rate low.
SPARE_BITS = 4


def iter_ngram_hashes(
    terms: np.ndarray, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash all n-grams of `length` terms, yielding (start offset, hashes) in bounded batches."""
    ngram_count = len(terms) - length + 1
    for offset in range(0, ngram_count, NGRAM_BATCH_SIZE):
        hashes = np.zeros(min(NGRAM_BATCH_SIZE, ngram_count - offset), np.uint64)
        batch_terms = terms[offset : offset + len(hashes) + length - 1].astype(
            np.uint64
        )
        for position in range(length):
            hashes += batch_terms[position : position + len(hashes)]
            hashes *= HASH_MULTIPLIER
        yield offset, hashes


class NgramIndex:
    """An inverted index of the `length`-word n-grams in `items`, keeping the first occurrence per item section."""

    def __init__(self, items: WordBatch, length: int, section_words: int):
        hashes = np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(batch for _, batch in iter_ngram_hashes(items.values, length)),
            ]
        )
        positions, item_indices, starts = _filter_within_text_bounds(
            items, np.argsort(hashes, kind="stable"), length
        )
        unique_indices = _change_indices(
            hashes[positions], item_indices, starts // section_words
        )
        hashes = hashes[positions[unique_indices]]
        item_indices = item_indices[unique_indices]
        self._starts = starts[unique_indices].astype(np.int32)

        # One entry per (n-gram, item) pair; entry i has the offsets `_starts[_bounds[i] : _bounds[i + 1]]`.
        entries = _change_indices(hashes, item_indices)
        self._hashes = hashes[entries]
        self._items = item_indices[entries].astype(np.int32)
        self._bounds = np.append(entries, len(hashes)).astype(np.int32)
        prefix_bits = len(entries).bit_length() + SPARE_BITS
        self._length = length
        self._shift = 64 - prefix_bits
        self._sieve = np.zeros(1 << prefix_bits, bool)
        self._sieve[self._hashes >> self._shift] = True

    def matches(self, texts: WordBatch) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (text index, start in text, item index, starts in item) for each n-gram a text shares with an item."""
        for offset, hashes in iter_ngram_hashes(texts.values, self._length):
            candidates = np.flatnonzero(
                self._sieve.take((hashes >> self._shift).view(np.int64))
            )
            positions, text_indices, starts = _filter_within_text_bounds(
                texts, offset + candidates, self._length
            )
            lows, highs = (
                np.searchsorted(self._hashes, hashes[positions - offset], side)
                for side in ("left", "right")
            )
            hits = (
                values[lows < highs].tolist()
                for values in (text_indices, starts, lows, highs)
            )
            for text_idx, start, low, high in zip(*hits):
                for entry_idx, item_idx in enumerate(
                    self._items[low:high].tolist(), low
                ):
                    yield text_idx, start, item_idx, self._starts[
                        self._bounds[entry_idx] : self._bounds[entry_idx + 1]
                    ]


def _filter_within_text_bounds(
    texts: WordBatch, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop n-grams that cross a text boundary; return the remaining positions, text indices and in-text offsets."""
    text_indices = np.searchsorted(texts.offsets, positions, "right") - 1
    in_bounds = positions + length <= texts.offsets[text_indices + 1]
    return (
        positions[in_bounds],
        text_indices[in_bounds],
        (positions - texts.offsets[text_indices])[in_bounds],
    )


def _change_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one."""
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_new)
