"""Vectorised tokenisation and word hashing in NumPy, chunked to bound working memory on long texts."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Characters processed per chunk, sized so that the arrays fit in the CPU cache.
CHUNK_CHARS = 1 << 17

# 2^64 divided by the golden ratio, an odd multiplier that spreads the bits of a hash.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Kana and the common Han characters. These scripts have no spaces, so each character counts as a word.
FIRST_UNSPACED, LAST_UNSPACED = 0x3040, 0x9FFF


class TextChunk(NamedTuple):
    """Code points of concatenated texts, each surrounded by spaces; `ends` indexes the space after each text."""

    points: np.ndarray
    ends: np.ndarray


class WordBatch(NamedTuple):
    """Flattened per-word values for a batch of texts; text i spans `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Decode UTF-8 texts, in order, into batches that fit in one chunk. An oversized text gets its own batch."""
    batch, char_count = [], 0
    for value in texts:
        text = value.as_py().decode(errors="replace")
        if batch and char_count + len(text) > CHUNK_CHARS:
            yield batch
            batch, char_count = [], 0
        batch.append(text)
        char_count += len(text) + 1
    if batch:
        yield batch


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_chunks(batch: list[str]) -> Iterator[TextChunk]:
    """Yield a batch from `iter_text_batches` as one chunk, or split an oversized text, at spaces where possible."""
    parts = [batch] if len(batch) > 1 else ([part] for part in _split_text(batch[0]))
    for texts in parts:
        points = code_points(" ".join(["", *texts, ""])).astype(np.int64)
        yield TextChunk(points, np.cumsum([len(text) + 1 for text in texts]))


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK_CHARS:
        stop = text.rfind(" ", start, start + CHUNK_CHARS) + 1 or start + CHUNK_CHARS
        yield text[start:stop]
        start = stop
    yield text[start:]


def map_code_points(points: np.ndarray, map_fn: Callable[[str], int]) -> np.ndarray:
    """Map each character to an integer, calling `map_fn` once per distinct character."""
    lookup = np.zeros(points.max() + 1, np.uint64)
    lookup[points] = 1
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [map_fn(chr(point)) for point in distinct_points.tolist()]
    return lookup.take(points)


def fold_letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def fold_letter_or_digit(character: str) -> int:
    return ord(character) if character.isdigit() else fold_letter(character)


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that any subset of their bits can be used as a hash."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def word_bounds(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and stop offsets, with 0 as the delimiter. The first and last symbols must be 0."""
    is_word_char = symbols != 0
    continues_word = is_word_char[1:] & is_word_char[:-1]
    if symbols.max() >= FIRST_UNSPACED:
        is_spaced_script = (symbols < FIRST_UNSPACED) | (symbols > LAST_UNSPACED)
        continues_word &= is_spaced_script[1:] & is_spaced_script[:-1]
    return (
        np.flatnonzero(is_word_char[1:] & ~continues_word) + 1,
        np.flatnonzero(is_word_char[:-1] & ~continues_word) + 1,
    )


class WordHasher:
    """Hashes all words in a chunk from one prefix sum, as polynomials in `HASH_MULTIPLIER` modulo 2^64."""

    def __init__(self):
        self._powers = np.full(CHUNK_CHARS + 2, HASH_MULTIPLIER, np.uint64).cumprod()
        self._inverse_powers = np.full(
            CHUNK_CHARS + 2, pow(HASH_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()

    def split(self, texts: pa.Array) -> Iterator[WordBatch]:
        """Tokenise UTF-8 texts, yielding one `WordBatch` per batch of texts."""
        for batch in iter_text_batches(texts):
            values = []
            end_offsets = np.zeros(len(batch), np.int64)
            for chunk in iter_chunks(batch):
                starts, chunk_values = self.describe(chunk.points)
                values.append(chunk_values)
                end_offsets += np.searchsorted(starts, chunk.ends)
            yield WordBatch(np.concatenate(values), np.concatenate([[0], end_offsets]))

    def describe(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset and value, by default the hash of the lowercased alphanumeric token."""
        symbols = map_code_points(points, fold_letter_or_digit)
        starts, stops = word_bounds(symbols)
        return starts, self.hashes(symbols, starts, stops)

    def hashes(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        prefix_sums = (symbols * self._powers[: len(symbols)]).cumsum()
        return mix_hash_bits(
            (prefix_sums[stops - 1] - prefix_sums[starts - 1])
            * self._inverse_powers[starts]
        )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]
